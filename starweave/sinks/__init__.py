"""Publishing: versioned parquet tables in a catalog namespace, load modes and the run log."""

from starweave.session import ensure_checkpoint_dir, shared_dir
from starweave.sinks.load_log import AUDIT_SCHEMA
from starweave.sinks.warehouse import (
    AuditContext,
    LoadResult,
    TableSpec,
    Warehouse,
    WriteStats,
    merge_upsert,
    publish,
    run_load,
)

__all__ = [
    "AUDIT_SCHEMA",
    "AuditContext",
    "LoadResult",
    "TableSpec",
    "Warehouse",
    "WriteStats",
    "ensure_checkpoint_dir",
    "merge_upsert",
    "publish",
    "run_load",
    "shared_dir",
]
