"""DataFrame-to-DataFrame operators: versions, key checks, identity stitching and lookups."""

from starweave.operators.identity import connected_components, follow_pointers, left_lookup, walk_pointer_chains
from starweave.operators.lookups import chained_lookup, code_lookup
from starweave.operators.quality import (
    KeyGateError,
    SchemaMismatchError,
    bounded_preview,
    duplicate_keys,
    gate_checks,
    gate_report,
    key_gate,
    null_keys,
    rows_with_repeated_key,
    table_diff,
)
from starweave.operators.versions import latest_rows_with_ties, latest_version, snapshot_as_of, version_changes, with_previous

__all__ = [
    "KeyGateError",
    "SchemaMismatchError",
    "bounded_preview",
    "chained_lookup",
    "code_lookup",
    "connected_components",
    "duplicate_keys",
    "follow_pointers",
    "gate_checks",
    "gate_report",
    "key_gate",
    "latest_rows_with_ties",
    "latest_version",
    "left_lookup",
    "null_keys",
    "rows_with_repeated_key",
    "snapshot_as_of",
    "table_diff",
    "version_changes",
    "walk_pointer_chains",
    "with_previous",
]
