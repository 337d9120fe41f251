"""The run log: what every load did, complete even when a load is stopped half-way.

A load writes its log rows *before* it publishes, as a record that names the
table version they belong to, and moves the record into the log afterwards.
If it is stopped in between, the version that readers see tells the next run
whether the load took effect; the record then enters the log, once.
"""

from __future__ import annotations

import io
import logging
import threading
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starweave.sinks.files import matching, move_file, write_file

log = logging.getLogger(__name__)

AUDIT_TABLE = "load_audit"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("module", T.StringType()),
        T.StructField("sub_module", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_written", T.LongType()),
        T.StructField("elapsed_time_s", T.FloatType()),
        T.StructField("trigger_time", T.TimestampType()),
        T.StructField("exc_type", T.StringType()),
        T.StructField("exc_msg", T.StringType()),
        T.StructField("stack_trace", T.StringType()),
    ]
)
_ARROW_TYPES = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.FloatType(): pa.float32(), T.TimestampType(): pa.timestamp("us", "UTC")}
_ARROW_SCHEMA = pa.schema([(f.name, _ARROW_TYPES[f.dataType]) for f in AUDIT_SCHEMA])


class LoadLog:
    """The log table of one warehouse. Trouble with the log is reported but never fails a load."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = root
        self.table = f"{namespace}.{AUDIT_TABLE}"
        self._lock = threading.Lock()

    def prepare(self, job: str, version: str, rows: Sequence[tuple]) -> str | None:
        """Write the log rows of a load that is about to publish ``version``; returns the record for ``enter``."""
        path = f"{self.root}/_records/{job}/{version}.parquet"
        content = io.BytesIO()
        try:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)]
            pq.write_table(pa.Table.from_arrays(columns, schema=_ARROW_SCHEMA), content)
            write_file(self.spark, path, content.getvalue())
        except Exception:
            log.exception("could not write the log record of %s", job)
            return None
        return path

    def enter(self, record: str | None) -> None:
        """Move a record into the log."""
        if record is None:
            return
        folder = f"{self.root}/{AUDIT_TABLE}"
        try:
            move_file(self.spark, record, f"{folder}/{record.rsplit('/', 1)[1]}")
            with self._lock:
                if not self.spark.catalog.tableExists(self.table):
                    self.spark.catalog.createTable(self.table, path=folder, source="parquet", schema=AUDIT_SCHEMA)
                self.spark.catalog.refreshTable(self.table)
        except Exception:
            log.exception("could not append %s to the run log", record)

    def complete(self, job: str, published: Iterable[str]) -> None:
        """Enter the records that stopped loads of ``job`` left behind, if their version is among those ``published``."""
        shown = set(published)
        for record in matching(self.spark, f"{self.root}/_records/{job}/*.parquet"):
            if record.rsplit("/", 1)[1].removesuffix(".parquet") in shown:
                self.enter(record)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)
