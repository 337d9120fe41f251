"""Published tables: full refresh, upsert with schema evolution, and the load audit.

Tables are parquet, known to the session catalog. No load changes a file that
readers use: it writes new files, checks their key, and only then points the
catalog at them in one step. So:

* the source plan runs once per load, not once for the gate and again for
  the write;
* a failed gate or a stopped load leaves the published table as it was;
* an upsert reads the current rows while it writes the next ones.

There are two layouts. A *plain* table is written whole by each load. A table
whose ``TableSpec`` has ``part_by`` is kept *in parts*, by ranges of its key:
an upsert reads and writes only the parts that its batch touches. Its files
belong to a stored table with one partition per part and version; under the
table's name readers find a view of the current version of each part.

One writer per table is assumed. Superseded versions stay on disk, because
readers may still use them.
"""

from __future__ import annotations

import logging
import re
import time
import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.quality import GateReport, KeyGateError, key_gate
from starweave.session import shared_dir
from starweave.sinks.files import matching, path_exists, remove_own_folder
from starweave.sinks.load_log import LoadLog

log = logging.getLogger(__name__)

#: Partition column of the stored tables: "<part>@<version>".
PART = "_part"
#: Codec of all files written here; loads are bound by what they write and read again.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A published table: its name, its key, the descriptions of its columns, and how it is cut into parts.

    ``part_by`` is a SQL expression over key columns, such as
    ``line_id div 10000000``. Choose it so that a part is a few gigabytes at
    most and a usual batch falls into few parts. It takes effect when the
    table is created; a table that exists as a plain one stays plain.
    """

    name: str
    keys: tuple[str, ...]
    comments: Mapping[str, str] = field(default_factory=dict)
    part_by: str | None = None

    def part(self) -> Column:
        """The part that a row belongs to, as text without quotes or ``@``."""
        return F.url_encode(F.coalesce(F.expr(self.part_by).cast("string"), F.lit("")))


@dataclass
class WriteStats:
    """What a load wrote. ``changed`` counts the updated rows with a new value in any column."""

    rows_written: int
    inserted: int | None = None
    updated: int | None = None
    changed: int | None = None
    held_back: int | None = None
    gate: GateReport | None = None


@dataclass
class LoadResult:
    table: str
    status: str
    rows_written: int
    elapsed_s: float
    stats: WriteStats | None = None
    error: BaseException | None = None


@dataclass(frozen=True)
class Parts:
    """What the view of a table in parts shows: the stored table and the version of each part."""

    table: str
    versions: Mapping[str, str]

    def names(self) -> list[str]:
        return [f"{part}@{version}" for part, version in sorted(self.versions.items())]


LogRows = Callable[[WriteStats], Sequence[tuple]]


class Warehouse:
    """A catalog namespace of published parquet tables rooted at one shared folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.log = LoadLog(spark, self.root, namespace)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared folder, for one run of a job."""
        run = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_dir(spark)}/starweave/{label}-{run}", f"sw_{label}_{run}")

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def exists(self, name: str) -> bool:
        return bool(self.spark.catalog.tableExists(f"{self.namespace}.{name}"))

    def read(self, name: str) -> DataFrame:
        """Resolve a published table by name through the catalog."""
        return self.spark.table(self.qualified(name))

    def _described(self, name: str, field: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return next((r["data_type"] for r in rows if r["col_name"] == field), None)

    def location(self, name: str) -> str | None:
        """Folder of the version that a plain table shows."""
        return self._described(name, "Location")

    def parts(self, name: str) -> Parts | None:
        """What a table in parts shows; None for a plain table or a missing one."""
        text = self._described(name, "View Text")
        if text is None:
            return None
        table = re.search(r"FROM `[^`]*`\.`([^`]*)`", text).group(1)
        return Parts(table, dict(re.findall(r"'([^'@]*)@([^']*)'", text)))

    @contextmanager
    def staged(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """``df`` written once, for steps that read it several times; its folder goes when the block ends."""
        path = f"{self.root}/_staged/{name}-{_new_version()}"
        try:
            df.write.parquet(path, compression=COMPRESSION)
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            if path_exists(self.spark, path):
                remove_own_folder(self.spark, path)

    # ---- publishing -------------------------------------------------

    def recover(self, name: str) -> None:
        """Finish what a stopped load of ``name`` left undone: a switch between two tables, or its log rows."""
        if not self.exists(name) and self.exists(_replaced(name)):
            self.spark.sql(f"ALTER TABLE {self.qualified(_replaced(name))} RENAME TO {self.qualified(name)}")
        if (parts := self.parts(name)) is not None:
            self.log.complete(name, parts.versions.values())
        elif location := self.location(name):
            self.log.complete(name, [location.rstrip("/").rsplit("/", 1)[1]])

    def _publish(self, name: str, version: str, rows: Sequence[tuple], switch: Callable[[], None]) -> None:
        """Switch readers to ``version`` so that its log rows are entered exactly once, whenever the load stops."""
        record = self.log.prepare(name, version, rows) if rows else None
        switch()
        self.log.enter(record)

    def _repoint(self, name: str, path: str, schema: T.StructType) -> bool:
        """Move an existing catalog entry to a new version folder without ever dropping it.

        New columns and changed descriptions are entered first; old files read
        as NULL there. False if the entry can't describe the new version.
        """
        if not self.exists(name) or not self._accepts(name, schema):
            return False
        table = self.qualified(name)
        self._add_columns(name, schema)
        old, new = {f.name: f for f in self.read(name).schema}, {f.name: f for f in schema}
        for n, f in old.items():
            if _described(new[n]) and _described(new[n]) != _described(f):
                self.spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{n}`{_described(new[n])}")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return True

    def _accepts(self, name: str, schema: T.StructType) -> bool:
        """Whether a table can take files of ``schema``: no column gone or of another type."""
        new = {f.name: f.dataType for f in schema}
        return all(new.get(f.name) == f.dataType for f in self.read(name).schema if f.name != PART)

    def _add_columns(self, name: str, schema: T.StructType) -> None:
        have = set(self.read(name).columns)
        if added := [f"`{f.name}` {f.dataType.simpleString()}{_described(f)}" for f in schema if f.name not in have]:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({', '.join(added)})")

    def _register(self, name: str, path: str, schema: T.StructType) -> None:
        """Publish a version folder of a plain table.

        Where a column changed its type or is gone, a new entry is needed. The
        old one is put aside until it stands; ``recover`` brings it back if the
        load stops in between.
        """
        if self._repoint(name, path, schema):
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(_replaced(name))}")
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(_replaced(name))}")
        self.spark.catalog.createTable(f"{self.namespace}.{name}", path=path, source="parquet", schema=schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(_replaced(name))}")

    def _show(self, name: str, shown: Parts, columns: Sequence[str]) -> None:
        """Make the view ``name`` show ``shown``."""
        parts = ", ".join(f"'{p}'" for p in shown.names())
        where = f"{PART} IN ({parts})" if parts else "false"
        verb = "ALTER" if self.exists(name) else "CREATE"
        selected = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"{verb} VIEW {self.qualified(name)} AS SELECT {selected} FROM {self.qualified(shown.table)} WHERE {where}")

    # ---- writing ----------------------------------------------------

    def write_version(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        comments: Mapping[str, str] | None = None,
        extra_metrics: Mapping[str, Column] | None = None,
        helper_columns: Sequence[str] = (),
        log_rows: LogRows | None = None,
    ) -> WriteStats:
        """Write ``df`` as the next version of the plain table ``name``, gate it on ``keys`` and publish it.

        ``extra_metrics`` are observed on the same pass as the write;
        ``helper_columns`` feed them and are dropped before writing. Raises
        ``KeyGateError`` (after removing the staged folder) when the key has
        duplicates or NULLs; the published table is then unchanged.
        """
        version = _new_version()
        path = f"{self.root}/{name}/{version}"
        observed, stats = _observed(_with_comments(df, comments or {}), extra_metrics or {}, helper_columns)
        try:
            observed.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
            report = key_gate(self.spark.read.schema(observed.schema).parquet(path), keys, name) if keys else None
        except BaseException:
            if path_exists(self.spark, path):
                remove_own_folder(self.spark, path)
            raise
        written = stats(report)
        self._publish(name, version, log_rows(written) if log_rows else (), lambda: self._register(name, path, observed.schema))
        return written

    def _write_parts(
        self,
        spec: TableSpec,
        df: DataFrame,
        keys: Sequence[str],
        shown: Parts | None,
        kept: Mapping[str, str],
        extra_metrics: Mapping[str, Column] | None = None,
        helper_columns: Sequence[str] = (),
        log_rows: LogRows | None = None,
    ) -> WriteStats:
        """Write ``df`` as new versions of its parts, gate them on ``keys`` and show them beside those in ``kept``."""
        version = _new_version()
        observed, stats = _observed(_with_comments(df, spec.comments), extra_metrics or {}, helper_columns)
        rows = observed.withColumn(PART, F.concat(spec.part(), F.lit(f"@{version}"))).hint("rebalance", PART)
        writer = rows.write.mode("append").format("parquet").option("compression", COMPRESSION).partitionBy(PART)
        reuse = shown is not None and self._accepts(shown.table, observed.schema)
        table = shown.table if reuse else f"{spec.name}__{version}"
        if reuse:
            self._add_columns(table, observed.schema)
        else:
            writer = writer.option("path", f"{self.root}/{spec.name}/{version}")
        try:
            writer.saveAsTable(f"{self.namespace}.{table}")
            written = [p for p in self._stored_parts(table) if p.endswith(f"@{version}")]
            report = key_gate(self.read(table).filter(F.col(PART).isin(written)), keys, spec.name) if keys else None
        except BaseException:
            self._discard_parts(table, version, reuse)
            raise
        # Spark leaves out the counting when it finds that there is nothing to write.
        done = stats(report) if written else WriteStats(0, **dict.fromkeys(extra_metrics or (), 0), gate=report)
        now = Parts(table, {**kept, **dict(p.split("@") for p in written)})
        self._publish(spec.name, version, log_rows(done) if log_rows else (), lambda: self._show(spec.name, now, observed.columns))
        return done

    def _stored_parts(self, table: str) -> list[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [unquote(r["partition"].removeprefix(f"{PART}=")) for r in rows]

    def _discard_parts(self, table: str, version: str, reuse: bool) -> None:
        """Remove the parts that this run wrote but never showed."""
        location = self.location(table)
        if location is None:
            return
        if not reuse:
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            remove_own_folder(self.spark, location)
            return
        for part in self._stored_parts(table):
            if part.endswith(f"@{version}"):
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION ({PART} = '{part}')")
        for folder in matching(self.spark, f"{location}/{PART}=*@{version}"):
            remove_own_folder(self.spark, folder)

    # ---- load modes -------------------------------------------------

    def full_refresh(
        self, spec: TableSpec, df: DataFrame, gate_keys: Sequence[str] | None = None, log_rows: LogRows | None = None
    ) -> WriteStats:
        """Replace every row. Columns only the old table has are kept, filled with NULL."""
        self.recover(spec.name)
        keys = spec.keys if gate_keys is None else gate_keys
        if known := self.exists(spec.name):
            for f in self.read(spec.name).schema.fields:
                if f.name not in df.columns:
                    df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        shown = self.parts(spec.name)
        if shown or (spec.part_by and not known):
            return self._write_parts(spec, df, keys, shown, {}, log_rows=log_rows)
        return self.write_version(spec.name, df, keys, spec.comments, log_rows=log_rows)

    def upsert(
        self,
        spec: TableSpec,
        df: DataFrame,
        newer_than: str | None = None,
        gate_keys: Sequence[str] | None = None,
        log_rows: LogRows | None = None,
    ) -> WriteStats:
        """Update rows whose key matches, insert the rest, never delete.

        A missing target is created from the source schema, so the first
        upsert inserts everything. See ``merge_upsert`` for column rules. Of a
        table in parts only those that ``df`` touches are read and replaced,
        and only the keys of ``df`` are checked: those stored are unique.
        """
        self.recover(spec.name)
        if not self.exists(spec.name):
            stats = self.full_refresh(spec, df, gate_keys, log_rows)
            stats.inserted, stats.updated, stats.changed = stats.rows_written, 0, 0
            return stats
        keys = spec.keys if gate_keys is None else gate_keys
        metrics = {name: F.count_if(F.expr(test)) for name, test in _MERGE_COUNTS.items()}
        options = dict(extra_metrics=metrics, helper_columns=_MERGE_MARKS, log_rows=log_rows)
        if (shown := self.parts(spec.name)) is None:
            merged = merge_upsert(self.read(spec.name), df, spec.keys, newer_than, mark_changes=True)
            return self.write_version(spec.name, merged, keys, spec.comments, **options)
        with self.staged(df, spec.name) as batch:
            if keys:
                key_gate(batch, keys, spec.name)
            old = self.touched(spec, batch, shown)
            merged = merge_upsert(self._rows_of(old), batch, spec.keys, newer_than, mark_changes=True)
            if not self._accepts(shown.table, merged.drop(*_MERGE_MARKS).schema):  # a column got a wider type: all parts get it
                old = shown
                merged = merge_upsert(self._rows_of(old), batch, spec.keys, newer_than, mark_changes=True)
            kept = {p: v for p, v in shown.versions.items() if p not in old.versions}
            return self._write_parts(spec, merged, (), shown, kept, **options)

    def touched(self, spec: TableSpec, batch: DataFrame, shown: Parts) -> Parts:
        """The parts of a table that hold or will hold keys of ``batch``; the list is as long as the table has parts at most."""
        parts = {r[0] for r in batch.select(spec.part()).distinct().collect()}
        return Parts(shown.table, {p: v for p, v in shown.versions.items() if p in parts})

    def _rows_of(self, parts: Parts) -> DataFrame:
        return self.read(parts.table).filter(F.col(PART).isin(parts.names())).drop(PART)

    def read_touched(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """The published rows among which the keys of ``batch`` can be: all of a plain table, or the parts it touches."""
        shown = self.parts(spec.name)
        return self.read(spec.name) if shown is None else self._rows_of(self.touched(spec, batch, shown))

    # ---- audit ------------------------------------------------------

    def append_audit(self, job: str, rows: Sequence[tuple]) -> None:
        """Append run-log rows that belong to no new table version; never overwrites earlier rows and never raises."""
        self.log.enter(self.log.prepare(job, f"note-{_new_version()}", rows))

    def audit(self) -> DataFrame:
        return self.log.read()


def _new_version() -> str:
    return f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def _replaced(name: str) -> str:
    """Where the old entry of a table waits while a new one is made."""
    return f"{name}__replaced"


def _described(f: T.StructField) -> str:
    text = f.metadata.get("comment")
    return "" if text is None else " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _observed(
    df: DataFrame, extra_metrics: Mapping[str, Column], helper_columns: Sequence[str]
) -> tuple[DataFrame, Callable[[GateReport | None], WriteStats]]:
    """``df`` counted while it is written, without its helper columns, and the function that gives the counts afterwards."""
    counts = Observation(f"write_{uuid.uuid4().hex[:8]}")
    rows = df.observe(counts, F.count(F.lit(1)).alias("rows_written"), *(c.alias(k) for k, c in extra_metrics.items()))

    def stats(gate: GateReport | None) -> WriteStats:
        got = counts.get
        return WriteStats(gate=gate, **{k: int(got.get(k) or 0) for k in ("rows_written", *extra_metrics)})

    return rows.drop(*helper_columns), stats


def _with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    for c, text in comments.items():
        if c in df.columns:
            df = df.withMetadata(c, {"comment": text})
    return df


_MERGE_MARKS = ("_in_target", "_in_source", "_changed")
_MERGE_COUNTS = {"inserted": "_in_source AND NOT _in_target", "updated": "_in_source AND _in_target", "changed": "_changed"}


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], newer_than: str | None = None, mark_changes: bool = False
) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` on ``keys``.

    * A matched row takes every source value, NULLs included.
    * Target rows missing from the source stay unchanged.
    * Source-only columns are added; they are NULL on untouched rows.
    * Target-only columns keep their value on update and are NULL on insert.
    * With ``newer_than``, a matched row is replaced only when the source's
      value of that column is at least the target's, so re-applying an older
      batch changes nothing.

    One full outer join on the key; columns ``_in_target``/``_in_source``
    mark where each row came from, for insert/update counts. With
    ``mark_changes``, ``_changed`` marks the matched rows that got another
    value, NULL being equal to NULL.
    """
    keys = list(keys)
    t = target.withColumn("_in_target", F.lit(True))
    s = source.withColumn("_in_source", F.lit(True))
    j = t.alias("t").join(s.alias("s"), keys, "full")
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_s = F.coalesce(F.col("_in_source"), F.lit(False))
    take_source = in_s
    if newer_than is not None:
        take_source = in_s & (~in_t | (F.col(f"s.{newer_than}") >= F.col(f"t.{newer_than}")))
    cols, differs = [], F.lit(False)
    for c in source.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in target.columns:
            cols.append(F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
            differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
        else:
            cols.append(F.when(take_source, F.col(f"s.{c}")).alias(c))
            differs = differs | F.col(f"s.{c}").isNotNull()
    for c in target.columns:
        if c not in source.columns:
            cols.append(F.col(f"t.{c}").alias(c))
    marks = [(in_t & take_source & differs).alias("_changed")] if mark_changes else []
    return j.select(*cols, in_t.alias("_in_target"), in_s.alias("_in_source"), *marks)


# ---- running a load with its audit row -----------------------------


@dataclass(frozen=True)
class AuditContext:
    module: str = "starweave"
    sub_module: str = "star"
    app_id: str | None = None


def run_load(
    wh: Warehouse,
    spec: TableSpec,
    build: Callable[[], DataFrame] | DataFrame,
    mode: str = "full_refresh",
    context: AuditContext = AuditContext(),
    newer_than: str | None = None,
    raise_errors: bool = True,
    gate: str = "staged",
) -> LoadResult:
    """Build, gate and write one table, and log one row about it.

    ``mode`` is ``"full_refresh"`` or ``"upsert"``. ``gate="staged"`` checks
    the key on the written version before publishing it, so a computed
    source runs once; ``gate="source"`` checks the source before anything
    is written, which suits raw tables whose key columns are cheap to scan.
    On failure the audit row has status ``Failure``, 0 rows and the whole
    error message; the error is re-raised unless ``raise_errors`` is false.
    """
    if mode not in ("full_refresh", "upsert"):
        raise ValueError(f"unknown load mode {mode!r}")
    if gate not in ("staged", "source"):
        raise ValueError(f"unknown gate placement {gate!r}")
    trigger = datetime.now(timezone.utc)
    t0 = time.monotonic()
    app_id = context.app_id or wh.spark.sparkContext.applicationId

    def logged(status: str, rows: int, *error: str | None) -> list[tuple]:
        return [(app_id, context.module, context.sub_module, spec.name, status, rows, time.monotonic() - t0, trigger, *(error or (None,) * 3))]

    try:
        df = build() if callable(build) else build
        gate_keys = None
        if gate == "source":
            key_gate(df, spec.keys, spec.name)
            gate_keys = ()
        log_rows = lambda stats: logged("Success", stats.rows_written)
        if mode == "full_refresh":
            stats = wh.full_refresh(spec, df, gate_keys, log_rows)
        else:
            stats = wh.upsert(spec, df, newer_than, gate_keys, log_rows)
    except Exception as exc:
        wh.append_audit(spec.name, logged("Failure", 0, type(exc).__name__, str(exc), traceback.format_exc()))
        if raise_errors:
            raise
        return LoadResult(spec.name, "Failure", 0, time.monotonic() - t0, None, exc)
    return LoadResult(spec.name, "Success", stats.rows_written, time.monotonic() - t0, stats)


def publish(wh: Warehouse, spec: TableSpec, build: Callable[[], DataFrame], **options) -> DataFrame:
    """Load ``spec`` with ``run_load`` and return the published table, read back by name.

    When the key gate rejects the load, nothing is written, the audit row
    records the failure, and the rows that were rejected are returned
    unpublished so the caller can inspect them. Any other error is raised.
    """
    result = run_load(wh, spec, build, raise_errors=False, **options)
    if result.status == "Success":
        return wh.read(spec.name)
    if isinstance(result.error, KeyGateError):
        log.warning("%s", result.error)
        return build()
    raise result.error
