"""Key checks, row comparisons and previews used before and after loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyGateError(ValueError):
    """A load was rejected because its key has duplicates or NULLs."""

    def __init__(self, table: str, report: "GateReport"):
        self.table = table
        self.report = report
        super().__init__(report.message(table))


class SchemaMismatchError(ValueError):
    """Two frames that should be compared do not have the same columns and types."""


@dataclass(frozen=True)
class GateReport:
    keys: tuple[str, ...]
    duplicate_keys: int
    null_rows: int

    @property
    def passed(self) -> bool:
        return self.duplicate_keys == 0 and self.null_rows == 0

    def message(self, table: str) -> str:
        # Duplicates are reported before NULLs, as the load checks them first.
        if self.duplicate_keys:
            return f"{table}: {self.duplicate_keys} key value(s) of ({', '.join(self.keys)}) occur more than once"
        if self.null_rows:
            return f"{table}: {self.null_rows} row(s) have a NULL in key ({', '.join(self.keys)})"
        return f"{table}: key ({', '.join(self.keys)}) is unique and complete"


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Each key value found on more than one row, with its number of rows.

    NULLs in a key column group together as one value.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole rows with a NULL in any listed column; blank strings pass."""
    return df.filter(_any_null(list(cols)))


def gate_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``duplicate_keys`` and ``null_rows`` for ``keys``, from one grouping pass.

    Only the key columns are read, and the per-key counts are combined on
    the map side before the shuffle.
    """
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(_any_null(keys), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def gate_report(df: DataFrame, keys: Sequence[str]) -> GateReport:
    row = gate_counts(df, keys).first()
    return GateReport(tuple(keys), int(row["duplicate_keys"]), int(row["null_rows"]))


def key_gate(df: DataFrame, keys: Sequence[str], table: str = "table") -> GateReport:
    """Raise ``KeyGateError`` when ``keys`` has duplicates or NULLs; duplicates are reported first."""
    report = gate_report(df, keys)
    if not report.passed:
        raise KeyGateError(table, report)
    return report


def gate_checks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The two gate checks as rows: (check_name, position, offending, failed)."""
    counts = gate_counts(df, keys)
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("duplicate").alias("check_name"), F.lit(1).alias("position"), F.col("duplicate_keys").alias("offending")),
                F.struct(F.lit("null").alias("check_name"), F.lit(2).alias("position"), F.col("null_rows").alias("offending")),
            )
        )
    ).withColumn("failed", F.col("offending") > 0)


def check_same_schema(left: DataFrame, right: DataFrame) -> None:
    """Raise ``SchemaMismatchError`` unless both frames have the same column names and types."""
    lt = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    rt = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    if lt != rt:
        raise SchemaMismatchError(f"schemas differ: {lt} vs {rt}")


def table_diff(left: DataFrame, right: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows found more often on one side than the other, ignoring row order and ``ignore``.

    Rows compare as whole tuples with multiplicity and NULL equal to NULL.
    Both sides are tagged +1 / -1 and summed per tuple in one aggregation,
    which the map side pre-combines, so there is a single shuffle and no
    join. Output: ``side`` ('left_only' or 'right_only'), the compared
    columns and ``copies``.
    """
    check_same_schema(left, right)
    cols = [c for c in left.columns if c not in set(ignore)]
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    net = tagged.groupBy(*cols).agg(F.sum("_side").alias("_net")).filter(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        *cols,
        F.abs(F.col("_net")).cast("bigint").alias("copies"),
    )


def bounded_preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; planned as a per-partition top-n, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def rows_with_repeated_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs on more than one row (all copies), without fan-out."""
    dups = duplicate_keys(df, keys).select(*keys)
    return df.join(dups, [df[k].eqNullSafe(dups[k]) for k in keys], "left_semi")
