"""Version handling for feeds that re-send rows: latest version, as-of snapshots, changes.

All of these group or join on the business key; none uses a window over a
whole key, so a key that carries a large share of the rows is reduced by
map-side partial aggregation, or split by range partitioning, instead of
being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

_PACK = "_latest"


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Implemented as ``max(struct(order_col, *rest))`` per key, which Spark
    aggregates partially on the map side, so re-sent copies collapse before
    the shuffle. Ties on ``order_col`` are broken by the remaining columns,
    which keeps the result deterministic. NULL keys form one group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias(_PACK)
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(k) if k in keys else F.col(f"{_PACK}.{k}").alias(k) for k in df.columns]
    )


def latest_rows_with_ties(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the greatest value of its key; ties all stay.

    The maximum per key is a partial aggregation; the rows are then kept by a
    semi join on (key, maximum), so no row is duplicated and a key's rows are
    spread by their order value rather than sent to one task.
    """
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(order_col).alias("_top"))
    cond = [df[k].eqNullSafe(top[k]) for k in keys] + [df[order_col] == top["_top"]]
    return df.join(top, cond, "left_semi")


def snapshot_as_of(df: DataFrame, keys: Sequence[str], order_col: str, before: F.Column) -> DataFrame:
    """The feed as it stood just before ``before``: each key's latest row loaded earlier.

    The bound is a literal comparison on a raw column, so it reaches the
    parquet scan as a pushed filter.
    """
    return latest_version(df.filter(F.col(order_col) < before), keys, order_col)


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and each of ``cols``: the values of the row before it within its key.

    A per-key window would sort every version of a key in one task. Instead
    all rows are range-partitioned on (key, order) -- which splits a key with
    very many versions across tasks -- sorted within each partition, and
    numbered with ``monotonically_increasing_id``, whose ids are consecutive
    inside a partition. The lineage is cut with ``checkpoint()`` so the ids
    stay fixed. A row's predecessor is the id just below it, or for a
    partition's first row the last id of the previous non-empty partition,
    taken from a table with one row per partition. The predecessor is then
    found with an equi-join on the id, whose keys are spread evenly, and kept
    only when it belongs to the same key.
    """
    spark = df.sparkSession
    keys, cols = list(keys), list(cols)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, *keys, order_col).sortWithinPartitions(*keys, order_col)
    ided = ordered.withColumn("_id", F.monotonically_increasing_id())
    ensure_checkpoint_dir(spark)
    ided = ided.checkpoint(eager=True)
    part_of = F.shiftright(F.col("_id"), 33)
    position = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per non-empty partition: bounded by the partition count, so broadcasting it is safe.
    bounds = ided.groupBy(part_of.alias("_part")).agg(F.max("_id").alias("_last"))
    bounds = bounds.withColumn("_prev_last", F.lag("_last").over(Window.orderBy("_part"))).select("_part", "_prev_last")
    left = ided.join(F.broadcast(bounds), part_of == F.col("_part")).withColumn(
        "_prev_id", F.when(position > 0, F.col("_id") - 1).otherwise(F.col("_prev_last"))
    )
    carried = [order_col, *cols]
    right = ided.select(
        F.col("_id").alias("_rid"),
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[F.col(c).alias(f"_rv_{c}") for c in carried],
    )
    j = left.join(right, left["_prev_id"] == right["_rid"], "left")
    same_key = _all([F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]) & F.col("_rid").isNotNull()
    out = j.select(*df.columns, *[F.when(same_key, F.col(f"_rv_{c}")).alias(f"prev_{c}") for c in carried])
    return out


def version_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    flags: dict[str, Sequence[str]],
) -> DataFrame:
    """Compare each version of a key with the one before it.

    ``flags`` maps an output flag name to the columns it watches; a flag is
    true when any watched column differs from the previous version, with
    NULL equal to NULL. Versions where no flag is set are left out. Exact
    repeats of a version collapse first (partially aggregated), then
    ``with_previous`` pairs each version with its predecessor without
    gathering a key's versions in one task.
    """
    keys = list(keys)
    watched = sorted({c for cols in flags.values() for c in cols})
    versions = df.select(*keys, order_col, *watched).dropDuplicates([*keys, order_col])
    paired = with_previous(versions, keys, order_col, watched)
    out = paired.select(
        *keys,
        order_col,
        F.col(f"prev_{order_col}"),
        *[_any([~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in cols]).alias(name) for name, cols in flags.items()],
    )
    return out.filter(F.col(f"prev_{order_col}").isNotNull() & _any([F.col(n) for n in flags]))


def _all(conds: Sequence[F.Column]) -> F.Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: Sequence[F.Column]) -> F.Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
