"""Lookup joins used when codes are decoded through shared lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions import norm_key


def code_lookup(
    df: DataFrame,
    lookup: DataFrame,
    code: str | Column,
    slice_col: str,
    slice_value: object,
    code_col: str,
    label_col: str,
    out: str,
    default: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Decode ``code`` through one slice of a shared lookup table, with a default.

    The slice test is applied to the lookup before the left join, so no row
    of ``df`` is lost when its code is missing. Codes compare normalized, or
    as they are with ``exact``; of several labels of a code the first one
    counts, so a repeated entry cannot multiply rows.
    """
    as_key = (lambda c: c if isinstance(c, Column) else F.col(c)) if exact else norm_key
    codes = (
        lookup.filter(F.col(slice_col) == F.lit(slice_value))
        .select(as_key(code_col).alias("_code"), F.col(label_col).alias("_label"))
        .groupBy("_code")
        .agg(F.min("_label").alias("_label"))
    )
    key = as_key(code if isinstance(code, Column) else F.col(code))
    joined = df.withColumn("_key", key).join(codes, F.col("_key") == F.col("_code"), "left")
    label = F.col("_label") if default is None else F.coalesce(F.col("_label"), F.lit(default))
    return joined.withColumn(out, label).drop("_key", "_code", "_label")


def chained_lookup(df: DataFrame, steps: Sequence[tuple[DataFrame, str, str, Sequence[str]]]) -> DataFrame:
    """Left-join through a chain of lookups; each step is (lookup, left column, lookup key, columns to add).

    A later step may use a column added by an earlier one, so a bridge table
    leads to a second lookup, and one lookup may serve two roles under
    different column names.
    """
    out = df
    for i, (lookup, left_col, key_col, take) in enumerate(steps):
        alias = f"_k{i}"
        right = lookup.select(norm_key(key_col).alias(alias), *take)
        out = out.join(right, norm_key(out[left_col]) == right[alias], "left").drop(alias)
    return out
