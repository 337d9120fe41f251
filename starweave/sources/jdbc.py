"""Reading source relations from operational databases over JDBC.

Both readers raise on failure instead of returning nothing, so a broken
extract can never be published as an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_subquery_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read an aliased subquery ``(query) src`` as a table.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel, one per task; without them the whole result
    comes through a single connection, which does not scale. The query runs
    in the source database, so keep its joins there only when that is where
    the data lives; otherwise read the base relations and join in Spark.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) src")
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    driver: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a bare query through the ``query`` option (one partition; the option rejects bounds)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if driver:
        reader = reader.option("driver", driver)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of an integer column, for partitioned reads."""
    row = jdbc_query_scan(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", properties=properties).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return 0, 0
    return int(lo), int(hi)
