"""Raw extracts stored as one parquet table per source relation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Sources:
    """Lazy access to the raw extract tables under one folder (``<root>/<name>.parquet``).

    Reading is declarative: filters and column selections applied later
    reach the parquet scan as pushed filters and a pruned read schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """The same extracts with some of them replaced, for example by an earlier state of a feed."""
        out = Sources(self.spark, self.root)
        out._cache = self._cache | tables
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
