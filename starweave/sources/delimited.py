"""Delimited text files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read delimited files with a header, ignoring leading spaces of each field.

    A declared schema avoids a second pass over the files for inference and
    fixes the types; without one the schema is inferred. Empty fields read as
    NULL. The files are split across tasks by size, so many or large files
    read in parallel.
    """
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "true")
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .option("mode", "FAILFAST")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(
    df: DataFrame, path: str, sep: str = ",", timestamp_format: str = TIMESTAMP_FORMAT, keep_leading_spaces: bool = False
) -> None:
    """Write ``df`` as delimited files with a header line, one file per partition.

    NULL is written as an empty field. With ``keep_leading_spaces`` the
    values are written exactly, leading spaces included.
    """
    (
        df.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", str(not keep_leading_spaces).lower())
        .option("sep", sep)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .mode("errorifexists")
        .csv(path)
    )
