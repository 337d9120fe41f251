"""Intermediate tables of the corpus operators, kept where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under the cluster's shared folder and read it back.

    The written table ends the lineage: a lost executor costs the tasks of
    the stages that follow, never the work that made the table.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_keys(df: DataFrame) -> DataFrame:
    """Rename ``doc_id`` and ``text_hash`` of a table about documents for ``same_document``."""
    return df.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})


def same_document(docs: DataFrame, keys: DataFrame) -> Column:
    """Join condition: ``keys`` (from ``document_keys``) is about this row of ``docs``, whose id may be NULL or repeat."""
    return docs["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(docs["text"]) == keys["_hash"])


def documents(spark, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
