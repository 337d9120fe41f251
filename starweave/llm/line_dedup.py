"""Remove lines that many documents repeat, with DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.storage import document_keys, documents, same_document

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line as it is compared: without white space at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def line_flags(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines to drop: ``doc_id``, ``text_hash`` and ``dropped``, one boolean for each line in order.

    Only documents that lose a line are listed. A line is dropped where its
    key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents, except in the largest ``doc_id`` that holds it.
    Rows without a ``doc_id`` don't count as documents, but lose such lines too.
    """
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), line_key)).alias("line_no", "key"),
    ).select(
        "doc_id",
        "text_hash",
        "line_no",
        F.when(F.length("key") >= min_chars, F.struct(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))).alias("key"),
    )
    common = (
        lines.filter("key is not null")
        .groupBy("key")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
        .select(F.col("key.a").alias("a"), F.col("key.b").alias("b"), "keeper")
    )
    # A line without a key can't match; its own hash spreads it over the partitions.
    marked = lines.select(
        "doc_id", "text_hash", "line_no",
        F.coalesce("key.a", F.xxhash64("text_hash", "line_no")).alias("a"), F.coalesce("key.b", F.lit(0)).alias("b"),
        F.col("key").isNotNull().alias("long_enough"),
    ).join(common.withColumn("long_enough", F.lit(True)), ["a", "b", "long_enough"], "left")
    dropped = F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    return (
        marked.groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("line_no", dropped.alias("dropped"))).alias("lines"), F.max(dropped).alias("any"))
        .filter("any")
        .select("doc_id", "text_hash", F.col("lines").alias("_lines"))
        .select("doc_id", "text_hash", F.expr("transform(sort_array(_lines), x -> x.dropped)").alias("dropped"))
    )


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop the lines that ``line_flags`` names and join the others by line feeds, in order.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``; columns
    of these names are replaced. A NULL or empty text is one empty line. Rows
    that repeat are treated alike, and every row stays.
    """
    flags = document_keys(line_flags(docs.select("doc_id", "text"), min_chars, min_docs))
    text, dropped = F.coalesce(docs["text"], F.lit("")), flags["dropped"]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.get(dropped, i)), "\n")
    new = {
        "n_lines": F.size(F.split(text, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size(F.filter(dropped, lambda d: d)), F.lit(0)).cast("long"),
        "kept_text": F.when(dropped.isNull(), text).otherwise(kept),
    }
    others = [docs[f"`{c}`"] for c in docs.columns if c.lower() not in new]
    return docs.join(flags, same_document(docs, flags), "left").select(*others, *(c.alias(n) for n, c in new.items()))


def document_line_dedup_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Strip boilerplate lines from every document and return what was dropped with a digest of the rest."""
    out = drop_common_lines(documents(spark, source_root).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
