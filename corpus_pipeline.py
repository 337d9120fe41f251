"""Turn raw documents into token ids for training: filter, de-duplicate, decontaminate, encode.

Each stage takes ``(spark, docs, source_root)`` and returns the documents it
keeps with the columns they came with; the last one adds their token ids.
``run`` writes what a stage returns as a table that the next one reads, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.decontamination import drop_leaks
from starweave.llm.encoding import encode
from starweave.llm.line_dedup import drop_common_lines
from starweave.llm.near_duplicates import drop_near_duplicates
from starweave.llm.quality_rules import judge, measure
from starweave.llm.storage import documents, saved

OPERATOR_COLUMNS = ("doc_id", "text", "source")


def _with_own_names(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stage`` with the columns it doesn't know out of its way, so that none shares a name with its own."""
    names = {c: c if c in OPERATOR_COLUMNS else f"_column_{i}" for i, c in enumerate(docs.columns)}
    out = stage(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())))
    return out.select(*(F.col(n).alias(c) for c, n in names.items()))


def keep_good(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are stricter for hosts with a poor record."""
    # Written first, as the hosts' record and the verdicts both need the measures.
    return _with_own_names(docs, lambda d: judge(saved(measure(d), "measured-documents")).filter("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop lines that many documents repeat; ``n_chars`` follows the text that is left.

    Documents that lose all their words, such as all copies of a text but the last, go as a whole.
    """

    def shorten(d: DataFrame) -> DataFrame:
        left = drop_common_lines(d).filter((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
        return left.withColumn("text", F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text")))

    out = _with_own_names(docs, shorten)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that hold a benchmark question, re-parameterised ones too."""
    return drop_leaks(docs, spark.read.parquet(f"{source_root.rstrip('/')}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Add each text's BPE ids (``token_ids``, unsigned 32-bit little-endian) and their number."""
    return encode(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, source_root: str) -> DataFrame:
    """Apply all stages to the documents under ``source_root``."""
    docs = documents(spark, source_root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_root), name.replace(" ", "-"))
    return docs
