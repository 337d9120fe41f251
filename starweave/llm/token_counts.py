"""Count the BPE tokens of documents without producing token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.bpe import CHUNKS, SPLIT, Vocabulary, default_path, merge_pairs
from starweave.llm.columns import with_text_columns
from starweave.llm.storage import documents

CONTEXT_TOKENS = 1024


def token_counts(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text`` under a byte-level BPE vocabulary.

    Every piece starts with one symbol per byte, and each merge of a
    lowest-ranked adjacent pair takes one symbol away, so the count is the
    number of bytes minus the number of merges. The text of a special token
    counts as one. A NULL or empty text has no tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer or default_path()))

    def begin():
        v = vocabulary.value
        merges, byte_ids, special = v.merges, v.byte_ids, v.special_pattern

        def count_chunk(chunk: str) -> int:
            n = 0
            for piece in SPLIT.findall(chunk):
                symbols = [byte_ids[b] for b in piece.encode()]
                n += len(symbols) - merge_pairs(symbols, merges)
            return n

        counts = v.memo("counts", count_chunk)

        def count(value: str) -> int:
            parts = special.split(value) if special else [value]
            return len(parts) // 2 + sum(sum(map(counts.__getitem__, CHUNKS.findall(p))) for p in parts[::2])

        return lambda column: [pa.array([count(v) if v else 0 for v in column.to_pylist()], pa.int64())]

    return with_text_columns(docs, text, "n_tokens long", begin)


def document_token_counts_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Size every document in tokens and mark those that exceed one training context."""
    counted = token_counts(documents(spark, source_root).select("doc_id", "text"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
