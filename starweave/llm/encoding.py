"""Encode documents into BPE token ids and decode them, cutting texts where no token can reach across."""

from __future__ import annotations

from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.bpe import CHUNKS, SPLIT, Vocabulary, default_path, merge_pairs
from starweave.llm.columns import with_text_columns
from starweave.llm.storage import documents


def joined_pairs(tokens: list[bytes]) -> bytearray:
    """For each pair of bytes, at ``first << 8 | second``: 1 if it occurs inside some token."""
    table = bytearray(1 << 16)
    for t in tokens:
        for a, b in zip(t, t[1:]):
            table[a << 8 | b] = 1
    return table


def forced_fragments(piece: bytes, joined: bytearray) -> list[bytes]:
    """Cut ``piece`` between every two bytes that no token holds side by side.

    No merge can cross such a place, so the ids of the piece are those of its
    fragments in a row.
    """
    cuts = [i for i in range(1, len(piece)) if not joined[piece[i - 1] << 8 | piece[i]]]
    return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the BPE ids of ``text`` as little-endian unsigned 32-bit integers.

    Ids equal those of the ``tokenizers`` library for the same vocabulary
    file without added special tokens; a special token's text inside a
    document becomes its id, as is that library's default. A NULL or empty
    text gives an empty value.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer or default_path()))

    def begin():
        v = vocabulary.value
        merges, byte_ids, special = v.merges, v.byte_ids, v.special_pattern
        joined = joined_pairs(v.token_bytes)
        special_ids = {k: i.to_bytes(4, "little") for k, i in v.special.items()}

        def encode_fragment(fragment: bytes) -> bytes:
            ids = [byte_ids[b] for b in fragment]
            merge_pairs(ids, merges)
            return array("I", [i for i in ids if i >= 0]).tobytes()

        fragments = v.memo("fragments", encode_fragment)

        def encode_chunk(chunk: str) -> bytes:
            pieces = (p.encode() for p in SPLIT.findall(chunk))
            return b"".join(fragments[f] for p in pieces for f in forced_fragments(p, joined))

        chunks = v.memo("chunks", encode_chunk)

        def ids_of(value: str) -> bytes:
            if special is None:
                return b"".join(map(chunks.__getitem__, CHUNKS.findall(value)))
            parts = special.split(value)
            return b"".join(
                special_ids[p] if i % 2 else b"".join(map(chunks.__getitem__, CHUNKS.findall(p))) for i, p in enumerate(parts)
            )

        return lambda column: [pa.array([ids_of(x) if x else b"" for x in column.to_pylist()], pa.binary())]

    return with_text_columns(docs, text, "token_ids binary", begin)


def decode(encoded: DataFrame, tokenizer: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text that the ids in column ``ids`` stand for, special tokens included.

    Bytes that are not valid UTF-8 become U+FFFD. NULL ids give an empty text.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer or default_path()).token_bytes)

    def begin():
        token = vocabulary.value.__getitem__

        def text_of(value: bytes) -> str:
            return b"".join(map(token, array("I", value))).decode("utf-8", "replace")

        return lambda column: [pa.array([text_of(x) if x else "" for x in column.to_pylist()], pa.string())]

    return with_text_columns(encoded, ids, "decoded string", begin)


def document_encoding_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Encode every document, decode it again, and return digests that prove both directions."""
    done = decode(encode(documents(spark, source_root).select("doc_id", "text")).drop("text"))
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
