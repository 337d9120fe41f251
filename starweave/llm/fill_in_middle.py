"""Rearrange documents so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix, which leave as pieces of at
most ``PIECE_UNITS`` units. Spark deals the pieces out by document and sorts
them by their place in the output; a task then reads one piece after the
other and never holds a whole text. The original comes back the same way:
the pieces of the output are sorted again by the section they stand in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.storage import documents
from starweave.llm.words import slices, text_bytes, words_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PIECE_UNITS = 1000

#: About the whole document; only its first piece carries these.
_ABOUT = "n long, form string, prefix_chars long, middle_chars long"
_PIECE = f"text_hash long, position long, piece binary, {_ABOUT}"
_SECTION = f"text_hash long, section int, position long, piece binary, {_ABOUT}, copies long, output_sha256 string"
_DIGESTS = f"{_ABOUT}, output_sha256 string, restored_sha256 string"


def _with_id(docs: DataFrame, fields: str) -> T.StructType:
    return T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T.StructType.fromDDL(fields)])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _sections(seed: int, doc_id, n: int, raw: bytes, rate: int, suffix_first: int) -> tuple[str, int, int, list[tuple[bytes, int, int]]]:
    """Form, ends of prefix and middle, and the sections of the output: marker, first unit, end."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    first, second = sorted((one % (n + 1), two % (n + 1)))
    if not raw or chosen % 100 >= rate or any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", first, second, [(b"", 0, n)]
    prefix, suffix, middle = (PREFIX, 0, first), (SUFFIX, second, n), (MIDDLE, first, second)
    return ("spm", first, second, [suffix, prefix, middle]) if order % 100 < suffix_first else ("psm", first, second, [prefix, suffix, middle])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Cut every text and return the pieces of its rearranged form, each with its ``position`` in the output.

    Units are words with the white space before them, and white space at the
    end. Where the two cuts fall, and whether and how a document is rearranged,
    follows from ``seed`` and ``doc_id`` alone. ``rate`` percent of the
    documents are rearranged, of which ``suffix_first`` percent get the form
    ``spm`` (suffix, prefix, middle) and the others ``psm``. Empty texts and
    texts that hold a marker stay ``plain``.

    A NULL text counts as empty, and a NULL ``doc_id`` as an empty one. Rows
    are told apart by ``doc_id`` and ``text_hash``; those that repeat give equal
    pieces. ``output_texts`` puts the pieces together.
    """
    schema = _with_id(docs, _PIECE)
    arrow = _arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column, rows = part.column("text"), []
                words = words_of(column, lower=False)
                data, offsets = text_bytes(column)
                ids, hashes = part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist()
                for i, (doc_id, text_hash) in enumerate(zip(ids, hashes)):
                    low, high = int(offsets[i]), int(offsets[i + 1])
                    raw, characters = data[low:high].tobytes(), (data[low:high] & 0xC0) != 0x80
                    ends = [0, *(words.ends[words.rows[i] : words.rows[i + 1]] - low).tolist()]
                    if ends[-1] < len(raw):
                        ends.append(len(raw))
                    n = len(ends) - 1
                    form, first, second, sections = _sections(seed, doc_id, n, raw, rate, suffix_first)
                    about = [n, form, None, None]
                    if form != "plain":
                        about[2:] = int(np.count_nonzero(characters[: ends[first]])), int(np.count_nonzero(characters[ends[first] : ends[second]]))
                    position = 0
                    for marker, start, end in sections:
                        for at in range(start, max(end, start + 1), PIECE_UNITS):
                            piece = raw[ends[at] : ends[min(at + PIECE_UNITS, end)]] if at < end else b""
                            rows.append((doc_id, text_hash, position, marker + piece if at == start else piece, *about))
                            about, position = [None] * 4, position + 1
                yield _batch(rows, arrow)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, schema)


def output_texts(pieces: DataFrame) -> DataFrame:
    """Put the pieces of ``fill_in_middle`` together: ``doc_id``, ``form`` and ``text``, one row per different document."""
    whole = F.array_join(F.transform(F.sort_array(F.collect_set(F.struct("position", F.col("piece").cast("string").alias("piece")))), lambda p: p["piece"]), "")
    return pieces.groupBy("doc_id", "text_hash").agg(F.max("form").alias("form"), whole.alias("text")).drop("text_hash")


def _read_output(batches: Iterator[pa.RecordBatch], arrow: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Digest each output as its pieces pass; send them on with the section they stand in, then the digest.

    The section is read from the output: a marker opens it. Repeated rows bring each piece again, one after the other.
    """
    order = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    document, about, last, section, copies, digest = None, (), -1, 0, 0, None

    def closing() -> tuple:
        return (*document, 3, 0, None, *about, copies, digest.hexdigest())

    for batch in batches:
        rows = []
        for doc_id, text_hash, position, piece, *details in zip(*(c.to_pylist() for c in batch.columns)):
            if document != (doc_id, text_hash):
                if document:
                    rows.append(closing())
                document, about, last, section, copies, digest = (doc_id, text_hash), details, -1, 0, 0, hashlib.sha256()
            copies += position == 0
            if position == last:
                continue
            last = position
            digest.update(piece)
            if about[1] != "plain" and piece[:3] in order:
                section, piece = order[piece[:3]], piece[3:]
            rows.append((doc_id, text_hash, section, position, piece, None, None, None, None, None, None))
        if rows:
            yield _batch(rows, arrow)
    if document:
        yield _batch([closing()], arrow)


def _read_restored(batches: Iterator[pa.RecordBatch], arrow: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Digest the pieces in the order of the original text, up to the row that closes the document."""
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        for doc_id, _, section, _, piece, *about, copies, output in zip(*(c.to_pylist() for c in batch.columns)):
            if section < 3:
                digest.update(piece)
                continue
            rows += [(doc_id, *about, output, digest.hexdigest())] * copies
            digest = hashlib.sha256()
        if rows:
            yield _batch(rows, arrow)


def checked_outputs(pieces: DataFrame) -> DataFrame:
    """Digest every output of ``fill_in_middle`` and the text restored from it; equal rows in, equal rows out.

    The pieces are shuffled once, by document. Both sorts happen inside the
    partitions and spill, so that a text of any length passes in small pieces.
    """
    document = ["doc_id", "text_hash"]
    sections, digests = _with_id(pieces, _SECTION), _with_id(pieces, _DIGESTS)
    arrow_sections, arrow_digests = _arrow(sections), _arrow(digests)
    in_output_order = pieces.repartition(*document).sortWithinPartitions(*document, "position")
    outputs = in_output_order.mapInArrow(lambda batches: _read_output(batches, arrow_sections), sections)
    in_text_order = outputs.sortWithinPartitions(*document, "section", "position")
    return in_text_order.mapInArrow(lambda batches: _read_restored(batches, arrow_digests), digests)


def document_fill_in_middle_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and prove that every one can be restored."""
    return checked_outputs(fill_in_middle(documents(spark, source_root)))
