"""Find benchmark questions inside documents, also where their numbers, names or units were changed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.storage import document_keys, documents, same_document, saved
from starweave.llm.words import mix, runs, slices, text_bytes, words_of

WINDOW = 5
#: Words of a window that must be neither number, name nor unit; with fewer it says too little.
LEAST_LITERAL = 3
#: Share of a question's windows that a document must hold.
LEAST_SHARE = 0.5

NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million half twice"
UNITS = (
    "m cm mm km kg g mg lb lbs oz l ml ft inch inches feet foot mile miles meter meters metre metres liter liters litre litres gram grams "
    "kilogram kilograms kilometer kilometers pound pounds ounce ounces dollar dollars cent cents euro euros second seconds minute minutes "
    "hour hours day days week weeks month months year years percent degrees mph kmh"
)

#: Bits of the filter that keeps windows of no question from being shuffled. Its size is fixed: 2 MB.
FILTER_BITS = 24

_WORD = bytes(b if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_DIGIT = bytes(48 <= b <= 57 for b in range(256))
_NUMBER, _NAME, _UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))
_WINDOWS = "n long, at long, window long, slots array<long>"


def _hashes(words: str) -> np.ndarray:
    return np.sort(words_of(pa.array([words])).hashes)


def _capital(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a capital of A-Z or of U+00C0 to U+00DE stands at each byte position."""
    first, second = np.r_[data, 0, 0, 0][at], np.r_[data, 0, 0, 0][at + 1]
    return (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all rows with placeholders, the words they stand for (0 for others), and where each row starts.

    Words are runs of letters and digits. A word with a digit, or a number
    word, is a number; a capitalised word a name, unless its second letter is a
    capital too; a unit word after a number a unit. Numbers that one mark joins (``1,000``, ``3.5``) are one placeholder.
    """
    data, offsets = text_bytes(column)
    lowered = data.copy()
    accented = 1 + np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E))
    lowered[accented] += 32  # words_of lowers A-Z only
    plain = lowered.tobytes().translate(_WORD)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(plain)]
    words = words_of(pa.LargeStringArray.from_buffers(len(column), buffers[1], buffers[2]))
    h, n = words.hashes, len(words.hashes)
    if not n:
        return h, h, words.rows
    digits = np.zeros(len(data) + 1, np.int64)
    np.cumsum(np.frombuffer(plain.translate(_DIGIT), np.uint8), out=digits[1:])
    number = (digits[words.ends] > digits[words.starts]) | np.isin(h, _hashes(NUMBER_WORDS))
    letter = words.starts + 1 + (data[words.starts] == 0xC3)
    name = ~number & _capital(data, words.starts) & ~_capital(data, letter)
    same_row = np.ones(n, bool)
    same_row[words.rows[:-1][words.rows[:-1] < n]] = False
    after_number = same_row & np.r_[False, number[:-1]]
    unit = after_number & np.isin(h, _hashes(UNITS)) & ~number & ~name
    joined = np.r_[False, words.starts[1:] - words.ends[:-1] == 1]
    joined &= data[np.maximum(words.starts - 1, 0)] != 32
    repeats = number & after_number & joined
    slot = number | name | unit
    out = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], h)
    keep = np.flatnonzero(~repeats)
    return out[keep], np.where(slot, h | np.uint64(1), np.uint64(0))[keep], np.searchsorted(keep, words.rows)


def template_windows(docs: DataFrame, keys: list[str], text: str = "text", only: np.ndarray | None = None) -> DataFrame:
    """Every window of ``WINDOW`` template words: ``keys``, ``n`` (windows of the row), ``at``, ``window`` and its ``slots``.

    ``only``, a table of ``2**FILTER_BITS`` bits, leaves out windows whose bit is not set.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(only)
    rows = docs.select(*keys, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            for part in slices(batch, text):
                words, values, starts = templates(part.column(text))
                if len(words) < WINDOW:
                    continue
                row = np.repeat(np.arange(part.num_rows), np.diff(starts))
                literal = np.zeros(len(words) + 1, np.int64)
                np.cumsum(values == 0, out=literal[1:])
                last = len(words) - WINDOW + 1
                good = (row[:last] == row[WINDOW - 1 :]) & (literal[WINDOW:] - literal[:last] >= LEAST_LITERAL)
                n = np.bincount(row[:last][good], minlength=part.num_rows)
                windows = runs(words, WINDOW)
                if bits is not None:
                    place = windows >> np.uint64(64 - FILTER_BITS)
                    good &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
                i = np.flatnonzero(good)
                slots = [[int(v) for v in values[k : k + WINDOW].view(np.int64) if v] for k in i]
                made = [pa.array(n[row[i]]), pa.array(i - starts[row[i]]), pa.array(windows[i].view(np.int64)), pa.array(slots, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*(part.column(k).take(pa.array(row[i])) for k in keys), *made], [*keys, "n", "at", "window", "slots"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    return rows.mapInArrow(run, f"{fields}, {_WINDOWS}")


def _window_filter(questions: DataFrame) -> np.ndarray:
    """The bits of all questions' windows, merged on the executors; the driver gets at most 2**(FILTER_BITS - 6) numbers."""
    place = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    words = questions.groupBy(F.shiftright(place, 6).alias("w")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63))")).alias("b"))
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for r in words.toLocalIterator():
        out[r.w] = r.b
    return out.view(np.uint8)


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each placement's ``windows`` by the ``places`` of those that agree on its values, and whether all values are the ``same``.

    A value of the question stands for what it stands for in most windows, in a tie for itself.
    """
    for batch in batches:
        places, same = [], []
        for windows in batch.column("windows").to_pylist():
            pairs = [set(zip(w["own"], w["slots"])) for w in windows]
            counts = Counter(p for some in pairs for p in some)
            usual: dict[int, tuple[int, bool, int]] = {}
            for (o, v), n in counts.items():
                usual[o] = max(usual.get(o, (0, False, 0)), (n, o == v, v))
            rare = {(o, v) for o, v in counts if usual[o][2] != v}
            places.append([w["place"] for w, some in zip(windows, pairs) if not some & rare])
            same.append(all(o == v for o, v in counts))
        kept = [c for c in batch.schema.names if c != "windows"]
        made = [pa.array(places, pa.list_(pa.int64())), pa.array(same, pa.bool_())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, "places", "same"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold a benchmark question: ``doc_id, text_hash, item_id, share, verbatim``.

    Documents and questions meet in their template windows. On each placement
    of a question in a document, every value of the question should stand for
    one value of the document: the one it stands for in most windows. Windows
    where it stands for another one don't count, the others do: one misspelt
    name doesn't hide a question. A question leaks if ``least_share`` of its
    windows are left.
    ``verbatim`` tells whether all its values are its own. Questions without
    any full window are too short to be recognised. NULL texts hold nothing,
    rows that repeat give one result, and without documents or questions there
    are no rows.
    """
    questions = saved(template_windows(benchmark.select("item_id", "text"), ["item_id"]), "questions")
    found = template_windows(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), ["doc_id", "text_hash"], only=_window_filter(questions))
    questions = questions.select("item_id", F.col("n").alias("n_windows"), F.col("at").alias("place"), "window", F.col("slots").alias("own"))
    keys = ["doc_id", "text_hash", "item_id", "n_windows"]
    placed = found.drop("n").join(questions, "window").groupBy(*keys, (F.col("at") - F.col("place")).alias("placement")).agg(
        F.collect_set(F.struct("place", "own", "slots")).alias("windows")
    )
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.select(*keys).schema)
    return (
        placed.select(*keys, "windows")
        .mapInArrow(_agreeing, f"{fields}, places array<long>, same boolean")
        .filter(F.size("places") > 0)
        .groupBy(*keys)
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.every("same").alias("verbatim"))
        .withColumn("share", F.size("places") / F.col("n_windows"))
        .filter(F.col("share") >= least_share)
        .select("doc_id", "text_hash", "item_id", "share", "verbatim")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Drop the documents that hold a question of ``benchmark``."""
    leaks = document_keys(benchmark_leaks(docs, benchmark, least_share).select("doc_id", "text_hash").distinct())
    return docs.join(leaks, same_document(docs, leaks), "left_anti")


def benchmark_leaks_job(spark: SparkSession, source_root: str) -> DataFrame:
    """List the documents that would leak benchmark questions into training, with the question and how much of it."""
    benchmark = spark.read.parquet(f"{source_root.rstrip('/')}/benchmark.parquet")
    return benchmark_leaks(documents(spark, source_root), benchmark).drop("text_hash")
