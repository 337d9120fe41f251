"""How the filters of a corpus interact: what each removes in every order, and what good text it costs.

The texts are read once, by a byte transducer that is given by tables. A
document is then no more than the set of filters it fails, so all orders are
worked out from the number of documents with each such set.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.columns import with_text_columns
from starweave.llm.storage import documents, saved
from starweave.llm.words import text_bytes

MEASURES = "text binary, n_words long, n_distinct long, n_capitals long, n_symbols long, n_chars long"

#: Filters by letter; each holds for the documents that it removes.
TEXT_FILTERS = {
    "A": lambda: F.col("n_words") < 200,
    "B": lambda: 100 * F.col("n_distinct") < 50 * F.col("n_words"),
    "C": lambda: 100 * F.col("n_capitals") > 2 * F.col("n_chars"),
    "D": lambda: F.col("n_symbols") > 0,
}
#: The filter that removes all rows of a text but the first.
REPEATS = "E"
FILTERS = "".join(TEXT_FILTERS) + REPEATS
_BITS = {letter: 1 << i for i, letter in enumerate(FILTERS)}
_ALL = sum(_BITS.values())

# The transducer. Bytes fall into classes; the state says whether a word is open. For a state and a class the
# table names what is counted. The next state depends on the class alone, so a whole column is run at once.
_WHITE, _CAPITAL, _SYMBOL, _INNER, _OTHER = range(5)  # _INNER: second and later bytes of a character
_CLASS = bytes(
    _WHITE if b in b" \t\n\v\f\r" else _CAPITAL if 65 <= b <= 90 else _SYMBOL if b in b"#$%&*|" else _INNER if 128 <= b < 192 else _OTHER
    for b in range(256)
)
_STATE = bytes(c != _WHITE for c in range(256))  # 0: between words, 1: inside a word
_CHARACTER, _UPPER, _SIGN, _START, _END = (1 << i for i in range(5))


def _emitted(state: int, kind: int) -> int:
    out = 0 if kind == _INNER else _CHARACTER
    out |= {_CAPITAL: _UPPER, _SYMBOL: _SIGN}.get(kind, 0)
    return out | (_END if state and kind == _WHITE else _START if not state and kind != _WHITE else 0)


_EMIT = bytes(_emitted(x >> 3, x & 7) if x < 16 else 0 for x in range(256))


def _measured(column: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    classes = raw.translate(_CLASS)
    after = np.frombuffer(classes.translate(_STATE), np.uint8)
    before = np.zeros(len(after) + 1, np.uint8)
    before[1:] = after
    open_at_end = before[offsets[1:]].astype(bool) & (np.diff(offsets) > 0)
    before[offsets] = 0  # each text starts between words
    emitted = np.frombuffer(((before[:-1] << 3) | np.frombuffer(classes, np.uint8)).tobytes().translate(_EMIT), np.uint8)

    def counted(action: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(emitted & action), offsets))

    starts = np.flatnonzero(emitted & _START)
    ends = np.sort(np.concatenate([np.flatnonzero(emitted & _END), offsets[1:][open_at_end]]))
    words = np.searchsorted(starts, offsets)
    starts, ends, rows, at = starts.tolist(), ends.tolist(), words.tolist(), offsets.tolist()
    # A set finds a word by its hash and then compares its bytes, so two words never count as one.
    distinct = [len({raw[s:e] for s, e in zip(starts[i:j], ends[i:j])}) for i, j in zip(rows, rows[1:])]
    digests = [hashlib.sha256(raw[i:j]).digest() for i, j in zip(at, at[1:])]
    return [
        pa.array(digests, pa.binary()), pa.array(np.diff(words)), pa.array(distinct, pa.int64()),
        *(pa.array(counted(a)) for a in (_UPPER, _SIGN, _CHARACTER)),
    ]


def measure_texts(docs: DataFrame) -> DataFrame:
    """Put what the filters look at in the place of ``text``.

    ``n_words`` runs of characters other than ASCII white space, ``n_distinct``
    of them different (upper and lower case differ), ``n_capitals`` A-Z,
    ``n_symbols`` of ``#$%&*|`` and ``n_chars`` code points. ``text_key`` is
    the SHA-256 of the text. A NULL text counts as empty.
    """
    return with_text_columns(docs, "text", MEASURES, lambda: _measured).withColumnRenamed("text", "text_key")


def _failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents, good and toxic ones by ``part`` and ``failed``, the sum of the bits of the filters they fail."""
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), "text")
    failed = F.lit(0)
    for letter, fails in TEXT_FILTERS.items():
        failed = failed + F.when(fails(), _BITS[letter]).otherwise(0)
    rows = saved(
        measure_texts(texts)
        .select("doc_id", "part", "text_key", failed.alias("failed"))
        .join(marks, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")}),
        "filter-failures",
    )
    # Every row counts as a repeat at first; then the first row of each text is taken back. No group of copies is gathered.
    groups = ["part", "failed", "good", "toxic"]
    repeats = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).withColumn("failed", F.col("failed") + _BITS[REPEATS])
    first = rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *groups)).alias("first")).select("first.*")
    moved = F.explode(F.array(F.struct(F.lit(0).alias("repeat"), F.lit(1).alias("n")), F.struct(F.lit(_BITS[REPEATS]).alias("repeat"), F.lit(-1).alias("n"))))
    corrected = first.select(*groups, moved.alias("by")).select("part", (F.col("failed") + F.col("by.repeat")).alias("failed"), "good", "toxic", F.col("by.n").cast("long").alias("n"))
    return repeats.unionByName(corrected).groupBy(*groups).agg(F.sum("n").alias("n"))


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Apply ``FILTERS`` to ``docs`` in all orders and report each step, by the values of column ``part``.

    One row per part, ``filter_order`` and ``step`` (from 1), with numbers of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter but went earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here, with ``quality`` or
    ``toxic`` 1 in ``labels``), and ``shapley``, what its filter removes in all
    orders together.

    A NULL part counts as an empty string. One row of each text is no repeat:
    that with the smallest ``doc_id`` (NULL comes last); of rows that repeat it
    is one of them. A document with several labels has what any of them says.
    Without documents there are no rows.
    """
    counts = _failure_counts(docs, labels, part)

    def passing(filters: int) -> Column:
        """Documents that fail none of ``filters``."""
        clear = F.col("failed").bitwiseAND(F.lit(filters)) == 0
        return F.struct(*(F.sum(F.when(clear, value).otherwise(0)).alias(name) for name, value in (
            ("n", F.col("n")), ("good", F.col("n") * F.col("good")), ("toxic", F.col("n") * F.col("toxic")),
        )))

    left = counts.groupBy("part").agg(F.array(*(passing(s) for s in range(_ALL + 1))).alias("left"))

    def shapley(bit: int) -> Column:
        """Documents removed by a filter, over all sets of filters before it and all orders that begin with that set."""
        total = F.lit(0).cast("long")
        for before in range(_ALL + 1):
            if not before & bit:
                orders = factorial(before.bit_count()) * factorial(len(FILTERS) - 1 - before.bit_count())
                total = total + orders * (F.col("left")[before]["n"] - F.col("left")[before | bit]["n"])
        return total

    orders = left.select("part", "left", F.array(*map(shapley, _BITS.values())).alias("shapley"), F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order"))
    steps = orders.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    earlier = F.lit(0)
    for letter, bit in _BITS.items():
        earlier = earlier + F.when(F.instr("filter_order", letter) < F.col("step"), bit).otherwise(0)
    number = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    placed = steps.select("*", earlier.alias("earlier"), number.alias("number"), F.get(F.lit([*_BITS.values()]), number).alias("own")).select(
        "*", F.get("left", F.col("earlier")).alias("before"), F.get("left", F.col("earlier") + F.col("own")).alias("after")
    )
    removed = F.col("before.n") - F.col("after.n")
    return placed.select(
        "part", "filter_order", "step",
        F.col("after.n").alias("kept"),
        removed.alias("removed"),
        (F.get("left", F.lit(0))["n"] - F.get("left", F.col("own"))["n"] - removed).alias("redundant"),
        (F.get("left", _ALL - F.col("own"))["n"] - F.get("left", F.lit(_ALL))["n"]).alias("unique_fails"),
        (F.col("before.good") - F.col("after.good")).alias("good_lost"),
        (F.col("before.toxic") - F.col("after.toxic")).alias("toxic_lost"),
        F.get("shapley", F.col("number")).alias("shapley"),
    )


def document_filter_audit_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Show, per source, what five common filters remove in every order, to choose which ones to keep."""
    return filter_audit(documents(spark, source_root), spark.read.parquet(f"{source_root.rstrip('/')}/labels.parquet"))
