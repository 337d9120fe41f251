"""Passages that documents share word for word, found with sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.storage import documents, saved
from starweave.llm.words import minimisers, runs, slices, words_of

#: Words of the runs among which the sampled suffixes are chosen.
GRAM = 8
#: How many of the next suffixes in sorted order each one is compared with.
NEIGHBOURS = 4
#: Among so many suffixes that start alike, each one is sure to be compared with all others.
FEW = 3

_SUFFIX = "doc long, at long, crowded boolean, after binary, before binary"
_FOUND = "doc long, at long, first long, last long, other long, reach long, after binary, before binary"


def _sampled(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc``, ``at`` and ``gram`` of the suffixes kept: those at the minimisers of ``GRAM``-word runs.

    Every ``min_words`` words in a row hold at least one, and equal passages the same ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                grams = runs(words.hashes, GRAM)
                places = [minimisers(grams[a : max(a, b - GRAM + 1)], min_words - GRAM + 1) for a, b in zip(words.rows[:-1], words.rows[1:])]
                sizes = [len(p) for p in places]
                at = np.concatenate(places)
                doc = np.repeat(part.column("doc").to_numpy(), sizes)
                gram = grams[at + np.repeat(words.rows[:-1], sizes)] if len(at) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at), pa.array(gram.view(np.int64))], ["doc", "at", "gram"])

    return docs.mapInArrow(run, "doc long, at long, gram long")


def _with_context(texts: DataFrame, min_words: int) -> DataFrame:
    """The sampled suffixes ``places`` of each text with ``min_words`` words after and, read backwards, before them.

    Those in ``busy`` are marked as ``crowded``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                codes = (words.hashes >> np.uint64(48)).astype(">u2")
                doc, at, crowded, after, before = [], [], [], [], []
                for d, places, busy, a, b in zip(*(part.column(c).to_pylist() for c in ("doc", "places", "busy")), words.rows[:-1], words.rows[1:]):
                    busy = set(busy)
                    for p in places:
                        doc.append(d)
                        at.append(p)
                        crowded.append(p in busy)
                        after.append(codes[a + p : min(b, a + p + min_words)].tobytes())
                        before.append(codes[max(a, a + p - min_words) : a + p][::-1].tobytes())
                columns = [pa.array(doc, pa.int64()), pa.array(at, pa.int64()), pa.array(crowded, pa.bool_()), pa.array(after, pa.binary()), pa.array(before, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "at", "crowded", "after", "before"])

    return texts.select("doc", "text", "places", "busy").mapInArrow(run, _SUFFIX)


def _same(a: bytes, b: bytes) -> int:
    """Number of two-byte codes that ``a`` and ``b`` have in common from their start on."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // 2
    x, y = np.frombuffer(a, np.uint16, n // 2), np.frombuffer(b, np.uint16, n // 2)
    return int(np.argmax(x != y))


class _Suffix:
    """A sampled suffix, the most words it shares with a neighbour on the sorted side, and the widest match found for it."""

    __slots__ = ("doc", "at", "crowded", "after", "before", "reach", "left", "right")

    def __init__(self, doc: int, at: int, crowded: bool, after: bytes, before: bytes):
        self.doc, self.at, self.crowded, self.after, self.before = doc, at, crowded, after, before
        self.reach = self.left = self.right = 0

    def settled(self) -> bool:
        return self.left == len(self.before) // 2 and self.right == len(self.after) // 2


def _matches(min_words: int, backwards: bool = False):
    """Compare sorted suffixes with the next ones and extend each match to both sides.

    They are sorted by the words after them or, ``backwards``, by their first
    ``GRAM`` words and then by those before them. Three kinds of rows come out:

    * what a suffix's matches cover together, with ``other``, one of the documents they are in;
    * crowded suffixes not known to match as far as their context goes, with
      ``reach``, their widest match and their first words;
    * the first and last suffixes of the task's range, which have neighbours
      in other tasks, with their whole context.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others: list[_Suffix] = []  # the last suffixes of other documents, one of each
        own: list[_Suffix] = []  # the latest suffixes, as long as they are of one document
        border: list[_Suffix] = []

        def left_open(suffixes: list[_Suffix]) -> list[tuple]:
            return [(s.doc, s.at, s.at - s.left, s.at + s.right, None, s.reach, s.after[: 2 * GRAM], None) for s in suffixes if s.crowded and not s.settled()]

        for batch in batches:
            out: list[tuple] = []
            covered: dict[tuple[int, int], tuple[int, int, int]] = {}
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                new, done = _Suffix(*row), []
                if own and own[-1].doc != new.doc:
                    others = [*(o for o in others if o.doc != own[-1].doc), own[-1]][-NEIGHBOURS:]
                    done, own = own, []
                own.append(new)
                if not others:  # the neighbour before it is in another task
                    new.reach = min_words
                for other in reversed([*done[:-1], *others]):
                    if other.doc == new.doc or backwards and other.after[: 2 * GRAM] != new.after[: 2 * GRAM]:
                        continue
                    right, left = (0, _same(new.before, other.before)) if backwards else (_same(new.after, other.after), 0)
                    new.reach, other.reach = max(new.reach, left + right), max(other.reach, left + right)
                    if backwards:
                        right = _same(new.after, other.after)
                    elif right < GRAM:
                        continue
                    else:
                        left = _same(new.before, other.before)
                    if left + right >= min_words:
                        for one, two in ((new, other), (other, new)):
                            # All matches of a suffix hold its place, so together they are one run of words.
                            l, r, d = covered.get((one.doc, one.at), (left, right, two.doc))
                            covered[one.doc, one.at] = max(l, left), max(r, right), min(d, two.doc)
                            if left + right > one.left + one.right:
                                one.left, one.right = left, right
                out += left_open(done)
                if len(border) < NEIGHBOURS:
                    border.append(new)
            yield _rows(out + [(doc, at, at - l, at + r, other, None, None, None) for (doc, at), (l, r, other) in covered.items()])
        for last in own:
            last.reach = min_words
        ends = {(s.doc, s.at): s for s in (*border, *others, *own[-NEIGHBOURS:])}
        yield _rows(left_open(own) + [(s.doc, s.at, None, None, None, None, s.after, s.before) for s in ends.values()])

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 6 + [pa.binary()] * 2
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc", "at", "first", "last", "other", "reach", "after", "before"])


def _compared(suffixes: DataFrame, min_words: int, backwards: bool) -> tuple[DataFrame, DataFrame]:
    """Matches of neighbours in one sorted order, and the crowded suffixes that may have more of them."""
    order = [F.substring("after", 1, 2 * GRAM), "before", "doc", "at"] if backwards else ["after", "doc", "at"]
    run = _matches(min_words, backwards)
    found = saved(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, _FOUND), "matches")
    # A few suffixes of each task's range, to be compared across the borders.
    borders = found.filter("before is not null").select("doc", "at", F.lit(False).alias("crowded"), "after", "before").coalesce(1).sortWithinPartitions(*order)
    matches = found.union(borders.mapInArrow(run, _FOUND)).filter("other is not null").select("doc", "first", "last", "other")
    return matches, found.filter("other is null and before is null").drop("other", "before")


def _hidden(suffixes: DataFrame, after: DataFrame, before: DataFrame, n: int) -> DataFrame:
    """Runs of ``n`` words that documents share although their suffixes are neighbours in neither order.

    That takes a place where some documents share more of the words after it
    and others more of those before it. ``after`` and ``before`` say how far
    any document goes along on either side, so only runs within these bounds
    and outside the matches found are left; they are compared by hash.
    """
    a, b = after.alias("a"), before.drop("after").alias("b")
    # A run starts k words before the place.
    low = F.greatest(F.lit(0), n - F.col("a.reach")).cast("int")
    high = F.least(F.col("b.reach"), F.lit(n - GRAM)).cast("int")

    def new(k):
        return ~(
            ((k <= F.col("at") - F.col("a.first")) & (n - k <= F.col("a.last") - F.col("at")))
            | ((k <= F.col("at") - F.col("b.first")) & (n - k <= F.col("b.last") - F.col("at")))
        )

    left = a.join(b, ["doc", "at"]).filter(low <= high).select("doc", "at", F.col("after").alias("start"), F.filter(F.sequence(low, high), new).alias("open"))
    left = saved(left.filter(F.size("open") > 0), "open-suffixes")
    wanted = saved(left.select("start", F.explode("open").alias("k")).groupBy("start").agg(F.collect_set("k").alias("ks")), "open-runs")
    held = saved(suffixes.filter("crowded").withColumn("start", F.substring("after", 1, 2 * GRAM)).join(wanted, "start").drop("crowded", "start"), "open-contexts")

    def hashed(rows: DataFrame, ks: str) -> DataFrame:
        rows = rows.withColumn("k", F.explode(ks)).filter((F.octet_length("before") >= 2 * F.col("k")) & (F.octet_length("after") >= 2 * (n - F.col("k"))))
        key = F.xxhash64("k", F.expr("substring(before, 1, 2 * k)"), F.expr(f"substring(after, 1, 2 * ({n} - k))"))
        return rows.select("doc", (F.col("at") - F.col("k")).alias("first"), key.alias("run"))

    # Any suffix can hold a run too, but only those left open gain words by it.
    shared = saved(hashed(held, "ks").groupBy("run").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high"), "shared-runs")
    other = F.when(F.col("doc") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    own = hashed(held.join(left.select("doc", "at", "open"), ["doc", "at"]), "open")
    return own.join(shared, "run").select("doc", "first", (F.col("first") + n).alias("last"), other.alias("other"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that another document holds too.

    Words are compared with A-Z in lower case and any white space between
    them. Returns ``doc_id``, ``first_word`` (from 0), ``n_words`` and
    ``other_doc_id``, a document with (part of) the passage; overlapping
    passages of a document are one. Rows equal in ``doc_id`` and text are one
    document; NULL and short texts have no passages.

    Only suffixes at content-selected places are kept, and of these only
    where the words that follow occur elsewhere; so most text is never
    sorted. A range of the sorted order goes to each task, however many
    documents share one passage. Where many suffixes start alike, they are
    sorted a second time by the words before them, and what both orders leave
    open is compared by hash; so a stock phrase hides no passage around it.
    Words are told apart by 16 bits when a match is extended, so one end in
    65,000 is a word too long.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    sampled = saved(_sampled(texts.select("doc", "text"), min_words), "sampled-suffixes")
    # Written first, so that the join below can split a run of words that many documents share.
    held = sampled.groupBy("gram").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n"))
    shared = saved(held.filter("low < high").select("gram", (F.col("n") > FEW).alias("crowded")), "shared-grams")
    places = sampled.join(shared, "gram").groupBy("doc").agg(F.collect_set("at").alias("places"), F.collect_set(F.when(F.col("crowded"), F.col("at"))).alias("busy"))
    suffixes = saved(_with_context(texts.select("doc", "text").join(places, "doc"), min_words), "suffixes")
    forwards, after = _compared(suffixes, min_words, False)
    backwards, before = _compared(suffixes.filter("crowded"), min_words, True)
    spans = forwards.union(backwards).union(_hidden(suffixes, after, before, min_words))

    by_place = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("first")).cast("int"))
    merged = starts.withColumn("passage", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc", "passage").agg(
        F.min("first").alias("first_word"), (F.max("last") - F.min("first")).alias("n_words"), F.min("other").alias("other")
    )
    ids = texts.select("doc", "doc_id").distinct()
    return merged.join(ids, "doc").join(ids.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_doc_id")), "other").select(
        "doc_id", "first_word", "n_words", "other_doc_id"
    )


def repeated_passages_job(spark: SparkSession, source_root: str) -> DataFrame:
    """List every passage of 50 words or more that a document shares with another one."""
    return repeated_passages(documents(spark, source_root))
