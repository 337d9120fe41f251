"""Score documents under a hidden Markov language model trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.storage import documents, saved
from starweave.llm.words import slices, words_of

#: A word with at least this share of all training tokens emits as itself; so there are at most 65,535 such words.
#: The others, unknown words among them, emit together as rare words and share that chance by their counts.
FREQUENT_SHARE = 1 / 65_535
RARE = 65_535
STATES = 8
#: Baum-Welch passes over all training documents.
PASSES = 3
#: The most frequent words, whose joint occurrence in documents gives the states their start.
SEED_WORDS = 256

_END = np.uint64(0x5DEECE66D)  # stands for the end of a text; no word hashes to it but by a chance of 2**-64
_TOKENS_AT_ONCE = 1 << 19


@dataclass
class Model:
    """``start[s]``, ``move[s, t]`` and ``emit[symbol, s]`` are the chances of the latent states and their symbols."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training: those whose id has CRC-32 remainder 2 by 7; rows without an id are trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows with an end after each row, and where the rows start."""
    words = words_of(column)
    rows = words.rows + np.arange(len(words.rows))
    out = np.empty(rows[-1], np.uint64)
    ends = np.zeros(rows[-1], bool)
    ends[rows[1:] - 1] = True
    out[ends], out[~ends] = _END, words.hashes
    return out, rows


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, how often it occurs in ``docs``; the end of a text counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words = np.concatenate([w for w, _ in held])
            order = np.argsort(words)
            words, n = words[order], np.concatenate([c for _, c in held])[order]
            first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            return words[first], np.add.reduceat(n, first)

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(np.unique(_tokens(part.column("text"))[0], return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    held = [counted()]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "n"])
                        held, size = [], 0
        if held:
            words, n = counted()
            for i in range(0, len(words), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(words[i : i + (1 << 17)].view(np.int64)), pa.array(n[i : i + (1 << 17)])], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per row: ``symbols``, the texts' words as places in ``frequent`` (or ``RARE``), and the hashes of its ``rare`` words."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, rows = _tokens(part.column("text"))
                place = np.minimum(np.searchsorted(table, tokens), max(0, len(table) - 1))
                common = table[place] == tokens if len(table) else np.zeros(len(tokens), bool)
                symbols = np.where(common, place, RARE).astype(np.uint16)
                rare_rows = np.r_[0, np.cumsum(~common)][rows]
                made = [
                    pa.array([symbols[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(rare_rows, pa.int32()), pa.array(tokens[~common].view(np.int64))),
                    pa.array(np.diff(rows)),
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), *made], ["doc_id", "held_out", "symbols", "rare", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(run, f"doc_id {kind}, held_out boolean, symbols binary, rare array<long>, n_tokens long")


class _Packed:
    """Sequences laid out step by step, longest first, so that one step of all of them is one array operation."""

    def __init__(self, sequences: list[np.ndarray]):
        sizes = np.array([len(s) for s in sequences])
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        self.live = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")  # sequences that reach each step
        self.at = np.r_[0, np.cumsum(self.live)]
        rank = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(rank)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.symbols = np.empty(len(rank), np.int64)
        self.symbols[self.at[step] + rank] = np.concatenate([sequences[i] for i in self.order])
        self.sizes = sizes

    def forward(self, model: Model, kind=np.float64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled forward chances, the scale of each token and the emissions; the scales' product is a sequence's likelihood."""
        emit = model.emit.astype(kind)[self.symbols]
        alpha, scale = np.empty_like(emit), np.empty(len(emit), kind)
        move, before = model.move.astype(kind), None
        for a, b in zip(self.at[:-1], self.at[1:]):
            now = emit[a:b] * (model.start.astype(kind) if before is None else before[: b - a] @ move)
            total = now.sum(axis=1)
            now /= total[:, None]
            alpha[a:b], scale[a:b], before = now, total, now
        return alpha, scale, emit

    def log10_likelihoods(self, model: Model) -> np.ndarray:
        _, scale, _ = self.forward(model)
        rank = np.arange(len(scale)) - np.repeat(self.at[:-1], self.live)
        out = np.empty(len(self.order))
        out[self.order] = np.bincount(rank, np.log10(scale), len(self.order))
        return out

    def expected_counts(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of these sequences: starts by state, moves between states, and the states of each token."""
        alpha, scale, emit = self.forward(model, np.float32)
        ahead = emit / scale[:, None]  # becomes, for each token, its emission times its backward chance
        gamma, move = alpha, model.move.astype(np.float32)
        back = move.T.copy()
        moves = np.zeros_like(model.move)
        for t in range(len(self.live) - 1, -1, -1):
            a, b = self.at[t], self.at[t + 1]
            if t + 1 < len(self.live):
                n = self.live[t + 1]
                after = ahead[b : b + n]
                moves += alpha[a : a + n].T @ after
                beta = after @ back
                ahead[a : a + n] *= beta
                gamma[a : a + n] *= beta
        return gamma[: self.at[1]].sum(axis=0), moves * model.move, gamma


def _groups(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Symbol sequences of a column, about ``_TOKENS_AT_ONCE`` tokens at a time, with the first row of each group."""
    group, first, size = [], 0, 0
    for i, value in enumerate(column):
        group.append(np.frombuffer(value.as_buffer(), np.uint16))
        size += len(group[-1])
        if size >= _TOKENS_AT_ONCE:
            yield first, group
            group, first, size = [], i + 1, 0
    if group:
        yield first, group


def _start(sequences: DataFrame, top: np.ndarray, counts: np.ndarray, states: int) -> Model:
    """First guess of the model: each state prefers some frequent words that occur in the same documents.

    The executors add up in how many documents each two of the ``top`` words
    meet, a table of fixed size; the words are then split by similar company.
    """
    chosen = sequences.sparkSession.sparkContext.broadcast(top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(RARE + 1, -1)
        place[chosen.value] = np.arange(len(chosen.value))
        total = np.zeros((len(chosen.value), len(chosen.value)))
        for batch in batches:
            for _, group in _groups(batch.column("symbols")):
                word, row = place[np.concatenate(group)], np.repeat(np.arange(len(group)), [len(g) for g in group])
                found = np.zeros((len(group), len(total)), np.float32)
                found[row[word >= 0], word[word >= 0]] = 1
                total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    together = np.zeros(len(top) ** 2)
    for r in sequences.select("symbols").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        together[r.cell] = r.n
    together = together.reshape(len(top), -1)
    alone = np.maximum(np.diag(together), 1)
    company = np.log1p(together / np.outer(alone, alone) * max(1.0, alone.max()))
    company = company - company.mean(axis=0)
    company /= np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    centres = [company[0]]
    while len(centres) < states:  # each next centre is the word least like those before
        centres.append(company[np.argmin(np.max(company @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(20):
        group = np.argmax(company @ centres.T, axis=1)
        centres = np.array([company[group == s].mean(axis=0) if (group == s).any() else centres[s] for s in range(states)])
    emit = np.repeat(counts[:, None].astype(float), states, axis=1)
    emit[top] *= np.where(group[:, None] == np.arange(states), 1.0, 0.05)
    move = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
    return Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _reestimate(sequences: DataFrame, model: Model, counts: np.ndarray) -> Model:
    """One Baum-Welch pass: tasks count over their documents, Spark adds the counts up, the driver gets the new chances."""
    current, states = sequences.sparkSession.sparkContext.broadcast(model), len(model.start)
    columns = [f"s{k}" for k in range(states)]
    n_rows = len(model.emit) + states + 1  # emissions by symbol, then moves by state, then starts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, total = current.value, np.zeros((n_rows, states))
        for batch in batches:
            for _, group in _groups(batch.column("symbols")):
                packed = _Packed(group)
                start, moves, gamma = packed.expected_counts(m)
                for k in range(states):
                    total[: len(m.emit), k] += np.bincount(packed.symbols, gamma[:, k], len(m.emit))
                total[len(m.emit) : -1] += moves
                total[-1] += start
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_rows)), *(pa.array(total[:, k]) for k in range(states))], ["cell", *columns])

    summed = sequences.select("symbols").mapInArrow(run, "cell long, " + ", ".join(f"{c} double" for c in columns))
    total = np.zeros((n_rows, states))
    for r in summed.groupBy("cell").agg(*(F.sum(c).alias(c) for c in columns)).toLocalIterator():
        total[r.cell] = r[1:]
    emit, move, start = total[: len(model.emit)], total[len(model.emit) : -1] + 1e-3, total[-1] + 1e-3
    emit = emit + 0.5 * (counts / counts.sum())[:, None] * np.sqrt(emit.sum(axis=0) + 1)  # no word is impossible in any state
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_documents(docs: DataFrame, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Train on the documents that ``held_out`` leaves and score all of them.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    chance under single-word counts plus one) and ``score`` (log10 chance
    under the hidden Markov model). Both models know the training words and
    one more event, the unknown word. A NULL text is empty: just its end.

    The model's size is fixed: ``states`` times 65,536 emissions. Counts of all
    words stay distributed; rare words meet theirs in a join.
    """
    base = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    vocabulary = saved(word_counts(base.filter("not held_out")), "vocabulary")
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words"), F.coalesce(F.sum((F.col("n") == 1).cast("long")), F.lit(0)).alias("single")).first()
    share = FREQUENT_SHARE * total.tokens
    top = sorted((r.word % (1 << 64), r.n) for r in vocabulary.filter(F.col("n") > share).toLocalIterator())
    frequent, counts = np.array([w for w, _ in top], np.uint64), np.zeros(RARE + 1)
    counts[: len(top)] = [n for _, n in top]
    counts[RARE] = total.tokens - counts.sum() + 1
    rare_words, rare_tokens = total.words - len(top), float(counts[RARE])
    # Absolute discounting: each rare word gives part of a count to the unknown word, as many as words seen once suggest.
    discount = min(0.9, max(0.1, total.single / max(1, rare_words)))
    unknown = (discount * rare_words + 1) / rare_tokens if rare_words else 1.0

    encoded = saved(_encode(base, frequent).sortWithinPartitions("n_tokens").withColumn("row", F.monotonically_increasing_id()), "sequences")
    training = encoded.filter("not held_out")
    model = _start(training, np.argsort(-counts[:RARE], kind="stable")[: min(SEED_WORDS, max(1, len(top)))], counts, states)
    for _ in range(passes):
        model = _reestimate(training, model, counts)

    chances = encoded.sparkSession.sparkContext.broadcast((model, np.r_[np.log10(counts[:RARE] + 1), 0.0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, base_log = chances.value
        for batch in batches:
            for first, group in _groups(batch.column("symbols")):
                rows = batch.slice(first, len(group))
                at = np.cumsum([0, *(len(g) for g in group)])[:-1]
                symbols = np.concatenate(group)
                made = [np.add.reduceat(base_log[symbols], at), np.add.reduceat((symbols != RARE).astype(np.int64), at), _Packed(group).log10_likelihoods(m)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("row", "doc_id", "held_out", "n_tokens")), *map(pa.array, made)], ["row", "doc_id", "held_out", "n_tokens", "base_log", "n_frequent", "model_log"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "symbols").mapInArrow(
        run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, base_log double, n_frequent long, model_log double"
    )
    rare = encoded.select("row", F.explode("rare").alias("word")).join(vocabulary.filter(F.col("n") <= share), "word", "left")
    known = F.col("n").isNotNull()
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(F.when(known, F.log10((F.col("n") - discount) / rare_tokens)).otherwise(F.log10(F.lit(unknown)))).alias("rare_model"),
        F.sum(known.cast("long")).alias("n_rare"),
    )
    nothing = F.lit(0.0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("base_log") + F.coalesce("rare_base", nothing) - F.col("n_tokens") * float(np.log10(total.tokens + total.words + 1))).alias("base_score"),
        (F.col("model_log") + F.coalesce("rare_model", nothing)).alias("score"),
    )


def document_scores_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Score every document under a model of the corpus, to find texts unlike the rest."""
    return score_documents(documents(spark, source_root))
