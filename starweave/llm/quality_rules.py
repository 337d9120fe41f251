"""Reject low-quality documents by rules on their text and on the failure rates of their hosts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.columns import with_text_columns
from starweave.llm.storage import documents, saved
from starweave.llm.words import mix, runs, text_bytes, words_of

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Measures of poor text, each with the limit for any document and the lower one for documents of a distrusted host.
HOST_RULES = {
    "symbols_per_word": (lambda: F.col("n_symbols") / F.col("n_words"), 0.3, 0.1),
    "repeated_share": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.5, 0.3),
    "repeated_lines_per_word": (lambda: F.col("n_dup_lines") / F.col("n_words"), 0.2, 0.1),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 20.0, 12.0),
}

#: A host is distrusted under a rule when the share of its documents above the lower limit, shrunk, is above this.
MAX_HOST_RATE = 0.2

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOL = bytes(b in b"[#*$%&|<>]"[1:-1] for b in range(256))
_CHARACTER = bytes(not 128 <= b < 192 and b not in b" \t\n\x0b\x0c\r" for b in range(256))


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per row: the words covered by three-word windows that occur twice or more in the row."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
        inside = np.flatnonzero(row[2:] == row[:-2])
        keys = runs(hashes, 3)[inside] ^ mix(row[inside] + np.uint64(1))
        order = np.sort(keys)
        again = np.isin(keys, np.unique(order[1:][order[1:] == order[:-1]]))
        for k in range(3):
            covered[inside[again] + k] = True
    return _sums(covered, rows)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at; a NULL text counts as empty.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows found twice or more.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        words = words_of(column, lower=False)
        data, offsets = text_bytes(column)
        raw = data.tobytes()
        lines = ([x for x in (v or "").split("\n") if x.strip(_WHITE_SPACE)] for v in column.to_pylist())
        return [
            pa.array(np.diff(words.rows)),
            pa.array(_sums(np.frombuffer(raw.translate(_CHARACTER), np.uint8), offsets)),
            pa.array(_sums(np.frombuffer(raw.translate(_SYMBOL), np.uint8), offsets)),
            pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
            pa.array(_repeated_words(words.hashes, words.rows)),
        ]

    return with_text_columns(docs, text, MEASURES, lambda: compute)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per host, which of ``HOST_RULES`` it is distrusted under: ``host`` and one boolean ``distrust_<rule>`` each.

    A host's failure rate is drawn towards the rate of all hosts by a beta
    prior whose mean and spread are fitted to the hosts' rates (by their first
    two moments), so that a host with few documents isn't judged by chance.
    Documents that already fail the base rules don't count.
    """
    fails = {rule: F.sum((value() > lower).cast("long")) for rule, (value, _, lower) in HOST_RULES.items()}
    hosts = saved(
        measured.filter(~base_failed()).groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n"), *(c.alias(r) for r, c in fails.items())),
        "host-rules",
    )
    moments = hosts.agg(*(f(F.col(r) / F.col("n")).alias(f"{r}_{name}") for r in fails for name, f in (("mean", F.avg), ("var", F.var_samp)))).first()
    verdicts = {}
    for rule in fails:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        weight = max(1.0, mean * (1 - mean) / var - 1) if var > 0 else 1000.0  # prior documents; equal hosts are drawn together
        verdicts[f"distrust_{rule}"] = (F.col(rule) + mean * weight) / (F.col("n") + weight) > max_rate
    return hosts.select("host", *(c.alias(name) for name, c in verdicts.items()))


def judge(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that ``measure`` has measured.

    A document goes if it fails a base rule or is above a limit of
    ``HOST_RULES``, which is the lower one where its host is distrusted. Rows
    without a host form one host.
    """
    hosts = host_verdicts(measured, host, max_rate).withColumnRenamed("host", "_host")
    joined = measured.join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left")
    poor = F.lit(False)
    for rule, (value, limit, lower) in HOST_RULES.items():
        distrusted = F.coalesce(f"distrust_{rule}", F.lit(False))
        poor = poor | (F.coalesce(value(), F.lit(0.0)) > F.when(distrusted, lower).otherwise(limit))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~poor).drop(*hosts.columns)


def document_quality_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Measure every document and decide, with its host's record, whether it is kept."""
    measured = measure(documents(spark, source_root).select("doc_id", "source", "text")).drop("text")
    return judge(saved(measured, "measures")).drop("source")
