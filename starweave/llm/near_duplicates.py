"""Near-duplicate documents by MinHash signatures in an LSH forest, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.columns import with_text_columns
from starweave.llm.storage import document_keys, documents, same_document, saved
from starweave.llm.words import mix, runs, slices, words_of
from starweave.operators.identity import connected_components

#: Sorted orders of the signatures, the minima by which neighbours must agree at least, and those an order looks at.
#: Two sets of similarity 0.8 miss each other in all orders with a chance of (1 - 0.8**4)**24, or 3 in a million.
ORDERS, LEAST_DEPTH, DEPTH = 24, 4, 8
#: How many of the next signatures in an order are its neighbours. Where more of them share a prefix, a set is crowded.
NEIGHBOURS = 4
#: Most shingles and sets in a block of a crowded region, and the blocks that a region is cut into before they get that large.
BLOCK_LOAD, BLOCK_SETS, BLOCKS = 1 << 21, 1 << 12, 8
#: Share of equal sketch bits below which a pair can't reach similarity 0.8 (where 0.9 are equal on average, 0.03 the deviation).
LEAST_SKETCH = 0.76

_MINIMA = ORDERS * LEAST_DEPTH
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, _MINIMA, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each row's distinct runs of ``width`` words as sorted hashes; fewer words form one run, no words none."""
    words = words_of(column)
    grams = runs(words.hashes, width)
    out = []
    for a, b in zip(words.rows[:-1], words.rows[1:]):
        if b - a >= width:
            out.append(np.unique(grams[a : b - width + 1]))
        else:
            out.append(runs(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def _minima(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(low, (x[i : i + 2048] * _FACTORS).min(axis=1), out=low)
    return low


def signatures(docs: DataFrame, text: str = "text", width: int = 2) -> DataFrame:
    """Add ``n_shingles``, ``set_key`` (equal for equal shingle sets, NULL without words), ``signature`` and its bits ``sketch``."""

    def compute(column: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(column, width)
        keys = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]
        minima = [_minima(s) for s in sets]
        bits = [np.packbits((m * np.uint32(0x9E3779B1)) >> np.uint32(31)).tobytes() for m in minima]
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(keys, pa.int64()),
            pa.array([m.astype(">u4").tobytes() for m in minima], pa.binary()),
            pa.array(bits, pa.binary()),
        ]

    return with_text_columns(docs, text, "n_shingles long, set_key long, signature binary, sketch binary", lambda: compute)


def _fixed(column: pa.Array, width: int, kind: str) -> np.ndarray:
    """A binary column whose values all have ``width`` bytes, as one row of numbers each."""
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint8, len(column) * width, first).view(kind).reshape(len(column), -1)


def _alike(size: np.ndarray, sketch: np.ndarray, i: np.ndarray, step: int, similarity: float) -> np.ndarray:
    """Those of the rows ``i`` that may reach ``similarity`` with the row ``step`` further on, by sizes and sketches."""
    i = i[np.minimum(size[i], size[i + step]) >= similarity * np.maximum(size[i], size[i + step])]
    return i[np.bitwise_count(sketch[i] ^ sketch[i + step]).sum(axis=1) <= (1 - LEAST_SKETCH) * _MINIMA]


def _neighbours(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [
                batch.column("tree").to_numpy()[:, None].astype(np.uint64),
                _fixed(batch.column("prefix"), 4 * DEPTH, "u8"),
                batch.column("set_key").to_numpy()[:, None].view(np.uint64),
                batch.column("n_shingles").to_numpy()[:, None].astype(np.uint64),
                _fixed(batch.column("sketch"), _MINIMA // 8, "u4").astype(np.uint64),
            ]
            rows = np.hstack(new)
            if len(tail):
                rows = np.vstack([tail, rows])
            head, key, size, sketch = rows[:, : 1 + LEAST_DEPTH // 2], rows[:, 1 + DEPTH // 2], rows[:, 2 + DEPTH // 2], rows[:, 3 + DEPTH // 2 :]
            found = []
            for step in range(1, NEIGHBOURS + 1):
                a, b = slice(None, -step), slice(step, None)
                i = np.flatnonzero((head[a] == head[b]).all(axis=1) & (key[a] != key[b]))
                i = _alike(size, sketch, i, step, similarity)
                found.append(np.stack([key[i], key[i + step]], axis=1))
            further = NEIGHBOURS + 1
            i = np.flatnonzero((head[:-further] == head[further:]).all(axis=1))
            crowded = np.unique(np.concatenate([key[i], key[i + further]]).view(np.int64))
            tail = rows[-further:]
            pairs = np.unique(np.sort(np.vstack(found).view(np.int64), axis=1), axis=0)
            src, dst = np.concatenate([pairs[:, 0], crowded]), np.concatenate([pairs[:, 1], crowded])
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst, mask=np.arange(len(dst)) >= len(pairs))], ["src", "dst"])

    return run


def candidate_pairs(sets: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs ``src < dst`` of set keys that are neighbours in some sorted order of the signatures.

    Each order sorts the signatures from another position on, so neighbours
    are those with the longest common prefix: where many sets are alike they
    agree far, where few are they may agree in ``LEAST_DEPTH`` minima only.
    Orders are split by range, so a group of any size spreads over tasks. A
    pair that a border between two tasks separates meets in other orders.

    A set with more neighbours than are looked at is crowded; it comes as a row
    of its own, with ``dst`` NULL.
    """
    doubled = F.concat("signature", F.substring("signature", 1, 4 * DEPTH))
    orders = sets.select("set_key", "n_shingles", "sketch", doubled.alias("signature"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    orders = orders.select("tree", F.expr(f"substring(signature, 1 + tree * {4 * LEAST_DEPTH}, {4 * DEPTH})").alias("prefix"), "set_key", "n_shingles", "sketch")
    keys = ["tree", "prefix", "set_key"]
    return orders.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_neighbours(similarity), "src long, dst long").distinct()


def crowded_regions(sets: DataFrame) -> DataFrame:
    """Split crowded sets into regions: ``set_key`` and ``region``, for those that may still be linked with another component.

    ``sets`` has their ``signature`` and the ``component`` that each belongs to
    so far. Sets that agree in ``LEAST_DEPTH`` minima of an order are in one
    region, unless all that agree in these are in one component already.
    """
    heads = F.array(*(F.substring("signature", 1 + 4 * LEAST_DEPTH * k, 4 * LEAST_DEPTH) for k in range(ORDERS)))
    heads = saved(sets.select("set_key", "component", F.posexplode(heads).alias("tree", "head")), "crowded-heads")
    alike = heads.groupBy("tree", "head").agg(F.min("set_key").alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
    alike = saved(alike.filter("low < high").select("tree", "head", "first"), "open-heads")
    edges = saved(heads.join(alike, ["tree", "head"]).select(F.col("set_key").alias("src"), F.col("first").alias("dst")).distinct(), "open-sets")
    nodes = edges.select(F.col("src").alias("node")).distinct()
    return connected_components(nodes, edges).select(F.col("node").alias("set_key"), F.col("component").alias("region"))


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``: frequent ones by matrix products, the others pair by pair."""
    out = np.zeros((len(a), len(b)), np.float32)
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    sides = []
    for sets in (a, b):
        shingle, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, shingle), max(len(common) - 1, 0))
        shared = common[at] == shingle if len(common) else np.zeros(len(shingle), bool)
        order = np.argsort(at[shared], kind="stable")
        n = np.bincount(at[shared], minlength=len(common))
        sides.append((row[shared][order], n, np.cumsum(n) - n))
    (row_a, n_a, start_a), (row_b, n_b, start_b) = sides
    frequent = n_a * n_b * 50 > out.size

    columns = np.flatnonzero(frequent)
    for i in range(0, len(columns), 1024):
        part = columns[i : i + 1024]
        held = []
        for sets, (row, n, start) in zip((a, b), sides):
            matrix = np.zeros((len(sets), len(part)), np.float32)
            column = np.repeat(np.arange(len(part)), n[part])
            matrix[row[np.repeat(start[part] - np.cumsum(n[part]) + n[part], n[part]) + np.arange(len(column))], column] = 1
            held.append(matrix)
        out += held[0] @ held[1].T

    columns = np.flatnonzero(~frequent)
    pairs = np.cumsum(n_a[columns] * n_b[columns])
    for part in np.split(columns, np.flatnonzero(np.diff(pairs >> 21)) + 1):
        times = n_a[part] * n_b[part]
        k = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        part = np.repeat(part, times)
        np.add.at(out.reshape(-1), row_a[start_a[part] + k // n_b[part]] * len(b) + row_b[start_b[part] + k % n_b[part]], np.float32(1))
    return out


def _block_links(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        block, key, group = (rows.column(c).to_numpy() for c in ("block", "set_key", "component"))
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        one, two = (np.flatnonzero(block == rows.column(c)[0].as_py()) for c in ("one", "two"))
        links: list[tuple[int, int]] = []
        if len(one) and len(two) and (group != group[0]).any():
            size = np.array([len(s) for s in sets])
            shared = _overlaps([sets[i] for i in one], [sets[i] for i in two])
            group = group.copy()
            for i, n in zip(one, shared):
                linked = two[100 * n >= percent * (size[i] + size[two] - n)]
                while len(linked := linked[group[linked] != group[i]]):
                    links.append((key[i], key[linked[0]]))
                    group[group == group[linked[0]]] = group[i]
        return pa.table({end: pa.array([x[k] for x in links], pa.int64()) for k, end in enumerate(("src", "dst"))})

    return run


def region_links(sets: DataFrame, regions: DataFrame, percent: int = 80, width: int = 2) -> DataFrame:
    """Links that connect all near-duplicates within each region, found by comparing all its sets.

    ``sets`` has ``set_key``, ``n_shingles``, ``component`` and ``text``. A
    region is cut into blocks, and each two blocks are compared in one group of
    bounded size. Of the links between two components one is enough, so there
    are never more links than sets in a group.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.select(kept).columns, found], [*kept, "shingles"])

    kept = ["region", "blocks", "set_key", "component"]
    members = saved(sets.join(regions, "set_key"), "regions")
    load = F.sum(F.col("n_shingles") + BLOCK_LOAD // BLOCK_SETS)
    blocks = F.greatest(F.ceil(load / BLOCK_LOAD), F.least(F.lit(BLOCKS), F.ceil(load * BLOCKS / BLOCK_LOAD)))
    members = members.join(members.groupBy("region").agg(blocks.cast("int").alias("blocks")), "region")
    members = members.select(*kept, "text").mapInArrow(shingled, "region long, blocks int, set_key long, component long, shingles binary")
    members = members.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    members = members.select("region", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "set_key", "component", "shingles")
    return members.groupBy("region", "one", "two").applyInArrow(_block_links(percent), "src long, dst long")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int = 80, width: int = 2) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets overlap in at least ``percent`` of their union; ``texts`` has ``set_key, text``."""
    both = pairs.join(texts.select(F.col("set_key").alias("src"), F.col("text").alias("one")), "src").join(
        texts.select(F.col("set_key").alias("dst"), F.col("text").alias("other")), "dst"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keep = []
                for a, b in zip(shingle_sets(part.column("one"), width), shingle_sets(part.column("other"), width)):
                    union = len(np.union1d(a, b))
                    keep.append(100 * (len(a) + len(b) - union) >= percent * union)
                yield part.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return both.select("src", "dst", "one", "other").mapInArrow(run, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 2) -> DataFrame:
    """Group documents that a chain of near-duplicates connects.

    Two documents are linked if their sets of ``width``-word shingles (A-Z in
    lower case) overlap in at least ``percent`` of their union. Returns per row
    of ``docs``: ``doc_id``, ``text_hash``, ``group`` (the same number for all
    rows of a group), ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable) and ``kept``. Documents without words are
    linked with nothing. Rows without a ``doc_id`` link others, but give a
    group its id only if they are alone in it; then it is NULL.

    Documents with equal sets become one set first, so copies cost nothing
    more. Of the candidates, each set first confirms one; those left are
    confirmed only where they would still connect two groups. Crowded sets,
    such as texts made from one template, have more neighbours than are looked
    at; where these are not one group yet, all of them are compared with each
    other. No documents give no rows.
    """
    base = docs.select("doc_id", "text")
    rows = saved(signatures(base.withColumn("text_hash", F.xxhash64("text"))).drop("text"), "signatures")
    sets = rows.filter("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature", "sketch")).alias("s")
    ).select("set_key", "s.*")
    found = saved(candidate_pairs(sets, percent / 100), "candidates")
    pairs = found.filter("dst is not null")

    ends = found.select(F.col("src").alias("set_key")).union(pairs.select("dst")).distinct()
    members = document_keys(sets.select("set_key", "doc_id", "text_hash")).join(ends, "set_key", "left_semi")
    texts = base.join(members, same_document(base, members))
    texts = saved(texts.select("set_key", "text").dropDuplicates(["set_key"]), "candidate-texts")

    links = saved(confirmed(pairs.groupBy("dst").agg(F.min("src").alias("src")), texts, percent, width), "links")
    groups = saved(connected_components(ends.select(F.col("set_key").alias("node")), links), "groups")
    a, b = (groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")) for end in ("src", "dst"))
    rest = saved(pairs.join(a, "src").join(b, "dst").filter("src_group <> dst_group").select("src", "dst"), "open-candidates")
    more = saved(confirmed(rest, texts, percent, width), "links")
    if not more.isEmpty():
        links = links.union(more)
        groups = saved(connected_components(groups.select("node"), links), "groups")

    crowded = found.filter("dst is null").select(F.col("src").alias("set_key"))
    if not crowded.isEmpty():
        crowded = sets.select("set_key", "n_shingles", "signature").join(crowded, "set_key", "left_semi").join(groups.withColumnRenamed("node", "set_key"), "set_key")
        regions = crowded_regions(crowded)
        more = saved(region_links(crowded.drop("signature").join(texts, "set_key"), regions, percent, width), "links")
        if not more.isEmpty():
            groups = saved(connected_components(groups.select("node"), links.union(more)), "groups")

    own = F.coalesce("component", "set_key", F.xxhash64("doc_id", "text_hash"))  # without words: alone
    placed = rows.drop("signature", "sketch").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = placed.select("doc_id", "text_hash", "n_shingles", own.alias("component"), F.col("set_key").isNull().alias("empty"))
    # Written first, so that the join below can split a group that holds many rows.
    smallest = saved(placed.filter("not empty").groupBy("component").agg(F.min("doc_id").alias("smallest")), "group-ids")
    placed = placed.join(smallest.withColumn("empty", F.lit(False)), ["component", "empty"], "left")
    component = F.when(F.col("empty"), F.col("doc_id")).otherwise(F.col("smallest"))
    return placed.select("doc_id", "text_hash", F.col("component").alias("group"), "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Keep one row of ``docs`` for each group of near-duplicates: that of the smallest ``doc_id``, repeated rows once."""
    groups = saved(near_duplicate_groups(docs, percent, width).select("doc_id", "text_hash", "group", "kept"), "near-duplicates")
    chosen = groups.filter("kept").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.*")
    chosen = document_keys(chosen)
    kept = docs.join(chosen, same_document(docs, chosen), "left_semi")
    repeated = groups.groupBy("doc_id", "text_hash").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Group every document with its near-duplicates and keep one of each group."""
    return near_duplicate_groups(documents(spark, source_root)).drop("text_hash", "group")
