"""Identity stitching: pointer resolution, chain walking and connected components.

Matching is always on explicit keys. Fixed-hop resolution is a chain of
left self-joins; unbounded walks and components use pointer doubling and
star contraction, which need a logarithmic number of rounds rather than one
round per hop. Iterative operators cut their lineage each round with a
reliable ``checkpoint()`` into the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: str, spread: Column) -> DataFrame:
    """Left join ``right`` on ``left_key == right[right_key]``, spreading NULL keys.

    A left join sends every NULL key to one shuffle partition; when most
    keys are NULL (optional links, unset pointers) that task gets most of
    the rows. Rows with a NULL key are routed by ``spread`` instead (a
    near-unique value of the same type, such as the row's own id) and a
    ``left_key IS NOT NULL`` condition keeps them from ever matching, so the
    result is exactly that of the plain left join.
    """
    routed = left.withColumn("_lk", left_key).withColumn("_jk", F.coalesce(F.col("_lk"), spread))
    joined = routed.join(right, (routed["_jk"] == right[right_key]) & routed["_lk"].isNotNull(), "left")
    return joined.drop("_jk", "_lk")


def follow_pointers(frame: DataFrame, lookup: DataFrame, key: str, pointer: str, hops: int = 2) -> DataFrame:
    """Follow a duplicate-of pointer for at most ``hops`` hops.

    ``frame`` holds the rows to resolve with normalized ``key`` and
    ``pointer`` columns (pointer NULL when blank); ``lookup`` holds
    ``key``/``pointer`` for every record the pointers may land on. Adds
    ``resolved_key`` (the furthest record reached, else the row's own key)
    and ``hops`` (how many hops were taken). Cycles simply stop after
    ``hops`` hops.
    """
    out = frame.withColumn("_p0", F.col(pointer))
    for i in range(1, hops + 1):
        step = lookup.select(F.col(key).alias(f"_k{i}"), F.col(pointer).alias(f"_p{i}"))
        routed = out.withColumn("_jk", F.coalesce(F.col(f"_p{i - 1}"), F.concat(F.lit("\u0000"), F.col(key))))
        out = routed.join(step, (routed["_jk"] == step[f"_k{i}"]) & routed[f"_p{i - 1}"].isNotNull(), "left").drop("_jk")
    resolved = F.coalesce(*[F.col(f"_k{i}") for i in range(hops, 0, -1)], F.col(key))
    taken = F.lit(0)
    for i in range(1, hops + 1):
        taken = F.when(F.col(f"_k{i}").isNotNull(), F.lit(i)).otherwise(taken)
    helper = [f"_p{i}" for i in range(hops + 1)] + [f"_k{i}" for i in range(1, hops + 1)]
    return out.withColumn("resolved_key", resolved).withColumn("hops", taken.cast("int")).drop(*helper)


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def walk_pointer_chains(nodes: DataFrame, key: str = "key", pointer: str = "pointer") -> DataFrame:
    """Walk every record's pointer chain to its end, however long, detecting cycles.

    ``nodes`` has one row per record with a normalized ``key`` and a
    ``pointer`` that is NULL unless it names an existing key. Each walk stops
    at a record without a pointer or just before it would revisit a record.

    Returns ``key``, ``terminal_key``, ``depth`` (hops taken) and
    ``in_cycle``. For a walk that ends in a cycle the terminal is the
    smallest key of that cycle and the depth is the tail length plus the
    cycle length minus one.

    Method: pointer doubling. Each round doubles the number of steps taken by
    every walk that has not ended yet; only those walks are carried on, so the
    rounds follow the longest chain and get smaller. When a round ends no walk,
    all that are left run into cycles. Those are walked round once, then each
    tail is measured by a second pass in which cycle records end a walk.
    """
    base = _checkpoint(nodes.select(F.col(key).alias("v"), F.col(pointer).alias("p")))
    ended, looping = _walk(base)
    done = ended.select(F.col("v").alias("key"), F.col("j").alias("terminal_key"), F.col("d").cast("int").alias("depth"), F.lit(False).alias("in_cycle"))
    if looping is None:
        return done
    # Records on a cycle are exactly those where walks round a cycle stand.
    cycles = looping.select(F.col("j").alias("c")).distinct()
    on_cycle = _checkpoint(looping.join(cycles, F.col("v") == F.col("c")).select("c", F.col("m").alias("cycle_min")))
    cycle_len = on_cycle.groupBy("cycle_min").agg(F.count(F.lit(1)).alias("cycle_len"))
    ways = looping.select(F.col("v").alias("w")).join(base, F.col("w") == F.col("v")).join(on_cycle, F.col("v") == F.col("c"), "left")
    tails, _ = _walk(_checkpoint(ways.select("v", F.when(F.col("c").isNull(), F.col("p")).alias("p"))))
    rounded = tails.join(on_cycle, F.col("j") == F.col("c")).join(cycle_len, "cycle_min").select(
        F.col("v").alias("key"),
        F.col("cycle_min").alias("terminal_key"),
        (F.col("d") + F.col("cycle_len") - 1).cast("int").alias("depth"),
        F.lit(True).alias("in_cycle"),
    )
    return done.unionByName(rounded)


def _walk(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Walk from every record ``v`` along ``p``: the walks that end, and those that never do (None if there are none).

    A walk stands at ``j`` after ``d`` steps and has passed ``m``, the smallest
    key. Endless walks have taken more steps than there are such walks, so they
    have been all the way round their cycle.
    """
    following = nodes.select(F.col("v").alias("_v"), F.col("p").alias("_p"))
    first = nodes.filter(F.col("p").isNotNull()).join(following, F.col("p") == F.col("_v")).select(
        "v", F.col("p").alias("j"), F.lit(1).cast("long").alias("d"), F.least("v", "p").alias("m"), F.col("_p").isNull().alias("ended")
    )
    walks = _checkpoint(first)
    ended, going = walks.filter("ended"), walks.filter("NOT ended")
    left, span, stalled = going.count(), 1, False
    while left and not (stalled and span > left):
        known = ended.unionByName(going).select(*(F.col(c).alias(f"_{c}") for c in ("v", "j", "d", "m", "ended")))
        walks = _checkpoint(going.join(known, F.col("j") == F.col("_v")).select(
            "v", F.col("_j").alias("j"), (F.col("d") + F.col("_d")).alias("d"), F.least("m", "_m").alias("m"), F.col("_ended").alias("ended")
        ))
        ended, going = ended.unionByName(walks.filter("ended")), walks.filter("NOT ended")
        before, left = left, going.count()
        stalled, span = left == before, span * 2
    still = nodes.filter(F.col("p").isNull()).select("v", F.col("v").alias("j"), F.lit(0).cast("long").alias("d"))
    return still.unionByName(ended.select("v", "j", "d")), going if left else None


#: At most so many edges are contracted at once within a task, which bounds its memory.
EDGES_PER_TASK = 1 << 17


def _stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of the edges ``u``-``v`` as stars: the smallest node of each one, and each other node."""
    names, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[: len(u)], at[len(u) :]
    label = np.arange(len(names))
    while (label[a] != label[b]).any():
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    others = np.flatnonzero(label != np.arange(len(names)))
    return names[label[others]], names[others]


def _contract(edges: DataFrame, size: int) -> DataFrame:
    """Replace the ``size`` edges by stars that connect the same nodes, for up to ``EDGES_PER_TASK`` edges at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def stars() -> pa.RecordBatch:
            part = pa.Table.from_batches(held)
            found = _stars(*(part.column(c).to_numpy() for c in ("u", "v")))
            return pa.RecordBatch.from_arrays([pa.array(nodes, f.type) for nodes, f in zip(found, part.schema)], ["u", "v"])

        for batch in batches:
            if held and sum(b.num_rows for b in held) + batch.num_rows > EDGES_PER_TASK:
                yield stars()
                held.clear()
            held.append(batch)
        if held:
            yield stars()

    return edges.coalesce(-(-size // EDGES_PER_TASK) or 1).mapInArrow(run, edges.schema)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id in its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``/``dst`` (undirected,
    duplicates and self-loops allowed). Uses the alternating large-star /
    small-star contraction of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which converges in O(log^2 n) rounds;
    each round is a grouping and a join on the node id, and the lineage is
    checkpointed every round. Isolated nodes label themselves.

    Before the first round, each task contracts the edges it holds; a graph of
    up to ``EDGES_PER_TASK`` edges needs no round at all.
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    e = _checkpoint(e)
    size = e.count()
    rounds = size > EDGES_PER_TASK
    e = _checkpoint(_contract(e, size).distinct() if rounds else _contract(e, size))
    size = e.count() if rounds else size
    while rounds:
        small = _checkpoint(_small_star(_checkpoint(_large_star(e, size))))
        new_size = small.count()
        # Both edge sets are distinct, so equal sizes plus inclusion means no change.
        same = new_size == size and not small.join(e, ["u", "v"], "left_anti").limit(1).count()
        e, size = small, new_size
        if same:
            break
    # After convergence every component is a star around its minimum.
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("label")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("label"))
    ).groupBy("node").agg(F.min("label").alias("label"))
    return nodes.join(labels, "node", "left").withColumn("component", F.coalesce("label", "node")).drop("label")


#: At most so many nodes count as heavy: those that hold more than this share of all edges.
HEAVY_NODES = 1000


def _join_smallest(edges: DataFrame, smallest: DataFrame, size: int) -> DataFrame:
    """Join ``m``, the smallest neighbour of each node ``u``, to all edges of that node.

    A join on ``u`` alone would bring all edges of a node to one task. The few
    heavy nodes are therefore sent to the edges instead, which stay spread as
    they are; ``size`` is at least the number of edges that ``smallest`` counted
    in ``n``, so there are fewer than ``HEAVY_NODES`` of them.
    """
    heavy = F.col("n") > size // HEAVY_NODES
    few = F.broadcast(smallest.filter(heavy).select(F.col("u").alias("_u"), F.col("m").alias("_m")))
    marked = edges.join(few, F.col("u") == F.col("_u"), "left")
    spread = marked.filter(F.col("_u").isNotNull()).select("v", F.col("_m").alias("m"))
    others = marked.filter(F.col("_u").isNull()).select("u", "v").join(smallest.filter(~heavy).select("u", "m"), "u")
    return spread.unionByName(others.select("v", "m"))


def _edges(pairs: DataFrame) -> DataFrame:
    """Undirected edges between ``v`` and ``m``, smaller node first, each once."""
    return pairs.select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v")).filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame, size: int) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    return _edges(_join_smallest(both.filter(F.col("v") > F.col("u")), smallest, 2 * size))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = e.select(F.col("v").alias("u"), F.col("u").alias("v"))  # v < u
    smallest = down.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    joined = _join_smallest(down, smallest, e.count())
    return _edges(joined.unionByName(smallest.select(F.col("u").alias("v"), "m")))
