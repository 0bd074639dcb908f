"""Connected components and the grouping of candidates that share buckets.

Everything here is DataFrame operations over 64-bit node ids. Joins ask for
a sort-merge join: exploded rows and well compressed ids look far smaller to
Spark than they are, and a broadcast would take them whole into the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.scratch import Scratch

#: Seeds that pick the members of a bucket with which others are compared first,
#: for all nodes and then for those still apart. The first, 0, picks the smallest.
_SEEDS = [(i * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63 for i in range(12)]
_PICKS = [_SEEDS[:6], _SEEDS[6:]]


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Move edges ``(u, v)`` to the smallest neighbour of one end.

    The large star moves every greater neighbour of a node, the small star
    every smaller one and the node itself. The smallest neighbour comes from
    a grouped minimum that is joined back, so a node with very many edges is
    combined before the shuffle and its join can be split.
    """
    near = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    if large:
        near = near.union(near.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    moved = near.join(least.hint("merge"), "u")
    if large:
        out = moved.filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    else:
        out = moved.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))
        )
    return out.distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` of every node that is not its component's
    smallest; the component is that smallest node.

    Alternates large and small stars until the edges no longer change, which
    takes a number of rounds logarithmic in the number of nodes. ``edges`` has
    columns ``u`` and ``v``; self-loops and repeats are ignored. No edges give
    an empty frame.
    """
    current = scratch.save(_star(edges.select("u", "v").filter("u <> v"), large=False))
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = mark
        following = scratch.save(_star(_star(current, large=True), large=False))
        scratch.drop(current)
        current = following


def group_by_buckets(
    buckets: DataFrame,
    describe: Callable[[DataFrame], DataFrame] | None,
    linked: Callable[[str, str], Column],
    scratch: Scratch,
    outline: Callable[[DataFrame], DataFrame] | None = None,
    possible: Callable[[str, str], Column] | None = None,
) -> DataFrame:
    """Components of the links among nodes that share a bucket.

    ``buckets`` has columns ``node`` and ``bucket``. ``linked`` takes the
    aliases of two nodes and returns the condition for a link. Where that needs
    more than the column ``node``, ``describe`` takes nodes (column ``node``)
    and returns them with all it needs. ``outline`` then returns them with a few
    small columns, from which ``possible`` tells pairs that cannot be linked; it
    must hold for every link. So only likely links are described.

    Every pair of a bucket counts, but most need no look: each node is first
    compared with a few members of its bucket, then with a few of the component
    that holds most of the bucket and a few others, and last all nodes that still
    lie in different components with each other. A bucket of many near copies thus costs about a few
    comparisons for each member, and no link between components is lost.
    Returns what ``connected_components`` does.
    """
    sizes = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = buckets.join(sizes.filter("first <> last").select("bucket").hint("merge"), "bucket")
    # One row for each node, so that joins with what is known of nodes stay small.
    members = scratch.save(shared.groupBy("node").agg(F.collect_list("bucket").alias("buckets")))
    outlines = scratch.save(outline(members.select("node")).join(members.hint("merge"), "node")) if outline else None
    first_look = possible if outline else linked

    def about(frame: DataFrame, known: DataFrame | None, node: str, row: str) -> DataFrame:
        """Add what is known of the column ``node`` as the struct ``row``."""
        if known is None:
            return frame.withColumn(row, F.struct(F.col(node).alias("node")))
        return frame.join(known.select(F.col("node").alias(node), F.struct("*").alias(row)).hint("merge"), node)

    def decided(pairs: DataFrame) -> DataFrame:
        if not describe:
            return pairs
        pairs = scratch.save(pairs)
        ends = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        described = scratch.save(describe(ends))
        return about(about(pairs, described, "u", "a"), described, "v", "b").filter(linked("a", "b")).select("u", "v")

    def look(rows: DataFrame, pool: DataFrame, seeds: list[int], kind: Column) -> DataFrame:
        """Links of ``rows`` with a few nodes of each kind that ``pool`` has in their
        buckets. The node nearest to a seed in the binary tree may be any of them."""
        picked = F.array(*(F.min(F.col("node").bitwiseXOR(F.lit(seed))).bitwiseXOR(F.lit(seed)) for seed in seeds))
        picks = pool.groupBy("bucket", kind.alias("kind")).agg(F.array_distinct(picked).alias("picked"))
        pairs = rows.join(picks.hint("merge"), "bucket").select("node", F.explode("picked").alias("pick")).filter("node <> pick")
        pairs = pairs.select(F.greatest("node", "pick").alias("u"), F.least("node", "pick").alias("v")).distinct()
        pairs = about(about(pairs, outlines, "u", "a"), outlines, "v", "b").filter(first_look("a", "b")).select("u", "v")
        return scratch.save(decided(pairs))

    def undecided(parts: DataFrame) -> DataFrame:
        """``(bucket, node, part, main)`` of buckets that hold several components;
        ``part`` is the node's and ``main`` the one with most nodes there."""
        names = parts.select("node", F.col("component").alias("part"))
        named = members.join(names.hint("merge"), "node", "left").withColumn("part", F.coalesce("part", "node"))
        rows = named.select("node", "part", F.explode("buckets").alias("bucket"))
        held = rows.groupBy("bucket", "part").agg(F.count("*").alias("n")).groupBy("bucket")
        mains = held.agg(F.count("*").alias("parts"), F.max(F.struct("n", "part")).alias("most")).filter("parts > 1")
        return scratch.save(rows.join(mains.select("bucket", F.col("most.part").alias("main")).hint("merge"), "bucket"))

    every = members.select("node", F.explode("buckets").alias("bucket"))
    parts = connected_components(look(every, every, _PICKS[0], F.lit(0)), scratch)
    for seeds in _PICKS[1:]:
        rows = undecided(parts)
        links = look(rows.filter("part <> main"), rows, seeds, F.col("part") == F.col("main"))
        parts = connected_components(links.union(parts), scratch)
    rows = undecided(parts)
    once = (F.col("y.part") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    once = (F.col("x.part") != F.col("y.part")) & once
    left, right = about(rows.filter("part <> main"), outlines, "node", "a").alias("x"), about(rows, outlines, "node", "b").alias("y")
    # The first look is part of the join, so that only likely links leave it.
    likely = once & first_look("x.a", "y.b")
    if outline:
        # A pair that shares several buckets leaves the smallest of them alone.
        likely = likely & (F.array_min(F.array_intersect("x.a.buckets", "y.b.buckets")) == F.col("x.bucket"))
    pairs = left.join(right.hint("merge"), (F.col("x.bucket") == F.col("y.bucket")) & likely)
    pairs = pairs.select(F.greatest("x.node", "y.node").alias("u"), F.least("x.node", "y.node").alias("v")).distinct()
    return connected_components(scratch.save(decided(pairs)).union(parts), scratch)
