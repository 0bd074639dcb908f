"""Connected components of a bipartite graph by star contraction.

Right-side nodes only link left-side ones, so each is replaced by edges from its
left neighbours to the smallest of them. Rounds then hang every node's neighbours
on the smallest node around it, which halves long chains instead of passing
labels along them: the number of rounds grows with the logarithm of the graph's
size. Smallest neighbours are grouped minima, combined before each shuffle, so a
node with a huge number of edges costs no more than any other key. The edges are
checkpointed to the session's checkpoint folder every round, so the plan does not
grow and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_smallest(edges: DataFrame, greater: bool) -> DataFrame:
    """Move edges ``(node, near)``, where ``near`` is the smaller end.

    With ``greater`` each node's greater neighbours are hung on the smallest node
    around it, itself included; otherwise its smaller neighbours and itself are.
    """
    if greater:
        back = edges.select(F.col("near").alias("node"), F.col("node").alias("near"))
        edges = edges.unionByName(back)
    smallest = edges.groupBy("node").agg(F.min("near").alias("smallest"))
    around = edges.join(smallest, "node")
    if greater:
        moved = around.filter("near > node").select(F.col("near").alias("node"), F.least("node", "smallest").alias("near"))
    else:
        moved = around.filter("near <> smallest").select(F.col("near").alias("node"), F.col("smallest").alias("near"))
        moved = moved.unionByName(smallest.withColumnRenamed("smallest", "near"))
    return moved.dropDuplicates()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, near)`` of every node that isn't the smallest of its component;
    ``near`` is that smallest node. Takes edges in the same columns, with
    ``near`` below ``node``."""
    edges = _hang_on_smallest(edges, greater=False).checkpoint()
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if found == state:
            return edges
        state = found
        edges = _hang_on_smallest(_hang_on_smallest(edges, greater=True), greater=False).checkpoint()


def bipartite_components(
    edges: DataFrame,
    left: str,
    right: str,
) -> tuple[DataFrame, DataFrame]:
    """Component label (the smallest left id reachable) of every node.

    ``edges`` holds ``(left, right)`` pairs. Returns ``(left_labels,
    right_labels)``: frames of ``(left, label)`` and ``(right, label)``.
    Every component reached by an edge has a left node, so the smallest left
    id names it.
    """
    e = edges.select(left, right).dropDuplicates().checkpoint()
    firsts = e.groupBy(right).agg(F.min(left).alias("near")).checkpoint()
    links = e.join(firsts, right).select(F.col(left).alias("node"), "near").filter("node <> near")
    found = smallest_reachable(links.dropDuplicates())

    def labelled(nodes: DataFrame, kept: str) -> DataFrame:
        return nodes.join(found.withColumnRenamed("near", "label"), "node", "left").select(
            kept, F.coalesce("label", "node").alias("label")
        )

    left_labels = labelled(e.select(left, F.col(left).alias("node")).dropDuplicates(), left)
    return left_labels, labelled(firsts.withColumnRenamed("near", "node"), right)
