"""Merkle manifest of a document table: one root digest for all rows, and a
proof for each document that it belongs to that root.

The documents of a language are the leaves of a tree in which every parent has
up to ``FANOUT`` children. Conditional aggregates spread the children of a
parent into one column for each slot: all columns joined and hashed give the
parent, and all but a child's own column are that child's siblings. The tops of
the language trees are the leaves of one more tree, whose top is the root.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.scratch import Scratch

FANOUT = 8

#: What ``document_digest`` covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left string, right string>>"


def document_digest(**changed: Column) -> Column:
    """SHA-256 (hex) of a document's ``FIELDS``; ``changed`` replaces some.

    Each value is preceded by its length in bytes, so no two different rows
    give the same input; a null is ``-``.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*sized), 256)


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings on a ``path``, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that ``leaf`` leads to with the siblings on its ``path``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def _depth(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


@dataclass
class _Forest:
    """Trees over ``nodes``, and the stored rows of parents of each level.

    ``nodes`` has ``tree``, ``size`` (nodes of that tree on this level),
    ``place`` from 0, ``node`` (its digest) and ``row`` (anything that belongs
    to it).
    """

    nodes: DataFrame
    levels: list[DataFrame]

    @classmethod
    def grow(cls, nodes: DataFrame, depth: int, scratch: Scratch) -> _Forest:
        levels, current = [], nodes
        for _ in range(depth):
            child = F.struct("node", "row") if not levels else F.struct("node")
            slots = [F.max(F.when(F.col("place") % FANOUT == i, child)).alias(f"slot{i}") for i in range(FANOUT)]
            parents = current.filter("size > 1").groupBy(
                "tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("place") / FANOUT).alias("place")
            )
            digest = F.sha2(F.concat_ws("", *(f"slot{i}.node" for i in range(FANOUT))), 256)
            levels.append(scratch.save(parents.agg(*slots).withColumn("node", digest)))
            current = levels[-1]
        return cls(nodes, levels)

    def tops(self) -> DataFrame:
        """``(tree, node)`` of every tree's last node."""
        found = self.nodes.filter("size = 1").select("tree", "node")
        for level in self.levels:
            found = found.union(level.filter("size = 1").select("tree", "node"))
        return found

    def paths(self) -> DataFrame:
        """``(tree, place, node, row, path)`` of all nodes. A path holds the
        siblings of the node and of each node above it, on either side."""
        none = F.array().cast(_PATH)
        alone = self.nodes.filter("size = 1").select("tree", "place", "node", "row", none.alias("path"))
        above = None
        for height, level in reversed(list(enumerate(self.levels))):
            # A parent without a path above it is the top of its tree.
            level = level.withColumn("path", none) if above is None else level.join(above, ["tree", "place"], "left")
            children = []
            for i in range(FANOUT):
                left = F.concat_ws("", *(f"slot{j}.node" for j in range(i)))
                right = F.concat_ws("", *(f"slot{j}.node" for j in range(i + 1, FANOUT)))
                place = F.col("place") * FANOUT + i
                children.append(F.struct(
                    place.alias("place"),
                    F.col(f"slot{i}").alias("own"),
                    F.struct(left.alias("left"), right.alias("right")).alias("siblings"),
                ))
            spread = level.select("tree", F.coalesce("path", none).alias("higher"), F.explode(F.array(*children)).alias("c"))
            above = spread.filter("c.own is not null").select(
                "tree",
                "c.place",
                F.concat(F.array("c.siblings"), "higher").alias("path"),
                *(["c.own.node", "c.own.row"] if height == 0 else []),
            )
        return alone if above is None else alone.unionByName(above)


def build_manifest(documents: DataFrame, *kept: Column) -> DataFrame:
    """The manifest of ``documents``: digests and a path to the root for each row.

    Reads ``FIELDS`` and what the ``kept`` columns need; other columns are
    ignored. Returns one row for each input row: ``doc_id``, the ``kept``
    columns, ``leaf`` (its ``document_digest``), ``subroot`` (top of its
    language), ``root`` (the same in all rows) and ``path``. Leaves are ordered
    by id within their language, languages by their UTF-8 bytes, nulls first
    each time. Rows that share an id are ordered by digest; equal rows are
    leaves of their own, and either may take the other's place. A single leaf
    is its own top. An empty table gives none.

    Leaves get their places from a range sort: lines within a range plus the
    rows of the language in earlier ranges, so a language may hold any share of
    all rows.
    """
    scratch = Scratch(documents.sparkSession, "manifest")
    order = ["lang", "row.doc_id", "node"]
    leaves = documents.select("lang", document_digest().alias("node"), F.struct("doc_id", *kept).alias("row"))
    line = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    leaves = scratch.save(
        leaves.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), line.alias("line"))
    )
    runs = leaves.groupBy("lang", "range").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    langs = runs.groupBy(F.col("lang").alias("name")).agg(F.sum("rows").alias("size"))
    langs = scratch.save(langs.withColumn("tree", F.row_number().over(Window.orderBy("name")) - 1))
    trees, largest = langs.agg(F.count("*"), F.max("size")).first()

    earlier = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first"))
    runs = runs.join(langs, F.equal_null("lang", "name")).select("name", F.col("range").alias("of"), "offset", "size", "tree")
    nodes = leaves.join(runs, F.equal_null("lang", "name") & (F.col("range") == F.col("of"))).select(
        "tree", "size", (F.col("line") + F.col("offset")).alias("place"), "node", "row"
    )
    forest = _Forest.grow(nodes, _depth(largest or 0), scratch)
    tops = forest.tops().select(
        F.lit(0).alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("place"), "node", F.struct("tree").alias("row")
    )
    summit = _Forest.grow(scratch.save(tops), _depth(trees), scratch)
    root = summit.tops().first()
    higher = summit.paths().select("row.tree", F.col("node").alias("subroot"), F.col("path").alias("higher"))
    return forest.paths().join(higher, "tree").select(
        "row.*",
        F.col("node").alias("leaf"),
        "subroot",
        F.lit(root["node"] if root else None).cast("string").alias("root"),
        F.concat("path", "higher").alias("path"),
    )


def verify_documents(documents: DataFrame, offered: Column) -> DataFrame:
    """Check the digests ``offered`` for documents against their manifest.

    ``offered`` is computed from a row of ``documents``; null stands for the
    row's own digest. Returns one row for each input row: ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (digest of its siblings),
    ``folded_root`` (the root that the offered digest leads to) and
    ``verified``, whether that is the root. Odd rows are treated as in
    ``build_manifest``.
    """
    proofs = build_manifest(documents, offered.alias("offered"))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("path").alias("proof_sha256"),
        folded_root(F.coalesce("offered", "leaf"), "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all ``documents``, checked with the texts of every third id
    (by CRC-32) put into lower case, which the manifest has to notice."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return verify_documents(documents, F.when(third, document_digest(text=lowered)))
