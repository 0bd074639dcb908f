"""Items that share the most owners, exactly, however much one owner holds.

Pairs of items are counted one by one only for owners of few items. An owner of
many adds one to every pair of them, so only which of these large owners hold an
item matters: items held by the same ones form a class, and any two classes
have a fixed number of large owners in common. Of a class only its first few
items can be among the best companions that owe their count to large owners
alone, so no owner's pairs are ever listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import top_k_per_group
from marketlens.session import checkpoint_dir

#: Classes of one large owner that a task compares with all its others.
CLASSES_AT_ONCE = 256


def shared_owner_counts(held: DataFrame) -> DataFrame:
    """``(item, other, shared)`` of all pairs with a common owner, either way
    round. ``held`` has distinct ``(owner, item)`` rows, few for each owner."""
    pairs = held.join(held.withColumnRenamed("item", "other"), "owner").filter("item < other")
    counted = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared"))
    both = F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"))))
    return counted.select(both.alias("pair"), "shared").select("pair.*", "shared")


def owner_classes(held: DataFrame) -> DataFrame:
    """``(item, class)``: items have one class if the same owners hold them.

    The class is a 128-bit digest of the set of owners and their number, which
    partial aggregation combines, so no set is gathered.
    """
    digest = F.struct(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("owner")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "owner")).alias("b"),
    )
    return held.groupBy("item").agg(digest.alias("class"))


def class_overlaps(held: DataFrame, classes: DataFrame) -> DataFrame:
    """``(class, other_class, shared)``: owners that any two classes have in
    common, if any. The classes of an owner are dealt out in parts, and each
    part meets all classes of that owner in a task of its own."""
    first = classes.groupBy("class").agg(F.min("item").alias("item"))
    members = held.join(first, "item").select("owner", "class")
    parts = members.groupBy("owner").agg(F.ceil(F.count(F.lit(1)) / CLASSES_AT_ONCE).alias("parts"))
    members = members.join(parts, "owner")
    dealt = members.select("owner", "class", F.pmod(F.xxhash64("class"), F.col("parts")).alias("part"))
    copied = members.select(
        "owner", F.col("class").alias("other_class"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    met = dealt.join(copied, ["owner", "part"])
    return met.groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("shared"))


def top_companions(holdings: DataFrame, owner: str, item: str, k: int = 5, few: int = 100) -> DataFrame:
    """The ``k`` other items that share the most owners with each item.

    Returns ``item``, ``rank`` from 1, ``other`` and ``shared``; equal counts
    rank by the other item, ascending. Repeated rows count once, rows with a
    null are left out, and an item without a shared owner has no row. ``few``
    is the number of items up to which an owner's pairs are counted singly; it
    changes the work, not the result.
    """
    checkpoint_dir(holdings.sparkSession)
    held = holdings.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna().dropDuplicates().checkpoint()
    sizes = held.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    pairs = shared_owner_counts(held.join(sizes.filter(F.col("size").between(2, few)), "owner").select("owner", "item"))
    large = held.join(sizes.filter(F.col("size") > few), "owner").select("owner", "item").checkpoint()
    if not large.isEmpty():
        pairs = _with_large_owners(pairs, large, k)
    order = [F.desc("shared"), F.asc("other")]
    return top_k_per_group(pairs, ["item"], order, k).select("item", "rank", "other", "shared")


def _with_large_owners(pairs: DataFrame, large: DataFrame, k: int) -> DataFrame:
    """``pairs`` with the owners in ``large`` counted too, and the best pairs
    that only these owners make.

    A pair missing from the result has ``k`` better ones: for an item, the first
    ``k + 1`` items by owners in common with its class (one may be itself)
    come no later than any other item of which ``pairs`` knows nothing.
    """
    classes = owner_classes(large).checkpoint()
    overlaps = class_overlaps(large, classes).checkpoint()
    others = classes.select(F.col("item").alias("other"), F.col("class").alias("other_class"))

    counted = pairs.join(classes, "item", "left").join(others, "other", "left")
    counted = counted.join(overlaps.withColumnRenamed("shared", "more"), ["class", "other_class"], "left")
    counted = counted.select("item", "other", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))

    firsts = top_k_per_group(others, ["other_class"], [F.asc("other")], k + 1).drop("rank")
    best = top_k_per_group(
        overlaps.join(firsts, "other_class"), ["class"], [F.desc("shared"), F.asc("other")], k + 1
    )
    made = classes.join(best, "class").filter("item <> other").select("item", "other", "shared")
    # A pair found both ways has its full count in the first.
    return counted.unionByName(made).groupBy("item", "other").agg(F.max("shared").alias("shared"))
