"""Exact nearest-rank percentiles per group without gathering a group.

A plain ``percentile`` aggregate keeps every distinct value of a group in one
task's memory, and a ranking window sorts a whole group in one task; both
break when one group holds a large share of the rows. Here the rank is
located in two aggregation passes instead:

1. count rows per (group, distinct value), then per (group, value bin), and
   find, per group and percentile, the bin holding rank ``ceil(p * n)`` and
   the rank left inside it;
2. within those bins only, run through the distinct values' counts and pick
   the value where the running count reaches the remaining rank.

Both passes are grouped counts with map-side partial aggregation, and the
ordered windows run over per-bin and per-value counts, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    bin_width: float = 1.0,
    weight: str | None = None,
    count_col: str | None = None,
    max_col: str | None = None,
) -> DataFrame:
    """Per group, the value at 1-based ascending position ``ceil(p * n)``.

    ``df`` must hold no null or NaN in ``value``, except in rows of zero
    ``weight``. With ``weight`` each row stands for that many occurrences of
    its value (as produced by a grouped count, with 0 for values to leave
    out); otherwise rows are first counted per distinct value, so repeated
    values never reach the ordered windows one by one. Returns one row per
    group with one column per entry of ``probs``; groups absent from ``df``
    are absent here. With ``count_col``/``max_col`` every group of ``df`` is
    returned with its total weight and largest weighted value, taken from
    the same histogram pass (a group without weight gets 0, null
    percentiles and a null maximum).
    """
    keys = list(keys)
    v = F.col(value)
    if weight is None:
        counted = df.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    else:
        counted = df.select(*keys, v.alias("_v"), F.col(weight).alias("_c"))
    binned = counted.withColumn("_bin", F.when(F.col("_c") > 0, F.floor(F.col("_v") / F.lit(bin_width))))

    bins = binned.groupBy(*keys, "_bin").agg(
        F.sum("_c").alias("_bc"), F.max(F.when(F.col("_c") > 0, F.col("_v"))).alias("_bmax")
    )
    hist = bins.filter(F.col("_bc") > 0)
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_bc").over(w)).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy(*keys))
    )
    targets = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("_q"), F.ceil(F.lit(float(p)) * F.col("_n")).alias("_r"))
                for name, p in probs.items()
            ]
        )
    )
    chosen = (
        hist.select(*keys, "_bin", "_bc", "_cum", targets.alias("_t"))
        .select(*keys, "_bin", "_bc", "_cum", "_t._q", "_t._r")
        .filter((F.col("_cum") - F.col("_bc") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
        .select(*keys, "_bin", "_q", (F.col("_r") - (F.col("_cum") - F.col("_bc"))).alias("_rr"))
    )

    # Null-safe key equality: a null group is a group, and no not-null
    # filter is inferred and pushed below the shared aggregate, so every
    # branch reuses one shuffle of it.
    ch = chosen.select(*[F.col(k).alias(f"_ck_{k}") for k in keys], F.col("_bin").alias("_cbin"), "_q", "_rr")
    in_bins = binned.join(
        ch,
        reduce(lambda a, b: a & b, [binned[k].eqNullSafe(ch[f"_ck_{k}"]) for k in keys])
        & (binned["_bin"] == ch["_cbin"]),
    ).drop(*[f"_ck_{k}" for k in keys], "_cbin")
    w2 = Window.partitionBy(*keys, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        in_bins.withColumn("_cum", F.sum("_c").over(w2))
        .filter((F.col("_cum") - F.col("_c") < F.col("_rr")) & (F.col("_rr") <= F.col("_cum")))
        .select(*keys, "_q", "_v")
    )
    result = picked.groupBy(*keys).agg(
        *[F.first(F.when(F.col("_q") == name, F.col("_v")), ignorenulls=True).alias(name) for name in probs]
    )
    if count_col is None and max_col is None:
        return result
    totals = bins.groupBy(*keys).agg(
        F.coalesce(F.sum("_bc"), F.lit(0)).alias(count_col or "_total"),
        F.max("_bmax").alias(max_col or "_max"),
    )
    res = result.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *probs)
    joined = totals.join(
        res, reduce(lambda a, b: a & b, [totals[k].eqNullSafe(res[f"_rk_{k}"]) for k in keys]), "left"
    )
    return joined.drop(*[f"_rk_{k}" for k in keys])
