"""Code that runs inside Spark tasks on Arrow batches.

Everything Python that executors run lives here. The module is registered
to be pickled by value, so executors receive these functions with the job
and need only pandas and numpy, not this package, on their Python path.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalizer(form: str):
    """A Series -> Series function applying Unicode normal form ``form``."""

    def normalize(text: pd.Series) -> pd.Series:
        return text.map(lambda s: unicodedata.normalize(form, s) if isinstance(s, str) else s)

    return normalize


def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Co-occurrence counts of one task's category sets.

    For a batch of orders the 0/1 incidence matrix B (orders x categories)
    gives every pair's order count at once as B^T B; only the upper
    triangle's non-zero cells leave the task.
    """
    totals: dict[tuple[str, str], int] = {}
    for pdf in batches:
        sets = pdf["categories"]
        if len(sets) == 0:
            continue
        names, codes = np.unique(
            np.concatenate([np.asarray(s, dtype=object) for s in sets]), return_inverse=True
        )
        lengths = np.fromiter((len(s) for s in sets), dtype=np.int64, count=len(sets))
        rows = np.repeat(np.arange(len(sets)), lengths)
        incidence = np.zeros((len(sets), len(names)), dtype=np.int64)
        incidence[rows, codes] = 1
        co = incidence.T @ incidence
        ia, ib = np.nonzero(np.triu(co, k=1))
        for a, b in zip(ia, ib):
            key = (names[a], names[b])
            totals[key] = totals.get(key, 0) + int(co[a, b])
    if totals:
        keys = list(totals)
        yield pd.DataFrame(
            {
                "category_a": [k[0] for k in keys],
                "category_b": [k[1] for k in keys],
                "order_count": [totals[k] for k in keys],
            }
        )
