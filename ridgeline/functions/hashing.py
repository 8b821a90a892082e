"""Reproducible per-key randomness that does not depend on partitioning.

A key's uniform draw is the first eight hex digits of md5('<seed>:<key>') divided by 2^32,
so the same key lands on the same side of a split on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_hash(key: Column, seed: int) -> Column:
    """A draw in [0, 1) fixed by `seed` and the key's text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def poisson_cdf(mean: float, tail: float = 2.0 ** -34) -> list[float]:
    """Cumulative Poisson(mean) probabilities of 0, 1, 2, ... until the tail is negligible."""
    values, total, k = [], 0.0, 0
    while True:
        term = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        total += term
        values.append(total)
        if k >= mean and (1.0 - total <= tail or term < 1e-18):
            return values
        k += 1


def poisson_copies(u: Column, mean: float) -> Column:
    """The smallest c whose Poisson(mean) cumulative probability is at least u."""
    return F.size(F.filter(F.lit(poisson_cdf(mean)), lambda p: p < u)).cast("int")
