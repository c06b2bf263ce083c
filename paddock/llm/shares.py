"""Samples of a wanted size from tables of any size: the rows whose hash is low enough."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGHEST = 2**63 - 1


def hash_place(*columns: str) -> Column:
    """A row's place among all others: a whole number from 0 to ``HIGHEST``, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def hash_limit(share: float) -> int:
    """The highest place that belongs to this share of all rows; tables may have many billion rows for each one taken."""
    return min(HIGHEST, int(share * HIGHEST))
