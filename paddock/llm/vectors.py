"""Lists of numbers as table columns and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers beyond this count as this, so that products of two and their sums stay exact.
LARGEST = 2.0**40


def finite(column: str) -> Column:
    """Whether a list is there and holds finite numbers only."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(lists: pa.Array, scale: float, width: int) -> np.ndarray:
    """One row for each list: its numbers times ``scale``, rounded down; shorter lists end in zeros."""
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]].astype(float)
    out[rows, np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], sizes)] = np.floor(
        np.clip(values * scale, -LARGEST, LARGEST))
    return out
