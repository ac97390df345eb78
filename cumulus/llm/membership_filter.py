"""A Bloom filter of fixed size that tells tasks which 64-bit values may matter.

The more values it holds, the more others pass. None of its own is ever lost,
so an exact join behind it gives whole results at any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26
SHIFTS = (0, 63 - BITS)
MASK = (1 << BITS) - 1


def membership_filter(frame: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of integers; 8 MB, whatever the number of rows."""
    places = F.explode(F.array(*(F.shiftright(column, s).bitwiseAND(MASK) for s in SHIFTS)))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")
    rows = frame.select(places.alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(bits).toArrow()
    out = np.zeros(1 << (BITS - 5), np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.astype(np.uint32)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values that the filter's column certainly lacks."""
    passed = np.ones(len(values), bool)
    for shift in SHIFTS:
        place = (values >> shift) & MASK
        passed &= (bits[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1
    return passed
