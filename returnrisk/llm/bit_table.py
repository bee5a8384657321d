"""A bit table of fixed size that tells tasks which ids may matter to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23


class BitTable:
    """Marks the low bits of every id in the only column of ``ids``; other ids share a marked slot by chance."""

    def __init__(self, ids: DataFrame):
        slots = ids.select((F.col(ids.columns[0]).bitwiseAND(SLOTS - 1)).alias("slot"))
        words = slots.groupBy(F.shiftright("slot", 6)).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))"))
        table = np.zeros(SLOTS // 64, np.int64)
        for place, bits in words.collect():
            table[place] = bits
        marks = np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)
        self._marks = ids.sparkSession.sparkContext.broadcast(marks)

    def has(self, ids: np.ndarray) -> np.ndarray:
        return self._marks.value[ids.view(np.int64) & (SLOTS - 1)]
