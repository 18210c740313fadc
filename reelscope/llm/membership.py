"""A bit table of fixed size that tells tasks which rows a later join can't need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 18


class Members:
    """Holds 2 MB of bits, however many values there are; a false "maybe" only costs a needless row."""

    def __init__(self, values: DataFrame):
        """``values`` has one column of 64-bit integers."""
        rows = values.toDF("h").select(F.expr(f"int(shiftright(h, 6) & {_WORDS - 1})").alias("at"), F.expr("shiftleft(1L, int(h & 63))").alias("bit"))
        found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros(_WORDS, np.int64)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy()

    def among(self, values: np.ndarray) -> np.ndarray:
        """Whether each value may be a member."""
        return (self.bits[values >> 6 & _WORDS - 1] >> (values & 63) & 1).astype(bool)

    def maybe(self, column: Column) -> Column:
        """Whether each value of a column may be a member, so that only such rows need a join."""
        @F.arrow_udf("boolean")
        def look_up(values: pa.Array) -> pa.Array:
            return pa.array(self.among(pc.fill_null(values, 0).to_numpy(zero_copy_only=False)))

        return look_up(column.cast("long"))
