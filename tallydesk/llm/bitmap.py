"""A hash bitmap for pre-filtering the large side of a join before the shuffle."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.batches import broadcast

_MAX_BITS = 2**28


@dataclass(frozen=True)
class Bitmap:
    """A single-hash Bloom filter capped at 32 MiB. Overfilling it only adds false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, bits_per_row: int) -> Self:
        """Build a bitmap from the 64-bit hashes in ``hash_col`` of a materialized DataFrame."""
        num_words = min(max(df.count() * bits_per_row, 64), _MAX_BITS) // 64
        nonzero_words = (
            df.select(hash_col.alias("hash"))
            .groupBy(F.pmod(F.shiftright("hash", 6), num_words).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, INT(hash & 63))) AS bits"))
            .toArrow()
        )
        words = np.zeros(num_words, dtype=np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        return (
            self.words[(hashes >> 6) % len(self.words)] >> (hashes & 63) & 1
        ).astype(bool)

    def test(self, spark: SparkSession, hash_col: Column) -> Column:
        """Broadcast the bitmap and return :meth:`may_hold` as a filter predicate."""
        broadcast_bitmap = broadcast(spark, self)

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(broadcast_bitmap.value.may_hold(hashes.to_numpy()))

        return F.arrow_udf(might_contain, "boolean")(hash_col)
