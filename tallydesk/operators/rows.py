"""DataFrame helpers shared by the other operators."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import nan_to_null
from tallydesk.schemas import DOUBLE

_BLOOM_FILTER_WORDS = 2**20


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that uses it, which
    would parse the same string several times. Generator output is never inlined.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_bloom_filter_flag(
    df: DataFrame, name: str, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the flag ``name``, which is false only if the row's key is absent from ``lookup_df``.

    Such rows can skip an exact join and its shuffle. The broadcast Bloom filter has a bounded size,
    so more keys only raise the false positive rate. Key types must match on both sides.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"shiftrightunsigned({hash_expr}, 32) % {_BLOOM_FILTER_WORDS}")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, INT({hash_expr} >> {shift} & 63))" for shift in (12, 18, 24)
        )
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.withColumn(name, might_contain).drop("_word", "_bits")


def figures(summary_df: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary as a dict."""
    (row,) = summary_df.collect()
    return row.asDict()


def nulls_last_sort_fields(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return struct fields that sort ascending by ``columns``, with null and NaN last."""
    fields = []
    for name in columns:
        value = nan_to_null(name) if df.schema[name].dataType == DOUBLE else F.col(name)
        fields += [value.isNull().alias(f"_no_{name}"), value.alias(name)]
    return fields


def with_bucket(
    df: DataFrame, name: str, value: Column, edges_col: str, max_edges: int
) -> DataFrame:
    """Add bucket index ``name``: the count of entries <= ``value`` in the sorted array ``edges_col``.

    The binary search is unrolled into plain projections. Unlike a higher-order function, these stay
    in whole-stage codegen, where an array from a broadcast join is not copied for each row.
    The result goes behind an optimization barrier: otherwise the optimizer inlines each step into
    the next when it traces a join key, and the expression grows exponentially.
    """
    position = F.col("_position")
    df = df.withColumn("_position", F.lit(0))
    for power in reversed(range(max_edges.bit_length())):
        should_advance = F.try_element_at(edges_col, position + 2**power) <= value
        df = df.withColumn(
            "_position", position + F.when(should_advance, 2**power).otherwise(0)
        )
    return with_column_evaluated_once(df, name, position).drop("_position")
