"""Domain-independent DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-element generator to block predicate pushdown.

    Pushing a filter through a projection inlines the projection's expressions into the filter.
    If those expressions parse JSON or CSV, each record would be parsed repeatedly.
    """
    return df.selectExpr("inline(array(struct(*)))")
