"""Grouped aggregation with several exact distinct counts.

Spark evaluates ``count(DISTINCT a), count(DISTINCT b)`` in one aggregation by expanding every row
once per distinct column (``Expand``) and carrying null-padded buffers for all of them. Here each
distinct count is its own single-distinct aggregation instead — a two-level, partially aggregated
plan over just the key and that column — and the additive measures are one plain aggregation.
Parquet reads only the columns each branch needs, so the branches together read about what one
wide scan would, without multiplying the rows. The per-group results are unioned and collapsed by
key, which keeps null keys as groups of their own and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_distincts(df: DataFrame, keys: list[str], aggs: list[Column],
                             distinct: dict[str, str]) -> DataFrame:
    """Group ``df`` by ``keys`` (column names; empty for one global row) computing ``aggs`` and, for
    each ``alias: column`` in ``distinct``, the exact number of distinct non-null values."""
    parts = [df.groupBy(*keys).agg(*aggs)] if aggs else []
    parts += [df.groupBy(*keys).agg(F.count_distinct(c).alias(alias)) for alias, c in distinct.items()]
    return combine_by_key(parts, keys)


def combine_by_key(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Combine per-key results that each carry their own value columns (one row per key in each part)
    into one row per key: union, then collapse by key. Null keys stay groups of their own."""
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    values = [c for c in out.columns if c not in keys]
    return out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
