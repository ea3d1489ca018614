"""Salted joins for skewed data, where one key may account for a large share of all rows.

Each key's rows are hashed across 64 salts, and the salts in use are aggregated into a bitmask. The
lookup side is replicated only to those salts, so a rare key needs as little as one copy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a ``lookup_df`` that has few rows per key.

    The salt is a hash of the ``salt_by`` column, which should vary within a key. ``df`` is read
    twice.
    """
    salted = _with_salt(df, salt_by)
    lookup_with_salts = (
        salted.groupBy(*keys).agg(_used_salts_bitmask()).join(lookup_df, list(keys))
    )
    return _join_replicated(salted, lookup_with_salts, keys, how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, keeping only groups that satisfy ``having``."""
    salted = _with_salt(df, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(*keys).agg(_used_salts_bitmask(), *agg_exprs).where(having)
    return _join_replicated(salted, groups, keys, "inner")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )


def _used_salts_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _join_replicated(
    salted: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    used_salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated = lookup_df.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
