"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from subtally.operators.skew import (
    SALT_COL,
    find_hot_keys,
    salt_join_sides,
    is_aqe_skew_join_enabled,
)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    No single task receives all rows of a hot key. Spark broadcasts the lookup table if it is small
    enough. Otherwise adaptive query execution (AQE) splits the skewed partitions. If AQE skew
    handling is unavailable, hot keys are salted here, at the cost of an extra pass over ``df``.

    Null keys match each other. For a composite key, list the highest-cardinality column first,
    because Spark sorts fastest that way. Consecutive joins on the same key would share a shuffle
    that cannot be split, so join their lookup tables together first.
    """
    keys = [on] if isinstance(on, str) else on
    spark_handles_skew = is_aqe_skew_join_enabled(df.sparkSession) or fits_broadcast(
        lookup_df
    )
    hot_keys = None if spark_handles_skew else find_hot_keys(df, keys)
    if hot_keys is None:
        return null_safe_join(df, lookup_df, keys, how)
    return null_safe_join(
        *salt_join_sides(df, lookup_df, keys, hot_keys), [*keys, SALT_COL], how
    ).drop(SALT_COL)


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` using null-safe equality.

    Spark splits a skewed partition only if the join has its own shuffles, not when it shares one
    with an upstream or downstream aggregation. Null-safe equality partitions differently from
    ``groupBy``, which prevents the shuffle from being shared.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``keys_df``, which must be distinct."""
    joined = skew_safe_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into exactly one row; empty inputs give nulls."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
