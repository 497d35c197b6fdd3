"""Hot key detection and key salting for skewed joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from subtally.session import stage

# A key with more rows than this is considered hot. Affects performance only, never results.
MAX_GROUP_ROWS_SETTING = "spark.subtally.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Maximum number of hot keys to list, largest first. Any other key holds under 0.1% of the rows.
MAX_LISTED_KEYS = 1_000

SALT_COL = "_salt"

# Row counts are estimated by sampling. This is the expected sample size for a key at the threshold.
_SAMPLE_ROWS_AT_LIMIT = 200

# Above this many partitions, Spark by default tracks only the average shuffle block size.
_MAX_EXACTLY_SIZED_PARTITIONS = 2_000


@dataclass(frozen=True)
class HotKeys:
    """``is_listed`` matches rows of the largest hot keys; ``has_more`` flags unlisted hot keys."""

    is_listed: Column
    has_more: bool


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Eagerly detect hot keys, returning None if every key fits in one task.

    Counts are estimated from sampled key hashes to avoid shuffling every key. A key near the
    threshold may be split unnecessarily or left in one task; all rows are processed either way.
    """
    sorted_counts_df = _find_hot_key_hashes(df, keys).orderBy(desc("count"))
    hot_hashes = [row.key for row in sorted_counts_df.take(MAX_LISTED_KEYS + 1)]
    return (
        HotKeys(xxhash64(*keys).isin(hot_hashes), len(hot_hashes) > MAX_LISTED_KEYS)
        if hot_hashes
        else None
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    threshold = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    key_hash = xxhash64(*keys)
    fraction = min(_SAMPLE_ROWS_AT_LIMIT / threshold, 1.0)
    counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    return counts_df.where(col("count") > threshold * fraction)


def salt_join_sides(
    df: DataFrame, table: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COL`` to both sides of a lookup join as an extra join key.

    A hot key's rows are salted by partition ID, which is stable across task retries, and its single
    row in the lookup table is replicated for every salt. The key therefore stays spread over as
    many partitions as before, and no more. If there are too many hot keys to list, they are staged
    in a table, which has at most one row per task's worth of input rows.
    """
    is_hot = hot_keys.is_listed
    if hot_keys.has_more:
        is_hot = xxhash64(*keys).isin(
            stage(_find_hot_key_hashes(df, keys).select("key").toDF("_hot"))
        )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        num_salts = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
        return (
            side_df.withColumn("_salts", num_salts)
            .withColumn(SALT_COL, salt)
            .drop("_salts")
        )

    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        with_salt(df, spark_partition_id() % col("_salts")),
        with_salt(align_key_types(table, df, keys), exploded_salts),
    )


def align_key_types(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast keys to their types in ``other``, as equal values hash differently across types."""
    target_types = dict(other.dtypes)
    return df.withColumns({key: col(key).cast(target_types[key]) for key in keys})


def is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution will detect and split skewed join partitions."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        spark.conf.get(conf_key).lower() == "true" for conf_key in conf_keys
    ) and (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
        or get_shuffle_partitions(spark) <= _MAX_EXACTLY_SIZED_PARTITIONS
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
