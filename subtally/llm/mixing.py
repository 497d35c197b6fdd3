"""Weighted source mixing with Efraimidis-Spirakis sampling, using only Spark SQL functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    xxhash64,
)

from subtally.llm.batches import row_struct
from subtally.session import stage

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def text_quality() -> Column:
    """Return a sampling weight of at most 1 that favors long texts with a low symbol ratio."""
    text = coalesce(col("text").cast("string"), lit(""))
    size = octet_length(text) + 1.0
    return (
        size / (size + 200) / (1 + 50 * (regexp_count(text, lit("[#*$%&|<>]")) / size))
    )


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
    carry: Sequence[str | Column] = ("doc_id", "source"),
) -> DataFrame:
    """Compute how many times each document appears in the mixture.

    Sources are sorted (nulls last) and assigned ``weights`` round-robin. They share a budget of
    ``budget`` times the total word count, with each capped at ``max_epochs`` times its own word
    count. Each source first contributes as many full epochs as fit its target. The remainder is
    sampled without replacement, weighted by ``quality``. Documents are never split, so a source
    can miss its target by up to half a document.

    Returns the ``carry`` columns, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    for every row, including duplicates and null IDs. Null text has size 0, rows with null or
    non-positive quality are sampled last, and ties are broken by ID and size. Other columns are
    ignored. The result is deterministic.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("Weights must be positive.")
    num_slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    weight = greatest(text_quality() if quality is None else quality, lit(1e-12))
    # Normalize whitespace so the split is on a single character, avoiding a regex match per word.
    normalized_text = regexp_replace(col("text").cast("string"), r"[\x09-\x0D]", " ")
    word_count = array_size(array_remove(split(normalized_text, " "), ""))
    keyed = docs.select(
        struct(*carry).alias("carried"),
        "doc_id",
        col("source").cast("string"),
        coalesce(word_count, lit(0)).cast("long").alias("size"),
        (-log((hash_bits + 0.5) / 2.0**52) / weight).alias("key"),
    )
    # Range-partition each source into cells by sampling key, so large sources are summed in parallel.
    key_slice = floor((1 - 1 / (1 + col("key"))) * num_slices).alias("slice")
    keyed = stage(keyed).withColumn("cell", struct("source", key_slice)).drop("source")
    cells = stage(keyed.groupBy("cell").agg(F.sum("size").alias("cell_size")))

    targets = _allocate_source_budgets(cells, weights, budget, max_epochs)
    preceding_cells = (
        Window.partitionBy("cell.source")
        .orderBy("cell.slice")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    cells = cells.withColumn("cell_start", _window_sum("cell_size", preceding_cells))
    cells = stage(cells.join(targets, col("cell.source").eqNullSafe(col("source"))))

    preceding_rows = (
        Window.partitionBy("cell")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    midpoint = col("cell_start") + _window_sum("size", preceding_rows) + col("size") / 2
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    is_sampled = midpoint < col("target") - full_epochs * col("source_size")
    return (
        keyed.join(cells, "cell")
        .withColumn("copies", full_epochs + is_sampled.cast("long"))
        .select("carried.*", "size", "source_size", "target", "copies")
        .withColumn("taken", col("copies") * col("size"))
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Build the mixture, emitting one row per sampled copy with a 1-based ``epoch`` number.

    Accepts the same options as ``plan_mixture``. An existing ``epoch`` column is overwritten.
    """
    sampled = plan_mixture(docs, carry=[row_struct()], **options).where(
        col("copies") > 0
    )
    exploded = sampled.select("row", explode(sequence(lit(1), "copies")).alias("epoch"))
    with_epoch = col("row").withField("epoch", col("epoch")).alias("row")
    return exploded.select(with_epoch).select("row.*")


def _window_sum(column: str, window) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _allocate_source_budgets(
    cells: DataFrame, weights: Sequence[float], budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling, returning one row per source.

    Sources reach their caps in ascending order of cap-to-weight ratio. Each prefix of that order
    gives a lower bound on the words per unit of weight, and the largest bound is the fill level.
    """
    weight_idx = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    all_sources = Window.partitionBy()
    preceding_sources = Window.orderBy(
        col("cap") / col("weight"), "source"
    ).rowsBetween(*_PRECEDING_ROWS_FRAME)
    remaining_words = budget * _window_sum("source_size", all_sources) - _window_sum(
        "cap", preceding_sources
    )
    remaining_weight = _window_sum("weight", all_sources) - _window_sum(
        "weight", preceding_sources
    )
    target = least(col("cap"), F.max("level").over(all_sources) * col("weight"))
    return (
        cells.groupBy(col("cell.source").alias("source"))
        .agg(F.sum("cell_size").alias("source_size"))
        .withColumn("weight", lit([float(weight) for weight in weights])[weight_idx])
        .withColumn("cap", col("source_size") * float(max_epochs))
        .withColumn("level", remaining_words / remaining_weight)
        .select("source", "source_size", target.alias("target"))
    )
