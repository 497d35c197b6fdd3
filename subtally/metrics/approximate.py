"""Approximate distinct counts and quantiles using mergeable sketches, for when exact is too slow."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from subtally.functions.columns import alias_columns
from subtally.metrics.revenue import (
    monthly_revenue,
    paying_customers,
    filter_succeeded_payments,
    with_country,
)
from subtally.operators.intervals import forward_fill_points

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error under 0.6%.
SKETCH_BITS = 15

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_paying_customers(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Return exact payment counts and estimated distinct payers, cubed by month and country.

    Subtotals and the grand total merge the finest-grain sketches, avoiding a second scan.
    """
    base_sketches = (
        with_country(monthly_revenue(payments, "customer_id"), customers)
        .groupBy("month", "country")
        .agg(*alias_columns(payments=F.sum("total_payments"), payers=_payer_sketch()))
    )
    grouping_levels = lit(["month_country", "month", "country", "all"])
    return (
        base_sketches.cube("month", "country")
        .agg(
            *alias_columns(
                level=get(grouping_levels, grouping_id().cast("int")),
                total_payments=F.sum("payments"),
                paying_customers=hll_sketch_estimate(hll_union_agg("payers")),
            )
        )
        .select("level", "month", "country", "total_payments", "paying_customers")
    )


def approx_ltv_quantiles(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate percentiles of paying customers' lifetime revenue, per country and overall."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    country_quantiles = (
        paying_customers(customers, payments)
        .rollup("country")
        .agg(
            *alias_columns(
                scope=when(grouping("country") == 1, "all").otherwise("country"),
                customers=count("*"),
                quantiles=percentile_approx(
                    "lifetime_revenue", fractions, QUANTILE_ACCURACY
                ),
            )
        )
    )
    revenue_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    return country_quantiles.select(
        "*", explode(revenue_by_percentile).alias("percentile", "lifetime_revenue")
    ).select("scope", "country", "percentile", "customers", "lifetime_revenue")


def daily_payer_sketches(payments: DataFrame) -> DataFrame:
    """Aggregate successful payments by day into a ``payments`` count and a ``payers`` HLL sketch."""
    return (
        filter_succeeded_payments(payments)
        .groupBy(to_date("processed_at").alias("day"))
        .agg(*alias_columns(payments=count("*"), payers=_payer_sketch()))
    )


def estimate_payers_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the payment count and estimated payers for an inclusive date range."""
    return sketches.where(col("day").between(first_day, last_day)).agg(
        *alias_columns(
            payments=coalesce(F.sum("payments"), lit(0)),
            payers=hll_sketch_estimate(hll_union_agg("payers")),
        )
    )


def estimate_trailing_payers(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 30-day and 365-day distinct payers for each day in the sketches' range."""
    global_window = Window.partitionBy()
    day_index = datediff("day", "first_day")
    indexed_sketches = sketches.withColumn(
        "first_day", F.min("day").over(global_window)
    ).withColumns({"point": day_index, "last": F.max(day_index).over(global_window)})
    daily_sketches = forward_fill_points(indexed_sketches, [], col("last")).withColumns(
        {
            name: when(col("point") == day_index, col(name))
            for name in ("payments", "payers")
        }
    )
    last_30_days = Window.orderBy("point").rowsBetween(-29, 0)
    return _with_trailing_payers(_with_trailing_payers(daily_sketches, 30), 365).select(
        date_add("first_day", "point").alias("day"),
        coalesce(F.sum("payments").over(last_30_days), lit(0)).alias("payments_30d"),
        "payers_30d",
        "payers_365d",
    )


def _with_trailing_payers(daily_sketches: DataFrame, window_days: int) -> DataFrame:
    """Add ``payers_<window_days>d`` to consecutive days indexed from 0, with three merges per day.

    Days are partitioned into blocks of ``window_days``. Each trailing window is then a suffix of
    one block plus a prefix of the next, and both can be computed as cumulative unions.
    """
    block_window = Window.partitionBy(floor(col("point") / window_days))
    partial_unions = daily_sketches.withColumns(
        {
            "_beginning": _cumulative_hll_union(block_window.orderBy("point")),
            "_rest": _cumulative_hll_union(block_window.orderBy(desc("point"))),
        }
    )
    suffix = lag("_rest", window_days - 1).over(Window.orderBy("point"))
    prefix = col("_beginning")
    merged = coalesce(hll_union(suffix, prefix), suffix, prefix)
    estimate = coalesce(hll_sketch_estimate(merged), lit(0))
    return partial_unions.withColumn(f"payers_{window_days}d", estimate).drop(
        "_beginning", "_rest"
    )


def _cumulative_hll_union(window: WindowSpec) -> Column:
    # Return null if there are no sketches: an empty union has Spark's default size, not SKETCH_BITS.
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return when(
        count("payers").over(running_window) > 0,
        hll_union_agg("payers").over(running_window),
    )


def _payer_sketch() -> Column:
    # Hash first because HLL sketches ignore the empty string, which is a valid customer id.
    return hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
