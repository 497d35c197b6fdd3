"""Scalability tests: shuffle and scan volume, recovery from executor loss, and salted joins."""

import shutil
from contextlib import contextmanager

import pytest

from subtally.cli import COMMANDS
from subtally.definitions import sql_definitions
from subtally.schema import STORED_TABLES
from subtally.sources.books import Books
from tests.support import (
    NO_BROADCASTS,
    TABLES,
    assert_same_rows,
    at,
    land_file,
    collect_records,
    run_sql,
    settings,
    write_source_tables,
)


@contextmanager
def stage_counts(spark, count_of):
    """Yield a list that is filled on exit with `count_of(stage)` for each stage run in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield counts
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = context.statusStore()
    for job_id in range(first_job_id, context.dagScheduler().numTotalJobs()):
        # Spark evicts skipped stages early in a long session, but all completed stages must remain.
        stage_ids = list(
            filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        assert len(stage_ids) >= status_store.job(job_id).numCompletedStages()
        counts.extend(
            count_of(status_store.lastStageAttempt(stage_id)) for stage_id in stage_ids
        )


def shuffled_rows(spark):
    return stage_counts(spark, lambda stage: stage.shuffleWriteRecords())


def scanned_rows(spark):
    return stage_counts(spark, lambda stage: stage.inputRecords())


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as if the executors had been replaced."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture(scope="module")
def large_books_with_short_feeds(spark, large_books, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("short-feeds"))
    Books.open(spark, large_books).clone_into(path)
    for feed in TABLES.keys() - STORED_TABLES.keys():
        land_file(
            path,
            feed,
            collect_records(run_sql(large_books, f"FROM {feed} ORDER BY 1 LIMIT 100")),
        )
    return path


@pytest.mark.parametrize(
    "name",
    [
        "load_inbound_records",
        "merge_subscription_changes",
        "check_foreign_keys",
        "stream_ingest_payments",
        "stream_live_mrr",
    ],
)
def test_small_feed_does_not_shuffle_stored_tables(
    spark, large_books_with_short_feeds, name
):
    smallest_large_table_count = Books.open(
        spark, large_books_with_short_feeds
    ).customers.count()
    with settings(spark, NO_BROADCASTS), shuffled_rows(spark) as rows_per_stage:
        assert collect_records(COMMANDS[name](spark, large_books_with_short_feeds))
    assert 0 < max(rows_per_stage) < smallest_large_table_count / 4


def test_incremental_batch_shuffles_only_affected_settlements(
    spark, large_books, tmp_path
):
    source = write_source_tables(tmp_path / "source")
    target = str(tmp_path / "target")
    shutil.copy(f"{large_books}/invoices.parquet", f"{source}/invoices.parquet")
    run_stream = COMMANDS["stream_invoice_settlement"]
    invoice_count = run_stream(spark, source, target).count()
    payments = collect_records(run_sql(large_books, "FROM payments LIMIT 200"))
    with settings(spark, NO_BROADCASTS), shuffled_rows(spark) as rows_per_stage:
        for batch in (payments[:100], payments[100:]):
            land_file(source, "payments", batch)
            settlements = run_stream(spark, source, target).toArrow()
    assert 0 < max(rows_per_stage) < invoice_count / 100
    assert_same_rows(
        settlements, run_sql(source, sql_definitions()["stream_invoice_settlement"])
    )


def test_settlement_scans_each_row_once_on_ingest_and_once_per_join(
    spark, medium_books
):
    books = Books.open(spark, medium_books)
    input_count = books.invoices.count() + books.payments.count()
    with settings(spark, NO_BROADCASTS), scanned_rows(spark) as rows_per_stage:
        COMMANDS["stream_invoice_settlement"](spark, medium_books)
    assert input_count <= sum(rows_per_stage) <= 3 * input_count


def test_incremental_batch_scans_stored_settlements_once(spark, medium_books, tmp_path):
    source = write_source_tables(tmp_path / "source")
    target = str(tmp_path / "target")
    shutil.copy(f"{medium_books}/invoices.parquet", f"{source}/invoices.parquet")
    run_stream = COMMANDS["stream_invoice_settlement"]
    stored_count = run_stream(spark, source, target).count()
    with settings(spark, NO_BROADCASTS):
        with scanned_rows(spark) as scanned_without_batch:
            run_stream(spark, source, target)
        land_file(
            source,
            "payments",
            collect_records(run_sql(medium_books, "FROM payments LIMIT 20")),
        )
        with scanned_rows(spark) as scanned_with_batch:
            run_stream(spark, source, target)
    assert 0 < sum(scanned_with_batch) - sum(scanned_without_batch) < 1.5 * stored_count


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "revenue_concentration",
        "linked_accounts",
        "replay_plan_changes",
    ],
)
def test_result_is_recomputed_correctly_after_executor_loss(spark, awkward_books, name):
    result_df = COMMANDS[name](spark, awkward_books)
    collect_records(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, run_sql(awkward_books, sql_definitions()[name]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["top_ltv", "cohort_retention", "revenue_cube"])
def test_salted_joins_match_sql_definition(spark, awkward_books, name):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = COMMANDS[name](spark, awkward_books)
        assert_same_rows(result_df, run_sql(awkward_books, sql_definitions()[name]))
