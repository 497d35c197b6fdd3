"""Tests for the table store's guarantees and for Parquet, JSON and JDBC round trips."""

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from subtally.schema import BIGINT, INVOICES, PLANS, TEXT, SchemaError, define_table
from subtally.sources import books as store
from subtally.sources.books import (
    Append,
    Books,
    Truncate,
    ConcurrentCommitError,
    Overwrite,
    Upsert,
)
from subtally.sources.json_records import export_json
from subtally.sources.parquet import append_rows
from tests.support import STANDARD_PLANS, arrow_table, at, shown, write_source_tables

COUNTS_TABLE = define_table("tally", ["name"], name=TEXT, count=BIGINT)
OTHER_TABLE = define_table("other", ["name"], name=TEXT, count=BIGINT)


@pytest.fixture
def tally(spark):
    def make_counts_df(counts: dict):
        names = pa.array(list(counts), pa.string())
        return spark.createDataFrame(
            pa.table({"name": names, "count": list(counts.values())})
        )

    return make_counts_df


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="Table plans is missing"):
        Books.open(spark, tmp_path).read(PLANS)


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    plans = arrow_table("plans", STANDARD_PLANS).drop_columns(["name", "max_seats"])
    pq.write_table(
        plans.append_column("max_seats", [["1", "2", "3"]]), tmp_path / "plans.parquet"
    )
    with pytest.raises(
        SchemaError, match="name is missing.*max_seats is string, expected int"
    ):
        Books.open(spark, tmp_path).read(PLANS)


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    customers = arrow_table(
        "customers", [("c", "C", "c@mail.example", None, "2025-03-30 02:30")]
    )
    naive_timestamps = customers["created_at"].cast(pa.timestamp("us"))
    pq.write_table(
        customers.set_column(4, "created_at", naive_timestamps),
        tmp_path / "customers.parquet",
    )
    assert shown(Books.open(spark, tmp_path).customers, "created_at") == [
        "2025-03-30T02:30"
    ]


def test_append_rows_creates_table_then_appends(spark, tally, tmp_path):
    for count in (1, 2):
        append_rows(tally({"a": count}), COUNTS_TABLE, f"{tmp_path}/tally.parquet")
    assert sorted(shown(Books.open(spark, tmp_path).read(COUNTS_TABLE))) == [
        "a 1",
        "a 2",
    ]


def test_earlier_versions_stay_readable(spark, tally, tmp_path):
    first = Books.open(spark, tmp_path).commit(Append(COUNTS_TABLE, tally({"a": 1})))
    second = first.commit(Append(COUNTS_TABLE, tally({"b": 2})), note="kept")
    third = second.commit(Overwrite(COUNTS_TABLE, tally({"c": 3})))
    third.commit(Truncate(COUNTS_TABLE))
    latest = Books.open(spark, tmp_path)
    contents = [
        sorted(shown(books.read(COUNTS_TABLE)))
        for books in (first, second, third, latest)
    ]
    assert contents == [["a 1"], ["a 1", "b 2"], ["c 3"], []]
    assert shown(second.appended_since(first, COUNTS_TABLE)) == ["b 2"]
    assert latest.progress == {"note": "kept"}


def test_commit_is_atomic_when_a_write_fails(spark, tally, tmp_path):
    books = Books.open(spark, tmp_path).commit(Append(COUNTS_TABLE, tally({"a": 1})))
    failing_df = (
        tally({"b": 2})
        .repartition(1)
        .withColumn("name", raise_error("name").cast(TEXT))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        books.commit(
            Overwrite(COUNTS_TABLE, tally({"c": 3})), Append(OTHER_TABLE, failing_df)
        )
    reopened = Books.open(spark, tmp_path)
    assert shown(reopened.read(COUNTS_TABLE)) == ["a 1"]
    assert not reopened.has(OTHER_TABLE)


def test_second_concurrent_commit_is_rejected(spark, tally, tmp_path):
    books = Books.open(spark, tmp_path)
    books.commit(Append(COUNTS_TABLE, tally({"first": 1})))
    with pytest.raises(ConcurrentCommitError):
        books.commit(Append(COUNTS_TABLE, tally({"second": 2})))
    assert shown(Books.open(spark, tmp_path).read(COUNTS_TABLE)) == ["first 1"]


@pytest.mark.parametrize("size", [3, 30_000], ids=["small table", "large table"])
def test_upserts_keep_latest_value_per_key(spark, tally, tmp_path, monkeypatch, size):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    books, expected = Books.open(spark, tmp_path), {}
    batches = [dict.fromkeys(map(str, range(size)), 0)]
    batches += [{None: i, str(i % 2): i, f"new {i}": i} for i in range(1, 7)]
    for changes in batches:
        books = books.commit(Upsert(COUNTS_TABLE, tally(changes).coalesce(1)))
        expected.update(changes)
        assert len(books.tables["tally"].upserts) <= 2
        assert sorted(shown(books.read(COUNTS_TABLE))) == sorted(
            f"{k} {v}" for k, v in expected.items()
        )


def test_read_touched_returns_latest_rows_for_batch_keys_only(
    spark, tally, tmp_path, at_both_sizes
):
    books = Books.open(spark, tmp_path)
    batch_df = tally({"1": 0, "2": 0, "3": 0, None: 0, "absent": 0})
    assert shown(books.read_touched(COUNTS_TABLE, batch_df)) == []
    for changes in (
        dict.fromkeys(map(str, range(500)), 0),
        {"2": 1, "3": 1},
        {"3": 2, None: 2},
    ):
        books = books.commit(Upsert(COUNTS_TABLE, tally(changes)))
    assert sorted(shown(books.read_touched(COUNTS_TABLE, batch_df))) == [
        "1 0",
        "2 1",
        "3 2",
        "None 2",
    ]
    assert shown(books.read(COUNTS_TABLE).selectExpr("count(*)", "sum(count)")) == [
        "501 5"
    ]


def test_clone_does_not_modify_source(spark, tmp_path):
    source = Books.open(
        spark, write_source_tables(tmp_path / "source", plans=STANDARD_PLANS)
    )
    files_before = sorted((tmp_path / "source").rglob("*"))
    clone = source.clone_into(str(tmp_path / "clone")).commit(
        Append(PLANS, source.plans)
    )
    assert (
        clone.plans.count()
        == clone.clone_into(str(tmp_path / "again")).plans.count()
        == 6
    )
    assert sorted((tmp_path / "source").rglob("*")) == files_before


def test_copied_store_reads_files_from_new_location(spark, tally, tmp_path):
    Books.open(spark, tmp_path / "here").commit(Append(COUNTS_TABLE, tally({"a": 1})))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = Books.open(spark, tmp_path / "there").read(COUNTS_TABLE)
    assert shown(copied_df) == ["a 1"]
    assert all("/there/" in path for path in copied_df.inputFiles())


def test_json_export_includes_null_fields(tally, tmp_path):
    export_json(tally({None: 1, 'a "b"\n': 2}).coalesce(1), str(tmp_path / "out"))
    (part_file,) = Path(tmp_path / "out").glob("part-*")
    assert [json.loads(line) for line in part_file.read_text().splitlines()] == [
        {"name": None, "count": 1},
        {"name": 'a "b"\n', "count": 2},
    ]


@pytest.fixture(scope="module")
def database(spark, awkward_books, tmp_path_factory):
    """Return the JDBC URL of an in-memory Derby database with edge-case data and an empty table."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:books;create=true"
    tables = Books.open(spark, awkward_books).stored_tables()
    for name, df in tables.items():
        df.write.jdbc(url, name.removeprefix("customer_"))
    tables["invoices"].limit(0).write.jdbc(url, "no_invoices")
    return url


def test_open_finds_latest_commit_for_any_version_number(spark, tmp_path):
    for commit_number in range(1, 19):
        Books.open(spark, tmp_path).commit(turn=commit_number)
        assert Books.open(spark, tmp_path).progress == {"turn": commit_number}
