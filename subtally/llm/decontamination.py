"""Benchmark decontamination using a positional inverted index of the training corpus.

The index is partitioned by document: each segment holds the postings for a few megabytes of text.
Even the most frequent term's posting list is therefore spread across segments, and searches never
shuffle postings. A stored index can serve any number of benchmarks without rereading the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from subtally.llm.batches import (
    MEGABYTE,
    map_batches,
    row_key,
    slice_by_size,
    to_utf8,
    row_struct,
)
from subtally.llm.words import encode_words, group_offsets, group_indices, concat_ranges
from subtally.operators.joins import skew_safe_join
from subtally.session import new_scratch_path, stage
from subtally.sources.files import FileSystemClient

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, row_keys array<binary>, sizes array<long>, "
    "terms binary, frequencies binary, positions binary"
)
_MATCH_SCHEMA = "doc_id long, row_key binary, item_id string, start long, end long"
_CANDIDATE_BATCH_SIZE = 1 << 19


def write_index(docs: DataFrame, path: str, segment_bytes: int = 4 * MEGABYTE) -> None:
    """Write a positional index of all words in ``docs`` to Parquet, one row per segment."""

    def build_segment(batch):
        texts = [
            text.translate(_NORMALISATION_TABLE) for text in batch["text"].to_pylist()
        ]
        term_ids, sizes, terms = encode_words(texts)
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
        return (
            [batch["doc_id"].to_pylist()],
            [batch["row_key"].to_pylist()],
            [sizes],
            [b" ".join(terms.to_pylist())],
            [np.bincount(term_ids).astype("<u4").tobytes()],
            [postings.astype("<u4").tobytes()],
        )

    df = docs.select(col("doc_id").cast("long"), row_key(), to_utf8())
    # By default, Parquet buffers 100 rows before checking their size.
    options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.block.size": 2 * segment_bytes,
    }
    map_batches(df, build_segment, _SEGMENT_SCHEMA, segment_bytes).write.options(
        **options
    ).parquet(path)


def read_index(spark, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def build_index(docs: DataFrame, **options) -> DataFrame:
    """Write an index to a new shared scratch directory and read it back."""
    path = new_scratch_path(docs.sparkSession, "postings")
    write_index(docs, path, **options)
    return read_index(docs.sparkSession, path)


@dataclass(frozen=True)
class _Phrases:
    """Word n-grams of benchmark items, stored as rows of indexes into ``terms``, padded with -1."""

    item_ids: pa.Array
    words: np.ndarray
    terms: pa.Array

    @classmethod
    def of(cls, items: list, window: int) -> "_Phrases":
        term_ids, sizes, terms = encode_words(
            [bytes(text).translate(_NORMALISATION_TABLE) for _, text in items]
        )
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        item_idx = group_indices(counts)
        offsets = np.arange(window)
        words = np.append(term_ids, np.zeros(window, int))[
            concat_ranges(group_offsets(sizes), counts)[:, None] + offsets
        ]
        words[offsets >= sizes[item_idx, None]] = -1
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return cls(item_ids.take(item_idx), words.astype(np.int32), terms)


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Collect the benchmark to the driver one size-bounded block at a time."""
    items = benchmark.select(col("item_id").cast("string"), to_utf8()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    for block in range(n_blocks):
        if rows := items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).collect():
            yield rows


def _search_segment(
    segment: dict, phrases: _Phrases, slop: int
) -> Iterator[pa.RecordBatch]:
    frequencies = np.frombuffer(segment["frequencies"], "<u4").astype(np.int64)
    positions = np.frombuffer(segment["positions"], "<u4").astype(np.int64)
    postings = np.append(
        group_indices(frequencies) << 32 | positions, np.iinfo(np.int64).max
    )
    terms = pa.array(segment["terms"].split(), pa.binary())
    # Map words missing from this segment to a sentinel term with an empty posting list.
    local_ids = (
        pc.index_in(phrases.terms, terms)
        .fill_null(len(terms))
        .to_numpy()
        .astype(np.int64)
    )
    frequencies = np.append(frequencies, 0)
    words = local_ids[phrases.words]
    is_word = phrases.words >= 0
    rarity_order = np.argsort(
        np.where(is_word, frequencies[words], len(postings)), axis=1
    )
    rarest = words[np.arange(len(words)), rarity_order[:, 0]]
    posting_starts = group_offsets(frequencies)
    doc_bounds = np.cumsum([0, *segment["sizes"]])

    for chunk in slice_by_size(frequencies[rarest], _CANDIDATE_BATCH_SIZE):
        counts = frequencies[rarest[chunk]]
        phrase = group_indices(counts) + chunk.start
        anchor = positions[concat_ranges(posting_starts[rarest[chunk]], counts)]
        doc = np.searchsorted(doc_bounds, anchor, "right") - 1
        phrase_start = anchor - rarity_order[phrase, 0]
        first = anchor
        last = anchor
        for rank in range(1, words.shape[1]):
            offset = rarity_order[phrase, rank]
            term = words[phrase, offset] << 32
            is_required = is_word[phrase, offset]
            low = np.maximum(phrase_start + offset - slop, doc_bounds[doc])
            high = np.minimum(phrase_start + offset + slop, doc_bounds[doc + 1] - 1)
            pos = np.where(
                is_required,
                postings[np.searchsorted(postings, term | low)] - term,
                first,
            )
            candidates = (
                phrase,
                doc,
                phrase_start,
                np.minimum(first, pos),
                np.maximum(last, pos),
            )
            phrase, doc, phrase_start, first, last = np.stack(candidates)[
                :, ~is_required | (pos <= high)
            ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()).take(doc),
                "row_key": pa.array(segment["row_keys"], pa.binary()).take(doc),
                "item_id": phrases.item_ids.take(phrase),
                "start": first - doc_bounds[doc],
                "end": last + 1 - doc_bounds[doc],
            }
        )


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a benchmark item.

    Shorter items must match in full, and items with no words match nothing. Returns ``doc_id``,
    ``row_key``, ``item_id`` and the word positions ``start`` and ``end``. Each word may be up to
    ``slop`` positions from its expected position relative to the phrase's rarest word. The index
    is scanned once per ``block_bytes`` of benchmark text.
    """
    spark = index.sparkSession
    path = new_scratch_path(spark, "matches")
    spark.createDataFrame([], _MATCH_SCHEMA).limit(0).write.parquet(path)
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        _search_block(index, _Phrases.of(items, window), slop).write.mode(
            "append"
        ).parquet(path)
    return spark.read.schema(_MATCH_SCHEMA).parquet(path)


def _search_block(index: DataFrame, phrases: _Phrases, slop: int) -> DataFrame:
    def search_partition(batches):
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_segment(
                    batch.slice(row, 1).to_pylist()[0], phrases, slop
                )

    return index.mapInArrow(search_partition, _MATCH_SCHEMA)


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``item_ids`` per indexed row.

    ``options`` are passed to ``search_index``. A null text has zero words. Rows with null or
    duplicate document ids are preserved, and each is evaluated on its own full text. Items with
    the same id count as one; an item with a null id contributes to ``n_hit`` but is omitted from
    ``item_ids``. Other columns are ignored.
    """
    match_window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_end = F.max("end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        search_index(index, benchmark, **options)
        .distinct()
        .withColumn("new", greatest(col("end") - greatest("start", prev_end), lit(0)))
        .groupBy("row_key")
        .agg(
            F.sum("new").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    indexed_docs = index.select(inline(arrays_zip("doc_ids", "row_keys", "sizes")))
    return skew_safe_join(
        indexed_docs.toDF("doc_id", "row_key", "n_words"), hits, "row_key", "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, preserving all columns.

    The temporary index is larger than the corpus, so it is deleted right after the search.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "postings")
    try:
        write_index(docs, path)
        matches = search_index(read_index(spark, path), benchmark, **options)
    finally:
        FileSystemClient(spark).remove_folder(path)
    matched_keys = stage(matches.select("row_key").distinct())
    return skew_safe_join(
        docs.select(row_struct(), row_key()), matched_keys, "row_key", "left_anti"
    ).select("row.*")
