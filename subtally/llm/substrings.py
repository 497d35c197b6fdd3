"""Deduplicate passages across documents using difference-cover anchors.

For any two positions, some shift smaller than the period puts both on the cover. Two equal
windows therefore contain an equal anchor of ``window - period + 1`` words that starts on the cover
in both documents. Only anchors are hashed across the whole corpus; those shared by multiple
documents are then extended to the full windows around them. No pairwise comparison is needed.
"""

from collections.abc import Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from subtally.llm.batches import MEGABYTE, to_utf8
from subtally.llm.blocks import (
    PARTIAL_AGGREGATES_SCHEMA,
    aggregate_across_blocks,
    group_into_blocks,
)
from subtally.llm.words import (
    coverage_mask,
    hash_windows,
    hash_words,
    split_by_group,
    concat_ranges,
)

# A perfect difference set modulo 31: every residue is the difference of two of its members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)

_MAX_DOC_ID = np.iinfo(np.int64).max


class _Windows(NamedTuple):
    """Window start positions, their indices into ``hashes``, and each hash's min and max doc id."""

    starts: np.ndarray
    slots: np.ndarray
    hashes: np.ndarray
    first_id: np.ndarray
    last_id: np.ndarray


class _Block:
    """The words of a block's documents as flat arrays, ordered by document id."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].to_pylist()
        self.hashes, self.sizes = hash_words(self.texts)
        self.ids = np.repeat(
            self.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), self.sizes
        )
        self.positions = concat_ranges(0, self.sizes)
        self.words_left = np.repeat(self.sizes, self.sizes) - self.positions

    def windows(self, start_mask: np.ndarray, width: int) -> _Windows:
        """Return the ``width``-word windows that start in ``start_mask`` and fit in one document."""
        starts = np.flatnonzero(start_mask & (self.words_left >= width))
        hash_indices, hashes = pd.factorize(hash_windows(self.hashes, starts, width))
        min_ids = np.full(len(hashes), _MAX_DOC_ID)
        max_ids = np.full(len(hashes), -_MAX_DOC_ID - 1)
        np.minimum.at(min_ids, hash_indices, self.ids[starts])
        np.maximum.at(max_ids, hash_indices, self.ids[starts])
        return _Windows(starts, hash_indices, hashes, min_ids, max_ids)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    period: int = PERIOD,
    cover: Sequence[int] = COVER,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by
    spaces) for every row. A null text has no words, and a null id is treated as the largest id.
    Rows with the same id are not deduplicated against each other. Other columns are ignored.
    Word sequences are compared by 64-bit hashes.
    """
    if (
        period > window
        or len({(a - b) % period for a in cover for b in cover}) != period
    ):
        raise ValueError("Need a difference cover whose period is at most the window.")
    anchor_width = window - period + 1
    blocks, shards = group_into_blocks(
        docs.select(col("doc_id").cast("long"), to_utf8()), block_bytes
    )

    def find_anchors(block: _Block) -> _Windows:
        is_on_cover = np.isin(np.arange(period), cover)
        return block.windows(is_on_cover[block.positions % period], anchor_width)

    def find_candidate_windows(block: _Block, anchor_counts: pa.Table) -> _Windows:
        anchors = find_anchors(block)
        shared_starts = anchors.starts[
            (shards.read(anchors.hashes, anchor_counts) > 1)[anchors.slots]
        ]
        lookback = np.minimum(period - 1, block.positions[shared_starts])
        return block.windows(
            coverage_mask(
                shared_starts - lookback, shared_starts + 1, len(block.hashes)
            ),
            window,
        )

    def emit_anchor_counts(rows):
        anchors = find_anchors(_Block(rows))
        # Cap the count at 2: it only matters whether an anchor occurs in more than one document.
        return shards.ask(
            rows, anchors.hashes, 1 + (anchors.first_id != anchors.last_id)
        )

    def emit_candidate_windows(rows, anchor_counts):
        candidates = find_candidate_windows(_Block(rows), anchor_counts)
        return shards.ask(rows, candidates.hashes, candidates.first_id)

    def deduplicate_block(rows, aggregates):
        block = _Block(rows)
        is_anchor = aggregates["is_anchor"].to_numpy()
        candidates = find_candidate_windows(block, aggregates.filter(is_anchor))
        min_ids = shards.read(candidates.hashes, aggregates.filter(~is_anchor))
        duplicate_starts = candidates.starts[
            block.ids[candidates.starts] > min_ids[candidates.slots]
        ]
        return _remove_masked_words(
            block,
            coverage_mask(
                duplicate_starts, duplicate_starts + window, len(block.hashes)
            ),
        )

    anchor_counts_df = aggregate_across_blocks(
        blocks.applyInArrow(emit_anchor_counts, PARTIAL_AGGREGATES_SCHEMA), np.add, 0
    )
    candidates_df = blocks.cogroup(anchor_counts_df.groupBy("block")).applyInArrow(
        emit_candidate_windows, PARTIAL_AGGREGATES_SCHEMA
    )
    min_ids_df = aggregate_across_blocks(
        candidates_df, np.minimum, _MAX_DOC_ID
    ).withColumn("is_anchor", lit(False))
    aggregates_by_block = (
        anchor_counts_df.withColumn("is_anchor", lit(True))
        .union(min_ids_df)
        .groupBy("block")
    )
    output_schema = "doc_id long, n_words long, n_removed long, text binary"
    deduplicated_df = blocks.cogroup(aggregates_by_block).applyInArrow(
        deduplicate_block, output_schema
    )
    return deduplicated_df.withColumn("text", col("text").cast("string"))


def _remove_masked_words(block: _Block, is_removed: np.ndarray) -> pa.Table:
    masks = split_by_group(is_removed, block.sizes)
    remaining_words = (
        compress(text.split(), (~mask).tobytes())
        for text, mask in zip(block.texts, masks)
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": block.sizes,
            "n_removed": [np.count_nonzero(mask) for mask in masks],
            "text": pa.array(map(b" ".join, remaining_words), pa.binary()),
        }
    )
