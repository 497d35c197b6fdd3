"""A smoothed word unigram model over the whole corpus: the baseline for language-model scores."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10, when

from subtally.llm.batches import MEGABYTE, row_key, to_utf8
from subtally.llm.blocks import (
    PARTIAL_AGGREGATES_SCHEMA,
    Shards,
    aggregate_across_blocks,
    group_into_blocks,
)
from subtally.llm.words import hash_words, group_offsets
from subtally.session import stage

# Sentinel hash for the end-of-text token.
_END_TOKEN_HASH = 0
_SUMS_SCHEMA = "row_key binary, is_training boolean, n_tokens long, n_known long, log_counts double"


class _TokenizedBlock:
    """A block's rows in deterministic order, its vocabulary, and each token's vocabulary index."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("row_key")
        hashes, word_counts = hash_words(
            [text.lower() for text in self.rows["text"].to_pylist()]
        )
        self.slots, self.words = pd.factorize(
            np.insert(hashes, np.cumsum(word_counts), _END_TOKEN_HASH)
        )
        self.sizes = word_counts + 1
        is_training = np.repeat(self.rows["is_training"].to_numpy(), self.sizes)
        self.counts = np.bincount(self.slots[is_training], minlength=len(self.words))


def _sum_log_counts(
    block: _TokenizedBlock, shards: Shards, aggregates: pa.Table
) -> pa.Table:
    global_counts = shards.read(block.words, aggregates)
    starts = group_offsets(block.sizes)
    # Each training word's local/global count ratios sum to 1 across blocks, so summing them
    # over all words gives the vocabulary size V.
    partial_vocab_size = np.zeros(len(starts))
    partial_vocab_size[0] = (block.counts / np.maximum(global_counts, 1)).sum()
    return pa.table(
        {
            "row_key": block.rows["row_key"],
            "is_training": block.rows["is_training"],
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat(
                (global_counts > 0)[block.slots], starts, dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                np.log10(global_counts + 0.5)[block.slots], starts
            ),
            "credited": partial_vocab_size,
        }
    )


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, block_bytes: int = 8 * MEGABYTE
) -> DataFrame:
    """Return ``row_key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per row.

    Tokens are ASCII-lowercased words, compared by 64-bit hashes, followed by an end-of-text token.
    A null or empty text has only that token. With N training tokens and vocabulary size V, a token
    seen c times scores log10((c + 0.5) / (N + 0.5 (V + 1))). Duplicate rows are each counted. The
    vocabulary stays distributed regardless of its size.
    """
    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    blocks, shards = group_into_blocks(
        docs.select("doc_id", row_key(), training_flag, to_utf8()), block_bytes
    )

    def count_words(rows):
        block = _TokenizedBlock(rows)
        return shards.ask(rows, block.words, block.counts)

    def score_block(rows, aggregates):
        return _sum_log_counts(_TokenizedBlock(rows), shards, aggregates)

    counts_by_block = aggregate_across_blocks(
        blocks.applyInArrow(count_words, PARTIAL_AGGREGATES_SCHEMA), np.add, 0
    ).groupBy("block")
    sums_df = stage(
        blocks.cogroup(counts_by_block).applyInArrow(
            score_block, f"{_SUMS_SCHEMA}, credited double"
        )
    )
    totals_df = sums_df.agg(
        F.sum(when(col("is_training"), col("n_tokens"))), F.sum("credited")
    )
    train_tokens, vocab_size = (round(total or 0) for total in totals_df.first())
    log_denominator = log10(lit(train_tokens + 0.5 * (vocab_size + 1)))
    return sums_df.select(
        "row_key",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_denominator).alias("base_score"),
    )
