"""Corpus-wide sums and minima per hashed key, returned to the document blocks containing the key.

Each block emits one partial aggregate per distinct key, so even a hot key that appears in every
document has only one entry per block. Entries are packed into arrays, one row per block and key
shard, and results preserve their order, so only keys and values are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

PARTIAL_AGGREGATES_SCHEMA = "block int, shard int, keys binary, values binary"

_BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class Shards:
    """Range-partitions 64-bit hashes into ``count`` shards of equal expected size."""

    count: int

    def ask(
        self, block_rows: pa.Table, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pack a block's distinct keys and local values into ``PARTIAL_AGGREGATES_SCHEMA`` rows."""
        order, shard_ids = self._by_shard(keys)
        starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
        return pa.table(
            {
                "block": np.full(len(starts), block_rows["block"][0].as_py(), np.int32),
                "shard": shard_ids[order[starts]].astype(np.int32),
                "keys": _pack_int64(keys[order].view(np.int64), starts),
                "values": _pack_int64(values[order], starts),
            }
        )

    def read(self, keys: np.ndarray, aggregates: pa.Table) -> np.ndarray:
        """Return the corpus-wide aggregate for each key that the block passed to ``ask``."""
        values = np.empty(len(keys), np.int64)
        values[self._by_shard(keys)[0]] = _unpack_int64(
            aggregates.sort_by("shard")["values"]
        )
        return values

    def _by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = ((keys >> 32) * self.count >> 32).view(np.int64)
        return np.sort(shard_ids << 32 | np.arange(len(keys))) & 0xFFFFFFFF, shard_ids


def group_into_blocks(df: DataFrame, block_bytes: int) -> tuple[GroupedData, Shards]:
    """Group rows into blocks of about ``block_bytes`` of ``text``, and size the shards to match.

    Rows are hash-partitioned on ``doc_id`` and ``text``, so duplicate texts spread across blocks.
    """
    total_bytes = df.agg(F.sum(octet_length("text").cast("long") + 16)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(total_bytes // block_bytes + 1, parallelism)
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    shards = Shards(max(n_blocks // _BLOCKS_PER_SHARD, parallelism))
    return df.withColumn("block", block_id).groupBy("block"), shards


def aggregate_across_blocks(
    partials_df: DataFrame, combine: np.ufunc, identity: int
) -> DataFrame:
    """Replace each partial value with the aggregate for its key across all blocks."""

    def merge_shard(partials):
        key_indices, keys = pd.factorize(_unpack_int64(partials["keys"]))
        combined = np.full(len(keys), identity, np.int64)
        combine.at(combined, key_indices, _unpack_int64(partials["values"]))
        sizes = pc.binary_length(partials["keys"]).to_numpy() // 8
        values = _pack_int64(combined[key_indices], np.cumsum(sizes) - sizes)
        return partials.select(["block", "shard"]).append_column("values", values)

    return partials_df.groupBy("shard").applyInArrow(
        merge_shard, "block int, shard int, values binary"
    )


def _pack_int64(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    byte_offsets = (np.append(starts, len(values)) * 8).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.astype("<i8"))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_int64(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8")
