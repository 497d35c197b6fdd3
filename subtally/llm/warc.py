"""Read and write WARC archives as seekable Zstandard bundles.

A bundle is a series of independent frames of whole records, followed by a seek table in a skippable
frame (the Zstandard seekable format), so any Zstandard reader sees a plain WARC file. A Parquet
index maps each record id to its bundle, frame and offset within that frame. Bundles are
content-addressed and only indexed bundles are read, so task retries are safe.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.llm.batches import MEGABYTE, map_batches, slice_by_size, to_utf8
from subtally.llm.words import group_offsets
from subtally.operators.joins import skew_safe_join
from subtally.session import stage
from subtally.sources.files import FileSystemClient

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_PAIR_SIZE = struct.calcsize(_PAIR)
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
_RECORDS_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    frame_bytes: int = MEGABYTE // 4,
    bundle_bytes: int = 64 * MEGABYTE,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new shared folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
    smallest id stores the payload and the others become revisit records. Rows tied for that id
    are all written as responses, and a revisit never refers to a null id.

    Null html is written as an empty payload, and a null url or id omits the corresponding header.
    Duplicate rows share a record id. Other columns are ignored. Empty input produces an empty
    archive.
    """
    folder = FileSystemClient(pages.sparkSession).absolute(folder)
    record_hash = md5(to_json(F.struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "^(.{8})(.{4})(.{4})(.{4})", "urn:uuid:$1-$2-$3-$4-"
    )
    records_df = (
        pages.select(
            col("page_id").cast("long"), col("url").cast("string"), to_utf8("html")
        )
        .withColumn("digest", sha2("text", 256))
        .withColumn("record_id", record_id)
    )
    original_candidate = when(
        col("page_id").isNotNull(), F.struct("page_id", "record_id")
    )
    originals_df = stage(
        records_df.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(original_candidate).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    index_df = map_batches(
        skew_safe_join(records_df, originals_df, "digest", "left"),
        lambda batch: _write_bundle(
            batch.to_pylist(), folder, captured_at, frame_bytes
        ),
        _INDEX_SCHEMA,
        bundle_bytes,
    )
    index_df.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: ``record_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose ``record_id`` is in ``record_ids_df``.

    Only frames containing a requested record are read. A revisit record has the size and digest
    of the full payload, but a null ``payload``. A digest mismatch in a response fails the job.
    """
    folder, schema = FileSystemClient(spark).absolute(folder), StructType.fromDDL(
        _RECORDS_SCHEMA
    )
    index_df = read_index(spark, folder)
    arrow_schema = to_arrow_schema(schema)
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )

    def read_partition(batches):
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            for records in _read_frames(f"{folder}/{bundle}", bundle_entries):
                yield pa.record_batch(list(zip(*records)), schema=arrow_schema)

    # Index rows are tiny relative to the reads they trigger, so set an explicit partition count
    # to stop Spark from coalescing the partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = index_df.repartition(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    return partitioned_df.mapInArrow(read_partition, schema)


def _locate(uri: str) -> tuple[FileSystem, str]:
    if urlparse(uri).scheme == "file":
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


def _format_record(row: dict, captured_at: str) -> bytes:
    original = row["original"]
    is_revisit = original is not None and original["page_id"] != row["page_id"]
    content_block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(row["text"]), b"" if is_revisit else row["text"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": row["url"] and quote(row["url"], safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{original['record_id']}>",
            "Refers-To-Page-ID": original["page_id"],
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), content_block)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> tuple:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    record_id = headers["WARC-Record-ID"][1:-1]
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if record_type == "revisit":
        payload = None
    elif hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"The payload of {record_id} does not match its digest.")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = headers.get("WARC-Target-URI")
    payload_bytes = int(http_headers["Content-Length"])
    return (
        record_id,
        page_id,
        url,
        record_type,
        refers_to,
        payload_bytes,
        digest,
        payload,
    )


def _write_bundle(
    rows: list[dict], folder: str, captured_at: str, frame_bytes: int
) -> list:
    """Write the rows as one bundle and return the columns of its index."""
    records = [_format_record(row, captured_at) for row in rows]
    lengths = np.array([len(record) for record in records])
    frame_indices = np.zeros(len(rows), np.int32)
    offsets = np.zeros(len(rows), np.int64)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = []
    seek_table = b""
    for frame_index, frame_slice in enumerate(slice_by_size(lengths, frame_bytes)):
        frames.append(compressor.compress(b"".join(records[frame_slice])))
        seek_table += struct.pack(_PAIR, len(frames[-1]), lengths[frame_slice].sum())
        frame_indices[frame_slice], offsets[frame_slice] = frame_index, group_offsets(
            lengths[frame_slice]
        )
    seek_table += struct.pack(_FOOTER, len(frames), 0, _SEEKABLE_MAGIC)
    content = b"".join(
        [*frames, struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)), seek_table]
    )

    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    filesystem, path = _locate(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{bundle_name}")
    return [
        [row["record_id"] for row in rows],
        [bundle_name] * len(rows),
        frame_indices,
        offsets,
        lengths,
    ]


def _read_frame_offsets(bundle: pa.NativeFile) -> list[int]:
    """Return each frame's start offset and the last frame's end offset, from the seek table."""
    footer_offset = bundle.size() - _FOOTER_SIZE
    num_frames, _, magic = struct.unpack(
        _FOOTER, bundle.read_at(_FOOTER_SIZE, footer_offset)
    )
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("The bundle does not end in a seek table.")
    seek_table = bundle.read_at(
        num_frames * _PAIR_SIZE, footer_offset - num_frames * _PAIR_SIZE
    )
    return [0, *accumulate(size for size, _ in struct.iter_unpack(_PAIR, seek_table))]


def _read_frames(uri: str, entries: Iterator[dict]) -> Iterator[list[tuple]]:
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as bundle:
        frame_offsets = _read_frame_offsets(bundle)
        for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
            start, end = frame_offsets[frame_index : frame_index + 2]
            frame = zstandard.decompress(bundle.read_at(end - start, start))
            spans = map(itemgetter("offset", "length"), frame_entries)
            yield [
                _parse_record(frame[offset : offset + length])
                for offset, length in spans
            ]
