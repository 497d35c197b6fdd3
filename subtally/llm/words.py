"""Vectorised tokenisation and hashing of text batches. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"

_WORD_BYTE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _split_words(
    texts: list[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined and padded texts, word offsets, word lengths, and word count per text."""
    joined = b" ".join([b"", *texts, b" " * 7])
    in_word = np.frombuffer(joined.translate(_WORD_BYTE_MASK), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return (
        joined,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.diff(np.searchsorted(starts, text_starts)),
    )


def encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's vocabulary index, the word count per text, and the vocabulary."""
    joined, _, lengths, word_counts = _split_words(texts)
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, WHITE_SPACE)),
    ]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(lengths), buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), word_counts, encoded.dictionary


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word, and the word count per text.

    Hashing is vectorised over all words, eight bytes at a time. Long words, which are rare, are
    hashed individually.
    """
    joined, starts, lengths, word_counts = _split_words(texts)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = lengths.view(np.uint64) * _HASH_BASE
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        mask = _LOW_BYTE_MASKS.take(lengths[pending] - offset, mode="clip")
        hashes[pending] = splitmix64(
            hashes[pending] + (uint64_view[starts[pending] + offset] & mask)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending.tolist():
        hashes[index] = xxh3_64_intdigest(
            joined[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, word_counts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective and has full avalanche."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a position-independent polynomial hash of the ``width`` words from each start."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_HASH_BASE, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each item's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each group's start offset, given the sizes of contiguous groups."""
    return np.cumsum(sizes) - sizes


def split_by_group(items: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split ``items`` into contiguous groups of the given sizes."""
    ends = np.cumsum(sizes).tolist()
    return [items[start:end] for start, end in zip([0, *ends], ends)]


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - group_offsets(sizes), sizes)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions within any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
