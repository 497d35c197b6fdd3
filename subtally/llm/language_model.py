"""Text scoring with a small causal self-attention language model over subword token IDs.

The model uses a class-factored softmax: the network predicts the next token's frequency class, and
the token's probability within that class is estimated from counts over the full training corpus.
Frequent tokens get their own class. This gives a normalized distribution over the vocabulary at a
fraction of the cost of a full softmax.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from subtally.llm import attention
from subtally.llm.batches import MEGABYTE, map_batches, map_texts
from subtally.llm.words import (
    encode_words,
    group_offsets,
    group_indices,
    split_by_group,
    concat_ranges,
)
from subtally.session import stage

_WINDOW_BATCH_SIZE = 128
_BATCH_BYTES = 8 * MEGABYTE
_NUM_WEIGHT_SLICES = 16
_SCORES_SCHEMA = "n_subwords long, score double"


class SubwordTokenizer:
    """Byte-level BPE tokenizer with a pretrained vocabulary. Lowercases ASCII letters first.

    ``path`` points to a tiktoken rank file and defaults to the 50k vocabulary in ``TOKENIZER_DIR``.
    The file is read once on the driver and serialized with the tasks.
    """

    def __init__(self, path: str | None = None):
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        self._ranks = rank_file.read_bytes()
        self._encoding = None
        self._opens_word = None
        self.end = len(self._ranks.splitlines())
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text lengths, appending EOS (``end``) to each text."""
        if self._encoding is None:
            self._load()
        word_ids, word_counts, vocab = encode_words([text.lower() for text in texts])
        # Tokenize each distinct word once. A leading space marks the first token of a word.
        joined_vocab = b" ".join([b"", *vocab.to_pylist()]).decode(errors="replace")
        ids = np.append(self._encoding.encode_to_numpy(joined_vocab), self.end).astype(
            np.int32
        )
        starts = np.flatnonzero(self._opens_word[ids])
        word_ids = np.insert(word_ids, np.cumsum(word_counts), len(vocab))
        lengths = np.diff(starts, append=len(ids))[word_ids]
        return ids[concat_ranges(starts[word_ids], lengths)], np.add.reduceat(
            lengths, group_offsets(word_counts + 1)
        )

    def unpack(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize the ``tokens`` column from ``tokenize`` into the format ``encode`` returns."""
        lengths = np.array([len(packed) for packed in tokens]) // self.dtype.itemsize
        return np.frombuffer(b"".join(tokens), self.dtype), lengths

    def _load(self) -> None:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "words", pat_str=" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
        )
        self._opens_word = np.ones(self.end + 1, bool)
        self._opens_word[list(ranks.values())] = [token[:1] == b" " for token in ranks]

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encoding": None}


def tokenize(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns and ``tokens``, the packed token IDs of each row's full text.

    Null or empty text yields only the EOS token. The result can be materialized once and reused
    for both training and scoring.
    """

    def encode_batch(texts):
        ids, lengths = tokenizer.encode(texts)
        return [
            [
                text_ids.tobytes()
                for text_ids in split_by_group(ids.astype(tokenizer.dtype), lengths)
            ]
        ]

    return map_texts(docs, encode_batch, "tokens binary", carry, limit=_BATCH_BYTES)


def _build_context_windows(
    ids: np.ndarray, lengths: np.ndarray, eos_id: int, context_size: int, stride: int
) -> tuple:
    """Build sliding windows of ``context_size + 1`` tokens.

    The last ``stride`` tokens of a window are its targets, and each token is a target exactly once.
    Also returns each window's text index and the number of tokens left in that text from its first
    target onward. Texts are padded with ``eos_id`` on both sides so no window spans two texts.
    """
    left_pad = context_size + 1 - stride
    window_counts = -(-lengths // stride)
    padded_lengths = left_pad + window_counts * stride
    padded = np.full(padded_lengths.sum(), eos_id, np.int32)
    padded[concat_ranges(group_offsets(padded_lengths) + left_pad, lengths)] = ids
    text_idx = group_indices(window_counts)
    offsets = concat_ranges(0, window_counts) * stride
    windows = np.lib.stride_tricks.sliding_window_view(padded, context_size + 1)
    return (
        windows[group_offsets(padded_lengths)[text_idx] + offsets],
        text_idx,
        lengths[text_idx] - offsets,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Network weights plus each token's embedding index, class and within-class log10 probability.

    ``n_trained`` is the number of tokens the network was trained on, including EOS tokens.
    """

    subwords: SubwordTokenizer
    weights: attention.Weights
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    n_trained: int = 0

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and log10 probability, including the EOS token."""
        return self.score_ids(*self.subwords.encode(texts))

    def score_ids(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score texts that are already tokenized. See ``score``."""
        context_size = len(self.weights["place"])
        stride = context_size - context_size // 4
        windows, text_idx, remaining = _build_context_windows(
            ids, lengths, self.subwords.end, context_size, stride
        )
        log_probs = np.empty((len(windows), stride), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = windows[start : start + _WINDOW_BATCH_SIZE]
            examples = self.input_of.take(batch[:, :-1]), self.class_of.take(
                batch[:, -stride:]
            )
            log_probs[start : start + len(batch)] = attention.log10_probabilities(
                self.weights, *examples
            )
        log_probs *= np.arange(stride) < remaining[:, None]
        within_class_log_probs = np.add.reduceat(
            self.log_share.take(ids), group_offsets(lengths)
        )
        return (
            lengths,
            np.bincount(text_idx, log_probs.sum(axis=1)) + within_class_log_probs,
        )


def train_language_model(
    docs: DataFrame, tokenizer: SubwordTokenizer, **options
) -> LanguageModel:
    """Tokenize the documents and train a model with ``train_on_tokens``."""
    return train_on_tokens(tokenize(docs, tokenizer), tokenizer, **options)


def train_on_tokens(
    tokenized: DataFrame,
    tokenizer: SubwordTokenizer,
    context_size: int = 16,
    embedding_dim: int = 16,
    num_classes: int = 64,
    num_embeddings: int = 2_048,
    steps: int = 1_500,
    shard_bytes: int = 2 * MEGABYTE,
    seed: int = 0,
) -> LanguageModel:
    """Count token frequencies and train the network on every context window in the corpus.

    Documents are hashed by ID and content into shards of about ``shard_bytes``, so the result is
    independent of input partitioning. Shards are trained in parallel, in rounds that double in
    size, and each round starts from the previous round's averaged weights. A corpus too small for
    ``steps`` sequential steps is trained for multiple epochs. The ``num_embeddings`` most frequent
    tokens get their own embedding, and the rest share one per class. Empty input yields a valid
    but untrained model.
    """

    def count_tokens(batch):
        counts = np.bincount(tokenizer.unpack(batch["text"].to_pylist())[0])
        token_ids = np.flatnonzero(counts)
        return token_ids, counts[token_ids]

    texts = tokenized.select(col("tokens").alias("text"))
    partial_counts = map_batches(
        texts, count_tokens, "id long, count long", _BATCH_BYTES
    )
    counts = np.full(tokenizer.end + 1, 0.01)
    total_tokens = 0
    for token_id, count in partial_counts.groupBy("id").sum("count").collect():
        counts[token_id] += count
        total_tokens += count

    by_frequency = np.argsort(-counts, kind="stable")
    rank = np.argsort(by_frequency)
    class_ids = _assign_frequency_classes(counts[by_frequency], num_classes)[rank]
    embedding_ids = np.where(rank < num_embeddings, rank, num_embeddings + class_ids)
    mass = np.bincount(class_ids, counts)
    rng = np.random.default_rng(seed)
    weights = attention.init_weights(
        num_embeddings + len(mass), len(mass), context_size, embedding_dim, rng
    )
    weights["bias"] += np.log(mass / mass.sum())
    model = LanguageModel(
        tokenizer, weights, embedding_ids, class_ids, np.log10(counts / mass[class_ids])
    )

    num_shards = -(-total_tokens * tokenizer.dtype.itemsize // shard_bytes)
    doc_hash = xxhash64(
        *(name for name in ("doc_id", "tokens") if name in tokenized.columns)
    )
    sharded = tokenized.select(
        "tokens", pmod(doc_hash, lit(num_shards)).cast("int").alias("shard")
    )
    num_rounds = num_shards.bit_length()
    for i in range(num_rounds):
        start = num_shards >> (num_rounds - i)
        end = num_shards >> (num_rounds - i - 1)
        # Training is compute-heavy relative to shard size, so run one task per shard.
        round_df = sharded.where(col("shard").between(start, end - 1))
        round_df = round_df.repartitionById(end - start, "shard")
        model = _train_round(
            round_df,
            model,
            -(-steps // num_rounds),
            (i / num_rounds, (i + 1) / num_rounds),
            seed,
        )
    return model


def _train_round(
    shards: DataFrame,
    model: LanguageModel,
    steps: int,
    progress: tuple[float, float],
    seed: int,
) -> LanguageModel:
    """Train one model replica per partition and average the replicas, weighted by token count.

    Averaging runs on the executors, slice by slice, so the driver collects only one set of weights.
    """
    eos_id = model.subwords.end
    context_size = len(model.weights["place"])

    def fit_partition(batches):
        if not (batches := [batch for batch in batches if len(batch)]):
            return
        tokens = sorted(
            packed for batch in batches for packed in batch["tokens"].to_pylist()
        )
        windows, _, remaining = _build_context_windows(
            *model.subwords.unpack(tokens), eos_id, context_size, context_size
        )
        target_mask = np.arange(context_size) < remaining[:, None]
        examples = (
            model.input_of[windows[:, :-1]],
            model.class_of[windows[:, 1:]],
            target_mask,
        )
        shard_id = batches[0]["shard"][0].as_py()
        rng = np.random.default_rng([seed, shard_id])
        weights = attention.fit(model.weights, examples, steps, rng, progress)
        slices = np.array_split(attention.flatten_weights(weights), _NUM_WEIGHT_SLICES)
        yield pa.record_batch(
            {
                "slice": np.arange(_NUM_WEIGHT_SLICES),
                "shard": np.full(_NUM_WEIGHT_SLICES, shard_id),
                "n": np.full(_NUM_WEIGHT_SLICES, target_mask.sum()),
                "values": pa.array(slices, pa.list_(pa.float32())),
            }
        )

    fitted = shards.mapInArrow(
        fit_partition, "slice long, shard long, n long, values array<float>"
    )
    means = fitted.groupBy("slice").applyInArrow(
        _average_weights, "slice long, n long, values array<float>"
    )
    means = means.toArrow().sort_by("slice")
    if not len(means):
        return model
    weights = attention.unflatten_weights(
        np.concatenate(means["values"].to_numpy()), model.weights
    )
    return replace(
        model, weights=weights, n_trained=model.n_trained + means["n"][0].as_py()
    )


def _average_weights(copies):
    copies = copies.sort_by("shard")
    token_counts = copies["n"].to_numpy()
    mean = np.average(
        np.stack(copies["values"].to_numpy()), axis=0, weights=token_counts
    )
    values = [mean.astype(np.float32)]
    return pa.table(
        {"slice": copies["slice"][:1], "n": [token_counts.sum()], "values": values}
    )


def _assign_frequency_classes(
    sorted_counts: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin tokens into frequency classes, given their counts in descending order.

    Each class gets an equal share of the remaining probability mass and at least one token.
    """
    cum_mass = np.append(0, np.cumsum(sorted_counts))
    bounds = [0]
    for remaining in range(num_classes, 1, -1):
        target = (
            cum_mass[bounds[-1]] + (cum_mass[-1] - cum_mass[bounds[-1]]) / remaining
        )
        bounds.append(
            min(
                int(np.searchsorted(cum_mass, target)),
                len(sorted_counts) - remaining + 1,
            )
        )
    return group_indices(np.diff([*bounds, len(sorted_counts)]))


def score_texts(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``n_subwords`` and ``score`` (log10 probability) for each row.

    Each row is scored independently and without truncation, regardless of its ID. Null or empty
    text is scored as a single EOS token. Other columns are ignored.
    """
    return map_texts(docs, model.score, _SCORES_SCHEMA, carry, limit=_BATCH_BYTES)


def score_tokens(
    tokenized: DataFrame,
    model: LanguageModel,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Score the output of ``tokenize``. See ``score_texts``."""

    def score_batch(tokens):
        return model.score_ids(*model.subwords.unpack(tokens))

    return map_texts(tokenized, score_batch, _SCORES_SCHEMA, carry, "tokens")
