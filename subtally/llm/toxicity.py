"""Score toxicity by matching a weighted lexicon against normalised text with Aho-Corasick."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from subtally.llm.batches import MEGABYTE, map_batches, map_texts, to_utf8, row_struct
from subtally.llm.words import encode_words, group_indices
from subtally.session import stage

# Common English insults, and harmless phrases that contain them.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless"
).split()
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)
INSULT_WEIGHT = 6.0

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = dict(zip("авеікмнорстухѕјԁαβεικνορτυχı", "abeikmhopctyxsjdabeikvoptuxi"))
# Maps leetspeak digits to letters. "1" can mean "i" or "l", so all three normalise to "i".
_LEET_DIGIT_TABLE = bytes.maketrans(b"0134578l", b"oieastbi")
_ASCII_FOLD_TABLE = bytes(
    _LEET_DIGIT_TABLE[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?=\w)(?:(?<=\w.)|(?<=\$)(?<!\S.))")
_UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7f\xdf-\xf6\xf8-\xff]")


def normalise_text(text: bytes) -> bytes:
    """Normalise case, homoglyphs and leetspeak, and strip invisible characters."""
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace")).lower()
    if not normalised.isascii():
        normalised = _UNUSUAL_CHAR_PATTERN.sub(_normalise_character, normalised)
    if any(symbol in normalised for symbol in _LEET_SYMBOLS):
        normalised = _LEET_SYMBOL_PATTERN.sub(
            lambda match: _LEET_SYMBOLS[match[0]], normalised
        )
    return normalised.encode().translate(_ASCII_FOLD_TABLE)


def _normalise_character(match: re.Match) -> str:
    if unicodedata.category(match[0]) in ("Cf", "Mn"):
        return ""
    return _HOMOGLYPHS.get(match[0], match[0] if match[0].isalnum() else " ")


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases that suppress matches, and calibration coefficients.

    ``coefficients`` are the logistic regression intercept and the weights of
    log(1 + matched weight) and log(20 + word count).
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    exceptions: Sequence[str] = HARMLESS_PHRASES
    coefficients: tuple[float, float, float] = (0.0, 4.0, -1.6)

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in {
            **self.weights,
            **dict.fromkeys(self.exceptions),
        }.items():
            pattern = _join_and_pad(normalise_text(phrase.encode()).split())
            automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def _match_lexicon(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, int, float]:
    words = normalise_text(text).split()
    padded_text = _join_and_pad(words)
    matches = list(automaton.iter(padded_text)) if len(automaton) else []
    exception_mask = bytearray(len(padded_text))
    for end_index, (length, weight) in matches:
        if weight is None:
            exception_mask[end_index + 1 - length : end_index + 1] = b"\1" * length
    hit_weights = [
        weight
        for end_index, (length, weight) in matches
        if 0 in exception_mask[end_index + 1 - length : end_index]
    ]
    return len(words), len(hit_weights), float(sum(hit_weights))


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, carry: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return ``carry``, ``n_words``, ``n_hits``, ``hit_weight`` and ``score`` for every row.

    Each row is scored independently and in full, regardless of its id. Other columns are ignored.
    A text with no hits, including a null or empty one, scores 0.
    """
    automaton = lexicon.automaton()
    hits_df = map_texts(
        docs,
        lambda texts: zip(*(_match_lexicon(automaton, text) for text in texts)),
        "n_words long, n_hits long, hit_weight double",
        carry,
    )
    log_odds = sum(
        coef * feature
        for coef, feature in zip(lexicon.coefficients, _calibration_features())
    )
    score = when(col("n_hits") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return hits_df.withColumn("score", score)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    scored_df = score_toxicity(docs, lexicon, [row_struct()])
    return scored_df.where(col("score") < threshold).select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend the default lexicon with terms that predict toxicity, then calibrate it.

    Samples at most ``max_examples`` labelled ids by hash and deduplicates their texts. Null ids
    and labels are ignored, and conflicting labels resolve to toxic. Returns the default lexicon
    unless both classes are present.
    """
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", to_utf8()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = stage(labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")))
    base_rate = examples_df.agg(avg("toxic")).first()[0]
    lexicon = Lexicon()
    if base_rate in (None, 0, 1):
        return lexicon
    learned_weights = _select_toxic_terms(examples_df, base_rate, max_terms)
    lexicon = replace(lexicon, weights={**learned_weights, **lexicon.weights})
    return replace(lexicon, coefficients=_calibrate(examples_df, lexicon))


def _calibration_features() -> list[Column]:
    return [lit(1.0), log1p("hit_weight"), log(col("n_words") + 20)]


def _document_frequencies(piece):
    word_ids, word_counts, vocabulary = encode_words(
        [normalise_text(text) for text in piece["text"].to_pylist()]
    )
    term_doc_pairs = np.unique(word_ids << 32 | group_indices(word_counts))
    term_ids = term_doc_pairs >> 32
    is_toxic = piece["toxic"].to_numpy()[term_doc_pairs & 0xFFFFFFFF] == 1
    counts = [
        np.bincount(term_ids[class_mask], minlength=len(vocabulary))
        for class_mask in (is_toxic, ~is_toxic)
    ]
    return vocabulary, *counts


def _select_toxic_terms(
    examples_df: DataFrame,
    base_rate: float,
    max_terms: int,
    min_log_likelihood_ratio: float = 8.0,
) -> dict[str, float]:
    """Return the log odds ratios of terms associated with toxicity by a likelihood-ratio test."""
    frequencies_df = map_batches(
        examples_df,
        _document_frequencies,
        "term binary, toxic long, clean long",
        8 * MEGABYTE,
    )
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    toxic_rate = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * log(toxic_rate / base_rate) + coalesce(
        clean_count * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    weight = log((toxic_count / base_rate + 1) / (clean_count / (1 - base_rate) + 1))
    toxic_terms_df = (
        frequencies_df.groupBy("term")
        .agg(log_likelihood_ratio.alias("evidence"), weight.alias("weight"))
        .where((col("evidence") >= min_log_likelihood_ratio) & (col("weight") >= 2.5))
        .orderBy(desc("evidence"), "term")
    )
    return {row.term.decode(): row.weight for row in toxic_terms_df.take(max_terms)}


def _calibrate(
    examples_df: DataFrame, lexicon: Lexicon, l2_penalty: float = 0.1
) -> tuple:
    """Fit a logistic regression on binned features, regularised towards the current coefficients."""
    feature_bin = array(
        *(F.round(feature, 1) for feature in _calibration_features())
    ).alias("cell")
    scored_df = score_toxicity(examples_df, lexicon, ["toxic"]).where(col("n_hits") > 0)
    histogram = scored_df.groupBy(feature_bin).agg(F.sum("toxic"), count("*")).collect()
    if not histogram:
        return lexicon.coefficients
    features, toxic_counts, total_counts = map(np.array, zip(*sorted(histogram)))
    coefficients = prior = np.array(lexicon.coefficients)
    # Use an upper bound on the Hessian so that no update can overshoot.
    inverse_hessian_bound = np.linalg.inv(
        features.T * total_counts / 4 @ features + l2_penalty * np.eye(len(prior))
    )
    for _ in range(3_000):
        expected_counts = total_counts * (1 + np.tanh(features @ coefficients / 2)) / 2
        coefficients = coefficients - inverse_hessian_bound @ (
            features.T @ (expected_counts - toxic_counts)
            + l2_penalty * (coefficients - prior)
        )
    return tuple(coefficients.tolist())
