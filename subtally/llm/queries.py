"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from subtally.llm import decontamination, language_model, secret_scan, toxicity, warc
from subtally.llm.batches import row_key
from subtally.llm.main_text import extract_main_text, train_extractor
from subtally.llm.mixing import plan_mixture
from subtally.llm.near_duplicates import cluster_near_duplicates
from subtally.llm.page_layouts import generate_annotated_layouts
from subtally.llm.repetition import evaluate_repetition
from subtally.llm.substrings import remove_repeated_passages
from subtally.llm.unigram import compute_unigram_scores
from subtally.operators.joins import skew_safe_join
from subtally.session import configure_session, new_scratch_path, stage


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{source}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def train_toxicity_lexicon(
    spark: SparkSession, docs: DataFrame, source: str
) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the ``labels`` table, holding out fold 0."""
    return toxicity.learn_lexicon(
        docs, read_table(spark, source, "labels").where(~in_fold(0))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, source, "documents")
    carry = ["doc_id", in_fold(0).alias("held_out")]
    scored = toxicity.score_toxicity(
        docs, train_toxicity_lexicon(spark, docs, source), carry
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, "n_hits")


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages as WARC to a new scratch directory and read the records back."""
    archive_path = new_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, source, "pages"), archive_path)
    return warc.read_archive(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages against earlier documents, returning word counts and a hash of the result."""
    return remove_repeated_passages(read_table(spark, source, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's unigram and attention model log10 probabilities, holding out fold 1."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(1)
    baseline = compute_unigram_scores(docs, ~held_out).dropDuplicates(["row_key"])
    tokenizer = language_model.SubwordTokenizer()
    carry = ["doc_id", row_key(), held_out.alias("held_out")]
    tokens = stage(language_model.tokenize(docs, tokenizer, carry))
    model = language_model.train_on_tokens(tokens.where("NOT held_out"), tokenizer)
    scores = language_model.score_tokens(
        tokens, model, ["doc_id", "row_key", "held_out"]
    )
    scores = skew_safe_join(stage(scores), baseline, "row_key")
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "n_subwords"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the smallest ID in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, source, "documents")).drop(
        "row_key"
    )


def repetition_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filters."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_repetition(read_table(spark, source, "documents")).select(
        "doc_id", *count_cols, "base_failed", "kept", "n_covered", "longest_repeat"
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_mixture(read_table(spark, source, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a hash of pattern matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    index = decontamination.build_index(read_table(spark, source, "documents"))
    return decontamination.measure_contamination(
        index, read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    model = train_extractor(generate_annotated_layouts())
    texts = extract_main_text(read_table(spark, source, "pages"), model)
    return texts.withColumn("n_chars", length("text").cast("long"))
