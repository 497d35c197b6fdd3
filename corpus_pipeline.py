"""Build a training mix from raw documents, materializing each stage before the next reads it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from subtally.llm.decontamination import drop_contaminated
from subtally.llm.mixing import mix_sources
from subtally.llm.near_duplicates import drop_near_duplicates
from subtally.llm.queries import read_table, train_toxicity_lexicon
from subtally.llm.secret_scan import redact_secrets
from subtally.llm.toxicity import drop_toxic
from subtally.session import configure_session, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, one row per document and epoch."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
