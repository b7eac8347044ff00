"""Training data pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last return
the ``documents`` schema. Every stage processes texts without truncation, drops extra columns, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe
from skyledger.llm.minhash.dedup import drop_near_duplicates
from skyledger.llm.mixing import mix_sources
from skyledger.llm.pii.detect import find_personal_data
from skyledger.llm.quality import judge_quality
from skyledger.llm.queries import multilingual_vocabulary, read_table
from skyledger.llm.support.frames import stored

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including those with null or empty text.

    Long texts are evaluated in full. Duplicate rows are evaluated independently and get the same result.
    """
    return (
        judge_quality(docs.select(OUTPUT_COLUMNS)).filter("kept").select(OUTPUT_COLUMNS)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Documents with no words or a null ID are not clustered and are retained. Rows that share an ID are deduplicated to
    the one with the smallest text hash. Long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII and secrets with a placeholder for their type, and recompute ``n_chars``.

    Null and empty texts are unchanged, long texts are scanned in full, and duplicate rows are preserved.
    """
    redacted_df = find_personal_data(docs.select(OUTPUT_COLUMNS)).withColumn(
        "text", F.col("redacted_text")
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long")).select(
        OUTPUT_COLUMNS
    )


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count.

    Null counts as its own source. A source with only null or empty texts has no words and is dropped. Rows that share
    an ID are sampled together. Long texts are never truncated, even if that leaves a source under its word budget.
    """
    return mix_sources(docs.select(OUTPUT_COLUMNS)).documents.select(OUTPUT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as token IDs (empty for null text) and flag whether they decode back to the original text.

    Long texts are not split across rows, and duplicate rows are each encoded.
    """
    encoded_df = docs.select(
        *OUTPUT_COLUMNS, bpe.round_trip("text", multilingual_vocabulary()).alias("trip")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "trip.token_ids",
        "BIGINT(size(trip.token_ids)) AS n_tokens",
        "trip.decoded = BINARY(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_rules", keep_readable),
    ("minhash_dedup", keep_one_copy),
    ("personal_data", redact),
    ("source_mix", balance_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory for the next stage.

    Columns outside the ``documents`` schema are dropped, and empty input produces an empty result.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
