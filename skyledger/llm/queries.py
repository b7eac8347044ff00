"""Queries that run the corpus operators with production settings over full tables in a data directory.

Where the full output would be as large as the corpus, a query returns counts and SHA-256 digests instead.
"""

from __future__ import annotations

import hashlib
import operator
import os
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, chat
from skyledger.llm.embeddings.dedup import similar_vector_groups
from skyledger.llm.licenses.scan import scan_licenses
from skyledger.llm.manifest import LEAF_COLUMNS, build_manifest, leaf_digest
from skyledger.llm.minhash.dedup import MinHashSettings, near_duplicate_groups
from skyledger.llm.mixing import mix_sources
from skyledger.llm.pii.detect import find_personal_data
from skyledger.llm.pii.generators import PII_KINDS, STRICT_GENERATORS
from skyledger.llm.quality import BASE_RULES, judge_quality
from skyledger.llm.substrings import remove_repeated_spans
from skyledger.llm.support.arrays import list_views
from skyledger.llm.support.frames import stored
from skyledger.llm.urls.labels import label_pages
from skyledger.llm.urls.rules import parse_rules
from skyledger.llm.urls.templates import fit_template_tree
from skyledger.llm.urls.verdicts import classify_urls
from skyledger.llm.vector_codes import encode_vectors, fit_codebooks
from skyledger.llm.webpages.extract import extract_main_text
from skyledger.operators.joins import lookup_join
from skyledger.operators.projections import create_literal_df
from skyledger.sources.datasets import input_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(input_path(data_dir, name))


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (by kind) and hash each document's strict PII matches, and list all ``spans`` as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        kind_rank = f"array_position(array{PII_KINDS}, span.kind)"
        sorted_spans = f"sort_array(transform({spans}, span -> struct({kind_rank}, span.start, span.end, span.kind)))"
        return f"array_join(transform({sorted_spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(spans, span -> span.strict AND span.kind = '{g.kind}'))) AS n_{g.kind}"
            for g in STRICT_GENERATORS
        ),
        f"sha2({format_spans('filter(spans, span -> span.strict)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "sha2(coalesce(redacted_text, ''), 256) AS redacted_sha256",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""

    def compute_digests(buffers) -> pa.Array:
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    def summarize_round_trips(round_trips):
        id_lists, decoded = round_trips.flatten()
        results = {
            "n_tokens": id_lists.value_lengths().cast(pa.int64()),
            "ids_sha256": compute_digests(
                ids.astype("<u4") for ids in list_views(id_lists)
            ),
            "decoded_sha256": compute_digests(decoded.to_pylist()),
        }
        return pa.record_batch(results).to_struct_array()

    summary_udf = F.arrow_udf(
        summarize_round_trips, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    summary = summary_udf(bpe.round_trip("text", multilingual_vocabulary()))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", summary.alias("trip"))
        .select("doc_id", "trip.*")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 50 or more words that occur in an earlier document."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, whether it fails a base rule, and whether it passes all rules."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = judge_quality(read_table(spark, data_dir, "documents"), report=signals)
    base_failed = reduce(operator.or_, (rule.rejects(evaluated) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity threshold of 0.9, its group, and the audited recall."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture with smoothed source weights."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    occurrences = mix.documents.select(
        "doc_id", "source", "epoch", "n_tokens", "weight", "position"
    )
    return occurrences.withColumn("exponent", F.lit(mix.exponent))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive license family, all detected families, and its notices as JSON."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id",
        "license",
        "array_join(sort_array(array_distinct(notices.family)), ',') AS families",
        "BIGINT(size(notices)) AS n_notices",
        "to_json(notices) AS notices",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule, verdict, path template and template purity."""
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AND NOT toxic <=> 1 AS good"
    )
    tree = fit_template_tree(
        label_pages(pages, read_table(spark, data_dir, "documents"), labels)
    )
    return classify_urls(
        pages.select("page_id", "url"),
        tree,
        parse_rules(create_literal_df(spark, "value", URL_RULES)),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's hex code and quantization error, its label's total error, and the codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    # Wrap the join key in a struct to make the join null-safe.
    label = F.struct("label").alias("label")
    encoded = stored(
        encode_vectors(embeddings, codebooks).select("vec_id", "code", "error", label)
    )
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )


def manifest_audit(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """Return each document's digests and whether its Merkle proof verifies after ``edited`` rows get ``new_text``."""
    updated_cols = ["new_text" if name == "text" else name for name in LEAF_COLUMNS]
    edits = edited.select(
        leaf_digest(*LEAF_COLUMNS).alias("leaf"),
        leaf_digest(*updated_cols).alias("new_leaf"),
    )
    manifest = build_manifest(docs)
    versions = manifest.versions(edits, unedited=True).withColumn(
        "root", F.lit(manifest.root).cast("string")
    )
    return versions.selectExpr(
        "key AS doc_id",
        "leaf",
        "subroot",
        "root",
        "sha2(array_join(transform(path, step -> concat(step.before, step.after)), ''), 256) AS proof_sha256",
        "version_root AS folded_root",
        "version_root = root AS verified",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and loss-span text.

    Only the digests require collecting a whole conversation into one row; the windows themselves do not.
    """
    turns = F.slice(
        chat.parse_turns("text"), F.col("n_context_turns") + 1, F.col("n_turns")
    )
    windows = chat.format_conversations(conversations).select(
        "conv_id",
        "first_turn",
        turns.alias("turns"),
        chat.extract_loss_text("text", "loss_spans").alias("loss"),
        "text",
    )
    lines = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS lines"
    )
    per_conversation = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("first_turn", lines, "loss"))).alias(
            "windows"
        ),
    )
    return per_conversation.withColumn(
        "loss", F.array_join("windows.loss", "")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(windows.lines, ''), 256) AS turns_sha256",
        "BIGINT(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
