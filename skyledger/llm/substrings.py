"""Substring deduplication against earlier documents, using a compacted De Bruijn graph of word k-mers.

1. Prune most of the corpus with minimizers. Equal k-mers share a minimizer, so a k-mer whose minimizer occurs in only
   one document cannot be a duplicate.
2. Treat the remaining k-mers as graph edges, and keep those that occur in two or more documents.
3. Join each edge to its successor to compact the non-branching paths.
4. Verify each path against the source text at every occurrence. Only spans with identical words count as duplicates.

Every shuffle is keyed by document, uses map-side aggregation, or is a join whose skewed partitions Spark can split, so
even a passage found in a third of all documents does not overload one task. Bloom filters prune texts without spans,
and k-mers that start no path, before the joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.support.arrays import (
    offsets,
    concat_ranges,
    split_batches,
    make_text_udf,
)
from skyledger.llm.support.frames import pack_passthrough_columns, stored
from skyledger.llm.support.key_filter import BloomFilter
from skyledger.llm.support.words import WordBatch, sliding_reduce, window_hashes

# ``place`` packs a word position into its low 32 bits and ``version`` into its high 32 bits. The version is a hash that
# distinguishes different texts with the same id. A span is ``length`` consecutive k-mers starting at ``place``.
_POSITION_SCHEMA = "doc long, place long"
_SPAN_SCHEMA = f"{_POSITION_SCHEMA}, length long"
_VERSION = "shiftright(place, 32)"
_POSITION = "(place & 4294967295)"


def find_repeated_spans(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 50
) -> DataFrame:
    """Find spans that occur in an earlier document: 0-based ``first_word``, ``n_words`` and earliest ``source_id``.

    Spans end where the graph branches, so spans from the same passage may overlap.
    """
    return _find_repeats(_prepare_texts(docs, key, text), window).select(
        F.col("doc").alias(key),
        F.expr(_POSITION).alias("first_word"),
        (F.col("length") + window - 1).alias("n_words"),
        "source_id",
    )


def remove_repeated_spans(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 50
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the words left after deduplication joined by single spaces.

    A word is removed if it is part of ``window`` consecutive words that also occur in an input document with a smaller
    integer ``key``. Texts are not truncated, and nothing is removed from null, empty or shorter texts. Each input row
    produces one output row. Rows with the same key are not deduplicated against each other, and rows with a null key
    neither lose words nor count as earlier documents. Input columns pass through unless an output column has the same
    name. Empty input produces empty output.
    """
    texts = _prepare_texts(docs, key, text)
    repeats = stored(_find_repeats(texts, window).select("doc", "place", "length"))
    bloom_filter = BloomFilter.of(repeats, "doc")
    annotated = _with_spans(bloom_filter.admitted(texts, "doc"), repeats, "left")
    annotated = annotated.unionByName(
        bloom_filter.refused(texts, "doc"), allowMissingColumns=True
    )
    dedup_udf = make_text_udf(
        partial(_remove_spans, window), "n_words long, n_removed long, kept_text string"
    )
    return annotated.select(
        "row", dedup_udf(F.col("row")[text], "spans").alias("cut")
    ).select("row.*", "cut.*")


def _prepare_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(
        pack_passthrough_columns(docs, "n_words", "n_removed", "kept_text"),
        F.col(key).cast("long").alias("doc"),
        F.hash(text).cast("long").alias("version"),
        F.col(text).alias("text"),
    )


def _find_repeats(texts: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("A window holds at least one word")
    candidates = _find_candidate_texts(texts.drop("row").filter("doc IS NOT NULL"), k)
    kmers = candidates.mapInArrow(
        partial(_extract_kmers, k), f"{_POSITION_SCHEMA}, kmer long, successor long"
    )
    paths = _compact_paths(_find_repeated_edges(kmers))
    path_starts = (
        BloomFilter.of(paths, "kmer")
        .admitted(kmers, "kmer")
        .join(paths.hint("merge"), "kmer")
    )
    texts_with_paths = _with_spans(candidates.drop("spans"), path_starts, "inner")
    hashed_spans = stored(
        texts_with_paths.mapInArrow(
            partial(_hash_spans, k), f"{_SPAN_SCHEMA}, spelling binary"
        )
    )
    sources = hashed_spans.groupBy("spelling").agg(F.min("doc").alias("source_id"))
    return hashed_spans.join(stored(sources), "spelling").filter("doc > source_id")


def _find_candidate_texts(texts: DataFrame, k: int) -> DataFrame:
    """Return the texts that share a minimizer with another document, along with their candidate k-mer spans."""
    runs = stored(
        texts.mapInArrow(partial(_minimizer_runs, k), f"{_SPAN_SCHEMA}, minimizer long")
    )
    minimizers = runs.groupBy("minimizer").agg(F.expr("min(doc) < max(doc) AS shared"))
    shared_minimizers = stored(minimizers.filter("shared").select("minimizer"))
    spans = stored(runs.join(shared_minimizers, "minimizer").drop("minimizer"))
    candidates = BloomFilter.of(spans, "doc").admitted(texts, "doc")
    return stored(
        _with_spans(candidates, spans, "inner").dropDuplicates(["doc", "version"])
    )


def _find_repeated_edges(kmers: DataFrame) -> DataFrame:
    """Return k-mers found in multiple documents, with a position in the earliest and a unique-successor flag."""
    edges = kmers.groupBy("kmer").agg(
        F.expr("count(*) AS n_walks"),
        F.expr("min(doc) AS doc"),
        F.expr("min_by(place, doc) AS place"),
        F.expr("max(doc) AS last_doc"),
        F.expr("min(successor) = max(successor) AS one_way"),
    )
    return stored(edges.filter("doc < last_doc").drop("last_doc"))


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``kmer`` and the ``length`` of each non-branching path.

    An edge is merged with the edge at the next position if that is its only successor and both occur equally often.
    Unmatched rows in the join mark path starts and ends, which alternate within a document.
    """
    predecessors = edges.selectExpr(
        "doc",
        "place + 1 AS place",
        "IF(one_way, n_walks, 0) AS n_walks",
        "true AS leaves",
    )
    successors = edges.select("doc", "place", "n_walks", "kmer")
    joined = predecessors.join(successors, ["doc", "place", "n_walks"], "full")
    doc_window = Window.partitionBy("doc", F.expr(_VERSION)).orderBy(
        "place", F.col("kmer").asc_nulls_first()
    )
    bounds = joined.filter("leaves IS NULL OR kmer IS NULL")
    return stored(
        bounds.select(
            "kmer", (F.lead("place").over(doc_window) - F.col("place")).alias("length")
        ).dropna()
    )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to an array of its ``spans``, which holds at most one span per word."""
    span = F.expr(f"struct({_POSITION} AS position, length)")
    spans_by_text = spans.groupBy("doc", F.expr(f"{_VERSION} AS version")).agg(
        F.collect_set(span).alias("spans")
    )
    return texts.join(spans_by_text, ["doc", "version"], how)


def _minimizer_runs(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive k-mers that share a minimizer, the smallest hash of their half-length windows."""
    minimizer_width = (k + 1) // 2
    for batch in split_batches(batches):
        words = WordBatch.of(batch["text"])
        starts = words.window_starts(k)
        minimizers = sliding_reduce(
            window_hashes(words.hashes(), minimizer_width),
            k - minimizer_width + 1,
            np.minimum,
        )[starts]
        is_new_text = np.diff(words.rows[starts], prepend=-1) != 0
        run_starts = np.flatnonzero(
            is_new_text | (minimizers != np.roll(minimizers, 1))
        )
        lengths = np.diff(run_starts, append=len(starts))
        yield _placed(
            batch,
            words,
            starts[run_starts],
            length=lengths,
            minimizer=minimizers[run_starts],
        )


def _extract_kmers(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch.of(batch["text"])
        hashes = np.zeros(len(words.codes) + 1, np.int64)
        valid_starts = words.window_starts(k)
        hashes[valid_starts] = window_hashes(words.hashes(), k)[valid_starts]
        starts = concat_ranges(*_locate_spans(batch["spans"], words))
        has_successor = starts + k < offsets(words.counts)[words.rows[starts] + 1]
        yield _placed(
            batch,
            words,
            starts,
            kmer=hashes[starts],
            successor=hashes[starts + 1] * has_successor,
        )


def _hash_spans(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a 128-bit cryptographic digest of the source words covered by each span."""
    for batch in split_batches(batches):
        words = WordBatch.of(batch["text"])
        text_bytes = memoryview(
            b" ".join(words.joined().cast(pa.large_binary()).to_pylist())
        )
        byte_offsets = offsets(
            pc.binary_length(words.distinct).to_numpy()[words.codes] + 1
        )
        starts, lengths = _locate_spans(batch["spans"], words)
        byte_ranges = zip(
            byte_offsets[starts].tolist(),
            (byte_offsets[starts + lengths + k - 1] - 1).tolist(),
        )
        digests = [
            hashlib.sha256(text_bytes[start:end]).digest()[:16]
            for start, end in byte_ranges
        ]
        yield _placed(
            batch,
            words,
            starts,
            length=lengths,
            spelling=pa.array(digests, pa.binary()),
        )


def _remove_spans(k: int, texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = WordBatch.of(texts)
    starts, lengths = _locate_spans(spans, words)
    span_ends = np.zeros(len(words.codes), np.int64)
    np.maximum.at(span_ends, starts, starts + lengths + k - 1)
    removed = np.maximum.accumulate(span_ends) > np.arange(len(span_ends))
    results = [words.counts, words.count(removed), words.joined(~removed)]
    return pa.StructArray.from_arrays(results, ["n_words", "n_removed", "kept_text"])


def _locate_spans(
    spans: pa.ListArray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start index in the batch's flattened words, and its length."""
    positions, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        np.repeat(words.firsts, spans.value_lengths().fill_null(0).to_numpy())
        + positions,
        lengths,
    )


def _placed(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    rows = words.rows[starts]
    packed_positions = (
        batch["version"].to_numpy()[rows] << 32 | starts - words.firsts[rows]
    )
    return pa.record_batch(
        {"doc": batch["doc"].to_numpy()[rows], "place": packed_positions, **columns}
    )
