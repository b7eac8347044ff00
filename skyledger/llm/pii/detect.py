"""Selection and redaction of candidate PII spans, in a single projection with no shuffle or Python worker."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.pii.examples import generate_labelled_sentences
from skyledger.llm.pii.generators import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    WELL_FORMED_SQL,
    candidates,
)
from skyledger.llm.pii.model import SpanModel, fit_span_model
from skyledger.llm.support.expressions import let, prefix_max
from skyledger.llm.support.frames import pack_passthrough_columns


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> SpanModel:
    """Fit the default model on the built-in sentences. Labelled text from the target corpus gives a better model."""
    return fit_span_model(generate_labelled_sentences(spark))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, which replaces each span with a placeholder such as ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``, and a ``strict``
    flag. Strict matches are always kept. Loose candidates are kept if their model score reaches the threshold for
    their kind and they are not contained in another span.

    Texts are scanned in full and each row is processed independently, including duplicates. Null or empty text has no
    spans and is returned unchanged. Invalid UTF-8 bytes are first replaced with U+FFFD. Other columns pass through
    unless an output column has the same name. Empty input produces empty output.
    """
    prepared_docs = docs.select(
        pack_passthrough_columns(docs, "spans", "redacted_text"),
        F.make_valid_utf8(text).alias("text"),
    )
    with_spans = prepared_docs.withColumn(
        "chosen", F.expr(_accepted_spans_sql(model or starter_model(docs.sparkSession)))
    )
    spans_sql = "transform(chosen, s -> struct(s.kind, s.start, s.end, s.probability, NOT s.loose AS strict))"
    return with_spans.selectExpr(
        "row.*",
        f"{spans_sql} AS spans",
        f"IF(size(chosen) = 0, text, {_redacted_text_sql()}) AS redacted_text",
    )


def _accepted_spans_sql(model: SpanModel) -> str:
    """Build SQL for the accepted spans, sorted by start offset and then longest first."""

    def span_struct_sql(is_loose: bool, probability_sql: str) -> str:
        return f"""struct(
            c.start, -c.end AS shortness, {is_loose} AS loose, {probability_sql} AS probability, c.kind, c.end,
            c.byte_end - octet_length(c.value) AS byte_start, c.byte_end)"""

    thresholds_sql = ", ".join(
        f"'{kind}', {threshold}D" for kind, threshold in model.thresholds.items()
    )
    strict_sql = f"transform(filter({candidates(STRICT_GENERATORS)}, c -> {WELL_FORMED_SQL}), c -> {span_struct_sql(False, '1D')})"
    scored_sql = f"transform({candidates(LOOSE_GENERATORS)}, c -> {span_struct_sql(True, model.probability)})"
    return let(
        "filter(accepted, (s, i) -> NOT s.loose OR i = 0 OR s.end > reach[i - 1])",
        accepted=f"sort_array(concat({strict_sql}, filter({scored_sql}, s -> s.probability >= map({thresholds_sql})[s.kind])))",
        reach=prefix_max("accepted.end"),
    )


def _redacted_text_sql() -> str:
    """Build SQL that replaces spans with placeholders. Slicing by byte offset avoids rescanning from the start."""
    gap_sql = "STRING(substr(bytes, done[i] + 1, s.byte_start - done[i]))"
    segments_sql = f"transform(chosen, (s, i) -> IF(s.byte_end > done[i], concat({gap_sql}, '[', upper(s.kind), ']'), ''))"
    return let(
        f"concat(array_join({segments_sql}, ''), STRING(substr(bytes, element_at(done, -1) + 1)))",
        bytes="BINARY(text)",
        done=prefix_max("concat(array(0), chosen.byte_end)"),
    )
