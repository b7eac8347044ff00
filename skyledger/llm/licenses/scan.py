"""Detect licenses by classifying every paragraph in a corpus, without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.licenses.classifier import LicenseClassifier
from skyledger.llm.licenses.notices import Notice, detect_findings, merge_into_notices
from skyledger.llm.licenses.templates import (
    LICENSE_NAMES,
    NO_LICENSE,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from skyledger.llm.support.arrays import make_text_udf
from skyledger.llm.support.frames import bounded_sample, pack_passthrough_columns

_NOTICE_FIELD_TYPES = dict(
    zip(Notice._fields, ["int", "string", "double", "double", "string", "int"])
)
_NOTICES_SCHEMA = (
    f"array<struct<{', '.join(map(': '.join, _NOTICE_FIELD_TYPES.items()))}>>"
)
_NOTICE_ARROW_TYPE = pa.struct(
    {
        name: pa.type_for_alias(dtype.replace("int", "int32"))
        for name, dtype in _NOTICE_FIELD_TYPES.items()
    }
)


@cache
def starter_classifier() -> LicenseClassifier:
    """Return the default classifier, trained on the built-in synthetic paragraphs."""
    return LicenseClassifier(generate_labelled_paragraphs())


def fit_classifier(
    labelled_df: DataFrame, max_paragraphs: int = 50_000
) -> LicenseClassifier:
    """Train on the built-in paragraphs plus at most ``max_paragraphs`` rows of ``text`` and ``family``."""
    sample_df = bounded_sample(
        labelled_df.select("text", "family").dropna(),
        max_paragraphs,
        F.xxhash64("text"),
    )
    return LicenseClassifier(
        [*generate_labelled_paragraphs(), *sorted(map(tuple, sample_df.collect()))]
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier | None = None,
    *,
    text: str = "text",
    min_probability: float = 0.3,
    min_template_match: float = 0.8,
) -> DataFrame:
    """Add a ``notices`` column and a ``license`` column with the most restrictive family (``unknown`` ranks highest).

    Text is split into paragraphs at blank lines and at line breaks that follow a sentence. A paragraph with a license
    probability above 0.5 is assigned every family that reaches ``min_probability`` and matches a template, falling
    back to ``unknown``. Adjacent license paragraphs are merged into one notice, with one entry per family. Each entry
    has the zero-based starting ``paragraph``, ``n_paragraphs``, and the ``probability``, ``template_match`` and
    ``text`` of the best-matching paragraph (the later one on a tie).

    Text is not truncated, and each row is processed independently, including duplicates. ``license`` is ``none`` if
    there are no notices, as with null or empty text. Other columns pass through unless an output column has the same
    name. Empty input produces empty output.
    """
    model = classifier or starter_classifier()
    thresholds = (min_probability, min_template_match)

    def find_notices(texts: pa.Array) -> pa.Array:
        delimited = pc.replace_substring_regex(
            texts.fill_null(""), r"([.!?])[ \t\r]*\n", "\\1\n\n"
        )
        by_doc = pc.split_pattern_regex(delimited, r"\n\s*\n")
        paragraphs = by_doc.flatten()
        row_indices = by_doc.value_parent_indices().to_numpy()
        offsets = by_doc.offsets
        probs = model.probabilities(paragraphs).round(6)
        findings = defaultdict(list)
        notices = [[]] * len(texts)
        for i in np.flatnonzero(
            probs[:, model.classes.index(NO_LICENSE)] < 0.5
        ).tolist():
            index_in_doc = i - offsets[row_indices[i]].as_py()
            class_probs = dict(zip(model.classes, probs[i].tolist()))
            findings[row_indices[i]] += detect_findings(
                index_in_doc, paragraphs[i].as_py(), class_probs, *thresholds
            )
        for row_index, row_findings in findings.items():
            notices[row_index] = merge_into_notices(
                by_doc[row_index].as_py(), row_findings
            )
        return pa.array(notices, pa.list_(_NOTICE_ARROW_TYPE))

    notices_col = make_text_udf(find_notices, _NOTICES_SCHEMA)(
        F.make_valid_utf8(text)
    ).alias("notices")
    most_restrictive = F.get(
        F.array_intersect(F.lit([UNKNOWN, *LICENSE_NAMES]), "notices.family"), 0
    )
    scanned_df = docs.select(
        pack_passthrough_columns(docs, "notices", "license"), notices_col
    )
    return scanned_df.select(
        "row.*",
        "notices",
        F.coalesce(most_restrictive, F.lit(NO_LICENSE)).alias("license"),
    )
