"""Propagate document labels to the pages the documents were extracted from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.frames import stored
from skyledger.llm.webpages.extract import extract_main_text
from skyledger.operators.joins import lookup_join


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``good`` for each page, given ``labels`` with columns ``doc_id`` and ``good``.

    Pages are matched to documents by main text, ignoring the page title and whitespace. Conflicting labels are resolved
    by majority vote, with ties counted as good. The label is null if a page has no main text or no labelled match.
    """
    page_fingerprints = stored(
        pages.select("url", _fingerprint(extract_main_text("html", with_title=False)))
    )
    # Both sides grow with the corpus, so use a sort-merge join rather than a broadcast.
    labelled_docs = docs.select("doc_id", _fingerprint("text")).join(
        labels.select("doc_id", "good").hint("merge"), "doc_id"
    )
    majority_labels = labelled_docs.groupBy("fingerprint").agg(
        (F.avg(F.col("good").cast("int")) >= 0.5).alias("good")
    )
    return lookup_join(page_fingerprints, majority_labels, ["fingerprint"]).select(
        "url", "good"
    )


def _fingerprint(text: Column | str) -> Column:
    return F.nullif(
        F.xxhash64(F.regexp_replace(text, r"(?U)\s+", "")), F.xxhash64(F.lit(""))
    ).alias("fingerprint")
