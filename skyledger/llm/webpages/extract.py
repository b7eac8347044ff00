"""Main text extraction: label blocks as article or boilerplate with a conditional random field and join the former."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.arrays import make_text_udf
from skyledger.llm.support.frames import bounded_sample
from skyledger.llm.webpages.blocks import extract_leaf_blocks
from skyledger.llm.webpages.crf import LinearChainCRF, fit_crf
from skyledger.llm.webpages.examples import generate_labelled_pages
from skyledger.llm.webpages.features import extract_block_features


@cache
def starter_model() -> LinearChainCRF:
    """Return the default model, trained on the built-in synthetic pages."""
    return _fit_from_pages(generate_labelled_pages())


def fit_page_model(labelled_df: DataFrame, max_pages: int = 2_000) -> LinearChainCRF:
    """Fit a model on at most ``max_pages`` rows of ``html`` and ``main_blocks`` (the text of each article block)."""
    sample_df = bounded_sample(
        labelled_df.select("html", "main_blocks").dropna(),
        max_pages,
        F.xxhash64("html"),
    )
    return _fit_from_pages(sorted(sample_df.collect()))


def extract_main_text(
    html: Column | str, model: LinearChainCRF | None = None, *, with_title: bool = True
) -> Column:
    """Extract the article text from each full page, dropping menus, adverts, notices, forms and other boilerplate.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces. Returns an empty
    string for a page that is null, is empty or has no article. Blocks whose two labels score equally are dropped. As a
    column function, it needs no shuffle and preserves other columns, duplicate rows and empty DataFrames.
    """
    model = model or starter_model()

    def extract_article(page: str) -> str:
        blocks = extract_leaf_blocks(page)
        article_blocks = compress(blocks, model.decode(extract_block_features(blocks)))
        return " ".join(
            block.text
            for block in article_blocks
            if with_title or block.element.tag != "h1"
        )

    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_article, pages.fill_null("").to_pylist()), pa.string()
        )

    return make_text_udf(extract_articles, "string")(F.make_valid_utf8(html))


def _fit_from_pages(pages: Iterable[tuple[str, Sequence[str]]]) -> LinearChainCRF:
    sequences = []
    for html, main_blocks in pages:
        blocks, main_texts = extract_leaf_blocks(html), {
            " ".join(text.split()) for text in main_blocks if text
        }
        sequences.append(
            (
                extract_block_features(blocks),
                [block.text in main_texts for block in blocks],
            )
        )
    return fit_crf(sequences)
