"""Classify URLs as allowed or blocked. No page content is needed, so this can also prune a crawl frontier before fetching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.frames import pack_passthrough_columns
from skyledger.llm.urls.parts import extract_host_and_path
from skyledger.llm.urls.rules import find_best_rule, rules_by_host
from skyledger.llm.urls.templates import TemplateTree
from skyledger.operators.joins import lookup_join


def classify_urls(
    pages: DataFrame, tree: TemplateTree, rules: DataFrame, *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, and the path's ``template`` and ``purity``.

    A rule matches by path prefix on its host and all subdomains, and the longest match takes precedence. If no rule
    matches, the verdict is ``block`` when the template's purity is below ``min_purity``, and ``allow`` otherwise.

    URLs are never truncated, and invalid UTF-8 is replaced with U+FFFD. URLs that are null or lack ``://`` get an empty
    host and path. Each input row produces one output row, including duplicates. Other columns pass through unless they
    share a name with an output column. Empty input produces empty output.
    """
    parsed_urls = pages.select(
        pack_passthrough_columns(
            pages, "host", "path", "rule", "verdict", "template", "purity"
        ),
        *extract_host_and_path(url),
    )
    with_rules = lookup_join(
        tree.walk(parsed_urls),
        rules_by_host(parsed_urls.select("host").distinct(), rules),
        ["host"],
        like=parsed_urls,
    )

    purity_verdict = F.when(
        F.col("purity") < tree.settings.min_purity, "block"
    ).otherwise("allow")
    return with_rules.withColumn("best", find_best_rule("rules", "path")).select(
        "row.*",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", purity_verdict).alias("verdict"),
        "template",
        "purity",
    )
