"""Manual allow/block rules, held in a DataFrame because public blocklists can contain millions of hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.urls.parts import extract_host_and_path
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot

_RULE_PATTERN = r"^\s*(allow|block)\s+(\S+)\s*$"


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse ``value`` lines such as ``block example.org/es/`` into ``host``, ``path`` and ``verdict``.

    Blank lines and ``#`` comment lines are skipped. Malformed lines fail the job so that no rule is silently dropped.
    """
    rule_lines = lines.filter(~F.col("value").rlike(r"^\s*(#|$)"))
    parse_error = F.raise_error(F.concat(F.lit("Not a rule: "), "value"))
    verdict = F.when(
        F.col("value").rlike(_RULE_PATTERN), F.regexp_extract("value", _RULE_PATTERN, 1)
    ).otherwise(parse_error)
    target_url = F.concat(F.lit("://"), F.regexp_extract("value", _RULE_PATTERN, 2))
    return rule_lines.select(
        *extract_host_and_path(target_url), verdict.alias("verdict")
    )


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each of the distinct ``hosts`` and its parent domains. Omit hosts without rules."""
    rule = F.expr(
        "struct(length(host || path) AS length, length(host) AS depth, verdict, host, path) AS rule"
    )
    domain_rules = snapshot(
        rules.select(F.col("host").alias("domain"), rule),
        n_labels=F.max(_count_host_labels("domain")),
    )
    depths = F.sequence(
        F.lit(1),
        F.least(
            _count_host_labels("host"), F.lit(domain_rules.metrics["n_labels"] or 1)
        ),
    )
    domains = hosts.withColumn("depth", F.explode(depths)).selectExpr(
        "host", "substring_index(host, '.', -depth) AS domain"
    )
    return (
        lookup_join(domains, domain_rules, ["domain"], "inner")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )


def find_best_rule(rules: Column | str, path: Column | str) -> Column:
    """Return the host's longest rule that prefix-matches ``path``. Ties prefer the longer host, then ``block``."""
    return F.array_max(F.filter(rules, lambda rule: F.startswith(path, rule.path)))


def _count_host_labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))
