"""Tests for URL classification. The sites and their labels are synthetic."""

import html
import random
import re
import string
from itertools import product

import pytest
from pyspark.errors import PySparkException

from skyledger.llm import queries
from skyledger.llm.urls.labels import label_pages
from skyledger.llm.urls.parts import segment_shapes
from skyledger.llm.urls.rules import parse_rules
from skyledger.llm.urls.templates import TemplateSettings, fit_template_tree
from skyledger.llm.urls.verdicts import classify_urls
from skyledger.operators.projections import create_literal_df
from tests.llm import plain
from tests.support import assert_same_rows, make_df, collect_sorted_rows

LABELLED_SCHEMA = "url string, good boolean"
# Probability of a good label for each URL pattern. The en and fr branches differ only at the subdirectory level.
SITES = {
    "big.example/news/{number}/{word}.html": 0.95,
    "big.example/sport/{number}/{word}.html": 0.95,
    "big.example/casino/{word}": 0.05,
    "big.example/pills/{word}": 0.05,
    "big.example/search?q={word}": 0.05,
    "big.example/{word}": 0.95,
    "people.example/{word}/posts": 0.95,
    "people.example/{word}/likes": 0.05,
    "twin.example/en/a/{number}": 0.95,
    "twin.example/en/b/{number}": 0.05,
    "twin.example/fr/a/{number}": 0.05,
    "twin.example/fr/b/{number}": 0.95,
    "farm.example/{word}/": 0.05,
}


def make_rules(spark, lines=()):
    return parse_rules(create_literal_df(spark, "value", lines))


def apply_reference_rules(url, lines):
    """Return the host, the path, the longest matching rule and its verdict."""
    host_and_path = (
        re.split("[?#]", url.split("://", 1)[1])[0] if "://" in (url or "") else ""
    )
    host, slash, path = host_and_path.partition("/")
    host = host.encode().lower().decode()
    path = slash + path
    matches = [(0, 0, None, None)]
    for verdict, rule in map(str.split, lines):
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matches.append((len(rule), len(domain), verdict, rule))
    *_, verdict, rule = max(matches)
    return host, path, rule, verdict


def generate_labelled_urls(rng, urls_per_pattern):
    for pattern, purity in SITES.items():
        for _ in range(urls_per_pattern):
            word = "".join(rng.choices(string.ascii_lowercase, k=9))
            yield "https://" + pattern.format(
                number=rng.randrange(10**6), word=word
            ), purity


def test_sample_matches_reference_rules_and_allows_clean_hosts(spark, sample_dir):
    actual_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    pages = plain.read_table_rows(sample_dir, "pages")
    assert (
        len(actual_by_id) == len(pages)
        and len({row.purity for row in actual_by_id.values()}) > 5
    )
    for page in pages:
        *parts, verdict = apply_reference_rules(page["url"], queries.URL_RULES)
        assert actual_by_id[page["page_id"]][2:6] == (*parts, verdict or "allow")


@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_edge_case_urls_and_tied_rules_match_reference(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    lines = [
        *queries.URL_RULES,
        "block a.org",
        "allow a.org",
        "allow x.com/de/",
        "block com/de/12",
        "allow net",
    ]
    fragments = [
        "://",
        *"//?#.É\n",
        "a.",
        "X.",
        "example.",
        "ORG",
        "org/",
        "com/de/",
        "es/",
        "12",
        ":8",
    ]
    urls = ["http://" + "".join(rng.choices(fragments, k=5)) for _ in range(3000)]
    urls += [
        None,
        None,
        "",
        "org/",
        "://",
        "x?y://Example.ORG/en/10#z",
        "http://x.com/de/12",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://" + "a." * 100_000 + "net" + "/b" * 100_000,
    ]
    urls_df = make_df(spark, LABELLED_SCHEMA, [(url,) for url in urls])
    result_df = classify_urls(
        urls_df.drop("good"),
        fit_template_tree(urls_df.limit(0)),
        make_rules(spark, ["", " # note", *lines]),
    )
    expected = [
        (url, *parts, verdict or "allow")
        for url in urls
        for *parts, verdict in [apply_reference_rules(url, lines)]
    ]
    assert_same_rows(result_df.drop("template", "purity").collect(), expected)


def test_invalid_rule_raises(spark):
    with pytest.raises(PySparkException, match="Not a rule: deny org/"):
        make_rules(spark, ["deny org/"]).collect()


def test_segment_shapes_mask_numbers_and_ids_and_truncate_deep_paths(spark):
    expected = {
        "": ("",),
        "/": ("",),
        "/a//": ("a/", "/", ""),
        "/v2/p-17.html": ("v{n}/", "p-{n}.html"),
        "/123e4567-e89b-12d3-a456-426614174000/": ("{id}/", ""),
        "/a/b/c": ("a/", "b/", "c"),
        "/a/b/c/d\n/e": ("a/", "b/", "**"),
    }
    assert (
        dict(
            collect_sorted_rows(
                create_literal_df(spark, "path", expected),
                "path",
                segment_shapes("path", 2),
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def tree(spark):
    rng = random.Random(0)
    pages = [
        (url, rng.random() < purity if rng.random() < 0.3 else None)
        for url, purity in generate_labelled_urls(rng, 200)
    ]
    pages += [
        ("http://unlucky.example/one", False),
        *((f"http://big.example/{'x' * n}", True) for n in range(1, 40)),
    ]
    return fit_template_tree(make_df(spark, LABELLED_SCHEMA, pages))


def test_unseen_urls_are_classified_by_template_unless_a_rule_matches(spark, tree):
    expected = {
        url: "allow" if purity > 0.5 else "block"
        for url, purity in generate_labelled_urls(random.Random(1), 30)
    }
    expected |= {
        "http://new.example/casino/x": "allow",
        "http://unlucky.example/one": "allow",
    }
    expected |= {
        "http://farm.example/a/b/c/d": "block",
        "http://farm.example/about-us/": "allow",
    }
    expected |= {"http://big.example/unheard-of/casino/x": "allow"}
    result_df = classify_urls(
        create_literal_df(spark, "url", expected),
        tree,
        make_rules(spark, ["allow farm.example/about-"]),
    )
    assert dict(collect_sorted_rows(result_df, "url", "verdict")) == expected


def test_similar_branches_merge_unless_their_subtrees_differ(tree):
    templates = {
        row.host.removesuffix(".example") + row.template
        for row in tree.templates().collect()
    }
    assert {
        template.removeprefix("big")
        for template in templates
        if template.startswith("big")
    } == {
        "/",
        "/*",
        "/search",
        "/{casino|+1}/",
        "/{casino|+1}/*",
        "/{news|+1}/",
        "/{news|+1}/{n}/",
        "/{news|+1}/{n}/*",
    }
    assert templates >= {"people/*/likes", "twin/en/b/{n}", "twin/fr/b/{n}", "farm/*/$"}


def test_downsampling_hot_host_preserves_large_branches(spark):
    names = ["".join(letters) for letters in product(string.ascii_lowercase, repeat=2)]
    pages = [(f"http://hot/{name}/posts", True) for name in names * 5] + [
        ("http://hot/spam/x", False)
    ] * 100
    tree = fit_template_tree(
        make_df(spark, LABELLED_SCHEMA, pages),
        TemplateSettings(max_labels_per_host=100),
    )
    assert 50 < tree.edges.n_rows < 150
    assert collect_sorted_rows(tree.templates().filter("purity < 0.5"), "template") == [
        ("/spam/",),
        ("/spam/x",),
    ]


def test_purity_is_smoothed_towards_parent_without_double_counting_labels(
    large_cluster,
):
    pages = (
        [("http://a/good", True)] * 20
        + [("http://a/bad", False)] * 8
        + [("http://a/bad", None), (None, False)]
    )
    pages_df = make_df(large_cluster, LABELLED_SCHEMA, pages)
    result_df = classify_urls(
        pages_df, fit_template_tree(pages_df), make_rules(large_cluster)
    )
    assert_same_rows(
        result_df.groupBy("host", "template", "purity", "verdict").count().collect(),
        [
            ("", "/*", 4 * 0.9 / 5, "allow", 1),
            ("a", "/bad", 4 * ((20 + 4 * 0.9) / 24) / 12, "block", 9),
            ("a", "/good", (20 + 4 * (4 * 0.9 / 12)) / 24, "allow", 20),
        ],
    )


def test_page_gets_majority_label_of_matching_documents(spark):
    texts = [
        "The river rose in the night.\nIt fell by noon.",
        "Win a prize & more today.",
        "Nobody read this.",
        "",
    ]
    pages = [
        (str(i), f"<article><h1>News</h1><p>{html.escape(text)}</article>")
        for i, text in enumerate(texts)
    ]
    docs_df = make_df(
        spark,
        plain.DOCS_SCHEMA,
        [*enumerate(texts), (4, texts[1]), (5, texts[1]), (6, None)],
    )
    labels_df = make_df(
        spark,
        "doc_id long, good boolean",
        [(doc_id, doc_id not in (4, 5)) for doc_id in (0, 1, 3, 4, 5, 6)],
    )
    result_df = label_pages(
        make_df(spark, "url string, html string", [*pages, (None, None)]),
        docs_df,
        labels_df,
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        ("0", True),
        ("1", False),
        ("2", None),
        ("3", None),
    ]
