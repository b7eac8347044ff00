"""Tests for main text extraction. The pages defined here are synthetic, and some are intentionally malformed."""

import html
import re
import time
from itertools import compress, pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.webpages.blocks import extract_leaf_blocks
from skyledger.llm.webpages.crf import LinearChainCRF, fit_crf
from skyledger.llm.webpages.examples import generate_labelled_pages
from skyledger.llm.webpages.extract import (
    fit_page_model,
    extract_main_text,
    starter_model,
)
from skyledger.llm.webpages.features import extract_block_features
from tests.llm import plain
from tests.support import make_df, collect_sorted_rows

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows lay under a sheet of brown water."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where they will stay until the ground has dried out again."
BODY = (
    f"<h1>Spring flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE = f"Spring flood {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
LINKS = '<ul><li><a href="/">Home</a></li><li><a href="/w">Weather</a></li><li><a href="/s">Sport</a></li></ul>'
READER_COMMENT = (
    "I have lived in this valley for forty years and have never seen the water come up as quickly as that. "
    * 3
)


def extract_page_texts(spark, pages, model=None):
    texts_df = make_df(spark, "number int, html string", enumerate(pages)).select(
        "number", extract_main_text("html", model)
    )
    return [text for _, text in collect_sorted_rows(texts_df)]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in plain.read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_extracts_article_text_from_handwritten_layouts(spark):
    pages = [
        f"<header><h1>The Valley Post</h1>{LINKS}</header><main><article>{BODY}</article>"
        f'<section id="comments"><h2>2 replies</h2><article><p>{READER_COMMENT}</p></article></section></main>'
        f"<aside><p>{READER_COMMENT}</p></aside><footer><p>Written and printed in the valley.</p></footer>",
        '<div id="cookieBar">We use cookies to count visits.</div>'
        f'<div class="wrap with-sidebar"><div class="post">{BODY}'
        f'<div class="share">Tell a friend.</div></div><div class="sidebar">{LINKS}</div></div>',
        f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr><tr><td>&copy; The Valley Post</td></tr></table>",
        f'<div class="x1">{LINKS}</div><div class="x2">{BODY}</div><div class="x3"><h3>Readers</h3>'
        f'<div><b>ann</b><p>{READER_COMMENT}</p></div><div><b>bo</b><p>{READER_COMMENT}</p></div></div><div class="x4">© 2020</div>',
        f'<form><div role="navigation">{LINKS}</div><div role="main">{BODY}</div></form>',
        f'<article>{BODY.replace("<p>Yes", "<div class=ad-slot>Buy boots now.</div><p>Yes")}'
        "<form><p>Get our letter every week.</p><button>Join</button></form></article>",
        f"<nav>{LINKS}</nav><div>Spring flood<br><br>{FIRST_PARAGRAPH}<br>Yes.<br>{SECOND_PARAGRAPH}</div><footer>{READER_COMMENT}</footer>",
        BODY,
    ]
    assert extract_page_texts(spark, pages) == [ARTICLE] * len(pages)


def test_keeps_article_sections_and_removes_boilerplate(spark):
    expected_by_suffix = {
        f"<section><h2>A</h2><section><h3>B</h3><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section></section>": f"A B {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        f"<details><summary>More</summary><p>{SECOND_PARAGRAPH}</p></details>": f"More {SECOND_PARAGRAPH}",
        f'<h2 id="search-and-rescue">Search and rescue</h2><p>{FIRST_PARAGRAPH}': f"Search and rescue {FIRST_PARAGRAPH}",
        f'<a name="end"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}': f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        f'<ins class="adslot">Buy boots now.</ins><p>{FIRST_PARAGRAPH}': FIRST_PARAGRAPH,
        f'<div aria-label="Advertisement">Buy boots now.</div><object>No player.</object><p>{FIRST_PARAGRAPH}': FIRST_PARAGRAPH,
        f'<p>{FIRST_PARAGRAPH}<div class="commentlist"><p>{READER_COMMENT}<p>{READER_COMMENT}</div>': FIRST_PARAGRAPH,
    }
    pages = [
        f"<nav>{LINKS}</nav><article>{BODY}{suffix}</article><footer>© 2020</footer>"
        for suffix in expected_by_suffix
    ]
    assert extract_page_texts(spark, pages) == [
        f"{ARTICLE} {text}" for text in expected_by_suffix.values()
    ]


@pytest.mark.parametrize(
    "lead, sidebar, advert, comments, topic",
    [
        ("Nobody was hurt.", "sidebar", "adsense", "comments", "legal-history"),
        (
            "Personne n'a été blessé.",
            "barre-latérale",
            "publicité",
            "commentaires",
            "discussion",
        ),
        (
            "Verletzt wurde niemand.",
            "seitenleiste",
            "werbung",
            "kommentare",
            "geschichte-der-werbung",
        ),
        (
            "Nadie resultó herido.",
            "barra-lateral",
            "publicidad",
            "comentarios",
            "impacto-social",
        ),
    ],
)
def test_keeps_article_header_and_sections_and_removes_multilingual_boilerplate(
    spark, lead, sidebar, advert, comments, topic
):
    page = f"""<header><p>The Valley Post</p>{LINKS}</header><main><article>
        <header><h1>Spring flood</h1><p class="standfirst">{lead}</p></header>
        <p>{FIRST_PARAGRAPH}</p> <aside><p>{READER_COMMENT}</p></aside>
        <p>{SECOND_PARAGRAPH}</p> <div class="{advert}"><p>Buy boots now.</p></div>
        <section id="{topic}"><h2>Earlier floods</h2><p>{FIRST_PARAGRAPH}</p></section>
        <div class="{sidebar}"><blockquote>{READER_COMMENT}</blockquote></div>
        <p>{SECOND_PARAGRAPH}</p> <section id="{comments}"><h2>2</h2><p>{READER_COMMENT}</p></section>
        </article></main><footer>© 2020</footer>"""
    assert extract_page_texts(spark, [page]) == [
        f"Spring flood {lead} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Earlier floods {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ]


def test_text_inserted_into_sample_pages_is_classified_by_enclosing_element(
    spark, sample_dir
):
    is_kept_by_element = {
        "<aside>{}</aside>": False,
        '<div class="sidebar">{}</div>': False,
        '<div class="leserkommentare">{}</div>': False,
        '<section id="discussion">{}</section>': True,
        '<div class="infobox">{}</div>': True,
    }
    pages = [
        page["html"]
        for page in plain.read_table_rows(sample_dir, "pages")
        if "</p><p>" in page["html"]
    ]
    insertions = [
        f"</p>{element.format(f'<p>{FIRST_PARAGRAPH}</p>')}<p>"
        for element in is_kept_by_element
    ]
    texts = extract_page_texts(
        spark,
        [
            page.replace("</p><p>", insertion, 1)
            for insertion in insertions
            for page in pages
        ],
    )
    assert [FIRST_PARAGRAPH in text for text in texts] == [
        expected for expected in is_kept_by_element.values() for _ in pages
    ]


def test_comments_only_page_returns_empty_text(spark):
    page = f'<nav>{LINKS}</nav><div class="comments"><p>{READER_COMMENT}<p>{READER_COMMENT}</div><footer>© 2020</footer>'
    assert extract_page_texts(spark, [page]) == [""]


def test_handles_empty_long_and_deeply_nested_pages(spark):
    empty_pages = [
        None,
        "",
        "<",
        "<script>let a = '<p>no</p>'",
        f"<nav>{LINKS}</nav><footer>© The Valley Post</footer>",
    ]
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}<p>End."
    nested_page = "<div>" * 20_000 + "<b>" * 20_000 + FIRST_PARAGRAPH
    assert extract_page_texts(spark, [*empty_pages, long_page, nested_page]) == [
        "",
        "",
        "<",
        "",
        "",
        f"{FIRST_PARAGRAPH} " * 20_000 + "End.",
        FIRST_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>a<b>b</b> <i>c</i>\n\td<br>e</p>", ["ab c d e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x &bogus;",
            ["<p> &amp; é😀 x &bogus;"],
        ),
        ('<p><b>one<p title="a>b">two<!-- <p>no --></i></div>', ["one", "two"]),
        (
            "<title>t</title><style>p{}</style>a<div hidden><p>h</div><p style='display: none'>h<p>b",
            ["a", "b"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d<select><option>e</select><svg/></div>f",
            ["a", "b", "c", "d", "f"],
        ),
        (
            "<?xml?><!DOCTYPE html><P>a<![if x]>b<![odd[ x ]]>c<![CDATA[ > ]]>d<!-->e</>f<![ g",
            ["abcdef"],
        ),
        (
            "<p>1 < 2 <3 <= 4<SCRIPT>a<b; '<!--'</SCRIPT >!<textarea><!--</textarea>?<a href='x",
            ["1 < 2 <3 <= 4!?"],
        ),
        (
            "<div HIDDEN data-url=/x/>no</div><p style=color:red style='display:none'>yes<script src='x'/>!",
            ["yes!"],
        ),
        pytest.param(
            f"<p title='&#{'1' * 5000};'>&#{'0' * 5000}65;&#{'1' * 5000};",
            ["A\ufffd"],
            id="long numbers",
        ),
    ],
)
def test_extracts_leaf_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a b='",
        '<a b="c ',
        "<!--",
        "<![CDATA[",
        "</",
        "<?",
        "<",
        "&a",
        "<title>",
    ],
)
def test_unterminated_markup_parses_in_linear_time(piece):
    start = time.process_time()
    assert (
        extract_leaf_blocks(f"<p>{FIRST_PARAGRAPH}</p>{piece * 200_000}")[0].text
        == FIRST_PARAGRAPH
    )
    assert time.process_time() - start < 5


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]?='\" &#;1a",
                "<p",
                "<div",
                "<li",
                "<h1",
                "</p",
                "</div",
                "</html",
                "<svg",
            ]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_blocks_with_features(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks) and all(
        block.text for block in blocks
    )


def test_accuracy_on_held_out_pages():
    is_correct = []
    for page, main_blocks in generate_labelled_pages(200, seed=7):
        blocks = extract_leaf_blocks(page)
        labels = starter_model().decode(extract_block_features(blocks))
        is_correct += [
            label == (block.text in main_blocks) for block, label in zip(blocks, labels)
        ]
    assert sum(is_correct) > 0.985 * len(is_correct)


def test_model_learns_custom_labels(spark):
    page = f"<article>{BODY}</article><footer>Only this.</footer>"
    model = fit_page_model(
        make_df(
            spark,
            "html string, main_blocks array<string>",
            [(page, ["Only this."]), (None, None)],
        )
    )
    assert extract_page_texts(spark, [page], model) == ["Only this."]


@given(
    st.lists(st.integers(-5, 5), max_size=7),
    st.lists(st.integers(-5, 5), min_size=4, max_size=4),
)
def test_viterbi_finds_highest_scoring_label_sequence(scores, transitions):
    def score_sequence(labels):
        return sum(compress(scores, labels)) + sum(
            transitions[2 * a + b] for a, b in pairwise(labels)
        )

    model = LinearChainCRF(
        {str(score): score for score in scores}, [transitions[:2], transitions[2:]]
    )
    best_score = max(map(score_sequence, product([False, True], repeat=len(scores))))
    assert (
        score_sequence(model.decode([[str(score)] for score in scores])) == best_score
    )


def test_crf_labels_ambiguous_block_from_its_neighbours():
    content = [["in"], ["?"], ["in"]]
    boilerplate = [["out"], ["?"], ["out"]]
    model = fit_crf([(content, [True] * 3), (boilerplate, [False] * 3)] * 5)
    assert model.decode(content + boilerplate) == [True] * 3 + [False] * 3
