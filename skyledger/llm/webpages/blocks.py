"""Parse an HTML page into a sequence of leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass

from skyledger.llm.webpages.markup import END, START, tokens

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)
_PAGE_TAGS = ("html", "body")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noscript object script select style svg template textarea title"
    " video".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id and role keywords that hint at an element's purpose. English keywords are listed first,
# followed by French, German and Spanish.
_HINT_WORDS = {
    "content": "article main content post entry story text prose contenu artikel inhalt beitrag articulo contenido",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip"
    " ariane menue navi navegacion",
    "header": "header masthead topbar hdr entete kopf kopfzeile cabecera encabezado",
    "footer": "footer foot ftr contentinfo copyright legal colophon pied fuss fusszeile impressum pie",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending teaser"
    " laterale encart seitenleiste randspalte lateral relacionados",
    "comment": "comment comments reply replies respond responses discussion disqus feedback"
    " commentaire commentaires kommentar kommentare comentario comentarios",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner adsense"
    " adsbygoogle dfp outbrain taboola pub publicite annonce annonces werbung anzeige anzeigen reklame publicidad"
    " anuncio anuncios patrocinado",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup overlay disclaimer paywall"
    " bandeau hinweis aviso",
    "form": "form search login signup subscribe newsletter formulaire recherche formular suche formulario buscador",
    "extra": "share sharing social tags byline meta partage partager teilen compartir",
}
# Ambiguous hint keywords that could also be the topic of an article section.
_TOPIC_WORDS = frozenset(
    "navigation copyright legal side rail related recommended popular responses discussion feedback advertising"
    " promotion cookies consent search form social sharing tags pie pub publicite recherche werbung publicidad".split()
)
_ARTICLE_WORDS = frozenset(_HINT_WORDS["content"].split()) - {"main", "content"}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
# Common prefixes and suffixes attached to hint keywords, as in "sitefooter" and "commentlist".
_AFFIX_PATTERN = re.compile(
    "^(?:site|page|top|bottom|left|right|main|sub|user|reader|haupt|leser)"
    "|(?:area|bar|block|body|box|container|links|list|panel|section|slot|unit|wrap|wrapper|bereich|liste)$"
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names, plus taxonomy and modifier names (e.g. "tag-*", "has-*") that do not describe an element's purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*|(?<!\S)(?:tag|category|has|with|no)-\S*"
)
_SEPARATORS = " \t\r\n\xa0|/·•»>,-"
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with its nearest block-level ``parent`` and the ``hints`` accumulated below that parent.

    ``tags`` holds the block-level tags of the element and all its ancestors, and ``path`` is a checksum of its DOM path.
    ``names`` holds the class and id words of the element or, if it has none, of the nearest ancestor that has any.
    ``unread`` marks hidden or skipped elements, whose text is ignored.
    """

    tag: str
    parent: Element | None
    path: int
    tags: frozenset[str]
    names: frozenset[str]
    hints: frozenset[str]
    unread: bool


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text with its enclosing block-level ``element``, hints and link density."""

    text: str
    element: Element
    hints: frozenset[str]
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Missing and unmatched end tags are tolerated, much as in a browser."""
    parser = _BlockParser()
    for token_type, value, attributes in tokens(html):
        if token_type == START:
            parser.start_element(value, attributes)
        elif token_type == END:
            parser.end_element(value)
        else:
            parser.add_text(value)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [
            Element("html", None, 0, frozenset(), frozenset(), frozenset(), False)
        ]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element, bool]] = []
        self._in_link = False

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element, first closing any open elements that cannot contain it."""
        if tag in _BLOCK_TAGS and (
            not self._open[-1].unread or self._container().unread
        ):
            self.end_block()
            while (
                open_tag := self._container().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
            return
        if tag == "a":
            # Links cannot be nested, and an anchor without an href is not a link.
            self._in_link = "href" in attributes
        enclosing = self._open[-1]
        is_hidden = (
            enclosing.unread
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        tags = enclosing.tags | {tag} if tag in _BLOCK_TAGS else enclosing.tags
        names = _extract_name_words(tag, attributes)
        hints = _infer_hints(tag, names, enclosing) | (
            frozenset() if enclosing.tag in _BLOCK_TAGS else enclosing.hints
        )
        parent = self._container()
        # Ignore the class on <p> elements, since it is only used for styling.
        path = zlib.crc32(
            f"{tag}.{'' if tag == 'p' else attributes.get('class')}".encode(),
            parent.path,
        )
        self._open.append(
            Element(
                tag,
                parent,
                path,
                tags,
                names or enclosing.names,
                hints,
                bool(is_hidden),
            )
        )
        self._n_open[tag] += 1

    def end_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
        if self._n_open[tag] and tag not in _PAGE_TAGS:
            self._close(tag)

    def add_text(self, data: str) -> None:
        """Append text to the current block unless it is inside a hidden or skipped element."""
        if not self._open[-1].unread:
            self._pieces.append((data, self._open[-1], self._in_link))

    def end_block(self) -> None:
        """Flush the buffered text, emitting a block unless it is blank."""
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _, _ in fragments).split())
        ):
            hints = frozenset.intersection(
                *(element.hints for data, element, _ in fragments if data.strip())
            )
            lengths = [
                (len(data.strip(_SEPARATORS)), is_link)
                for data, _, is_link in fragments
            ]
            link_density = sum(length for length, is_link in lengths if is_link) / (
                sum(length for length, _ in lengths) or 1
            )
            self.blocks.append(Block(text, self._container(), hints, link_density))

    def _container(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.parent

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"


def _extract_name_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract the attribute words that describe an element's purpose.

    The id and aria-label are ignored on headings and most sections, where they only name the topic.
    """
    if not attributes or tag in _PAGE_TAGS:
        return frozenset()
    role_words = _words(attributes, "class", "role", "itemprop")
    label_words = _words(attributes, "id", "aria-label")
    is_topic = tag == "section" and (
        label_words <= _TOPIC_WORDS
        or 2 * len(label_words & _HINT_BY_WORD.keys() - _TOPIC_WORDS) < len(label_words)
    )
    return role_words if tag in HEADING_TAGS or is_topic else role_words | label_words


def _words(attributes: dict[str, str], *attribute_names: str) -> frozenset[str]:
    raw_text = " ".join(
        attributes[name] for name in attribute_names if name in attributes
    )
    ascii_text = (
        unicodedata.normalize("NFKD", raw_text).encode("ascii", "ignore").decode()
    )
    parts = (
        part.lower()
        for part in _NAME_PART_PATTERN.findall(
            _IGNORED_NAME_PATTERN.sub("", ascii_text)
        )
    )
    return frozenset(
        filter(
            None,
            (
                part if part in _HINT_BY_WORD else _AFFIX_PATTERN.sub("", part)
                for part in parts
            ),
        )
    )


def _infer_hints(tag: str, names: frozenset[str], enclosing: Element) -> frozenset[str]:
    hints = frozenset(
        _HINT_BY_WORD[word] for word in (tag, *names) if word in _HINT_BY_WORD
    )
    # An article or section header contains its title and lead, so do not treat it as the site header.
    if "header" in hints and (
        {"article", "main", "section"} & enclosing.tags
        or _ARTICLE_WORDS & (names | enclosing.names)
    ):
        return hints - {"header"}
    return hints
