"""A single-pass HTML tokenizer that does not fail or hang on malformed markup.

The standard library's parser is unsuitable for crawl data: it raises on some declarations and character references,
and it takes quadratic time on unterminated tags.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

START, END, TEXT = "start", "end", "text"

# Unterminated markup still matches, up to the end of the page if necessary, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([A-Za-z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) >?
      | !--(?:-?> | .*?(?:--!?>|\Z))
      | !\[CDATA\[.*?(?:\]\]>|\Z)
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SELF_CLOSING_SUFFIXES = ('"/', "'/", " /", "\t/", "\n/")
# Inside a raw text element, only its own end tag is treated as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?ai)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Truncate to eight digits: that already exceeds every code point, and int() rejects strings with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def tokens(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield ``START`` and ``END`` tokens with their tag name and attributes, and ``TEXT`` tokens with decoded text.

    Skips comments, declarations and the contents of script, style, textarea and title elements. A self-closing tag
    yields both a ``START`` and an ``END`` token.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield TEXT, _decode_entities(page[position : match.start()]), {}
        (is_end, tag, raw_attributes), position = match.groups(), match.end()
        if not tag:
            continue
        tag = tag.lower()
        if not is_end:
            yield START, tag, (
                _parse_attributes(raw_attributes) if raw_attributes else {}
            )
        if (
            is_end
            or raw_attributes == "/"
            or raw_attributes.endswith(_SELF_CLOSING_SUFFIXES)
        ):
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
    if position < len(page):
        yield TEXT, _decode_entities(page[position:]), {}


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
