"""Match paragraphs against license sentence templates and detect license grants by name."""

from __future__ import annotations

import re
from typing import NamedTuple

from skyledger.llm.licenses.templates import (
    CC_TERM_PATTERNS,
    FULL_TEXTS,
    LICENSE_NAMES,
    RIGHTS_RESERVED_NOTICES,
    LICENSE_EXCERPTS,
    FullText,
)

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_GRANT_KEYWORDS = {
    *"under licensed governed covered subject spdx sous unter bajo".split()
}
_NEGATION_PATTERN = re.compile(
    r"\b(?:not|never|neither|nor|cannot|no longer|\w+n t|nicht|pas)\b(?!.* (?:but|except|unless)\b)"
)
_GENERIC_GRANT_PATTERN = re.compile(
    r"\b(?:licensed|released|distributed|available) under (?:\S+ ){2,8}license\b"
)
_CLAUSE_END_PATTERN = re.compile(r"[.;!?]\s")
_GRANT_WINDOW_WORDS = 12
_NEGATION_WINDOW_WORDS = 8


class TemplateMatch(NamedTuple):
    """A matched license ``family``, where ``share`` is the fraction of the template found in the paragraph.

    ``full_text`` is set if the template is the opening of a full license text. ``yields`` marks a low-priority match,
    such as "All rights reserved", that any accompanying license overrides.
    """

    family: str
    share: float = 1.0
    full_text: FullText | None = None
    yields: bool = False


def normalize_words(text: str) -> list[str]:
    """Tokenize text after normalizing ASCII case and punctuation and replacing "licence" with "license"."""
    return (
        text.encode()
        .translate(BYTE_NORMALIZATION_TABLE)
        .replace(b"licence", b"license")
        .decode()
        .split()
    )


def _extract_ngrams(text: str) -> set:
    words = normalize_words(text)
    return {*words, *zip(words, words[1:])}


_SENTENCE_TEMPLATES = [
    *(
        (_extract_ngrams(text), TemplateMatch("proprietary", yields=True))
        for text in RIGHTS_RESERVED_NOTICES
    ),
    *(
        (_extract_ngrams(text), TemplateMatch(family))
        for family, texts in LICENSE_EXCERPTS.items()
        for text in texts
    ),
    *(
        (_extract_ngrams(text.opening), TemplateMatch(text.family, full_text=text))
        for text in FULL_TEXTS
    ),
]
_FAMILY_BY_NAME = {
    " ".join(normalize_words(name)): family
    for family, names in LICENSE_NAMES.items()
    for name in names
}
_LICENSE_NAME_PATTERN = re.compile(
    r"\b(?:{})\b".format("|".join(sorted(_FAMILY_BY_NAME, key=len, reverse=True)))
)


def match_templates(paragraph: str, min_overlap: float) -> list[TemplateMatch]:
    """Return matches for the sentence templates found in the paragraph and the licenses it grants by name.

    A template matches if the paragraph contains at least ``min_overlap`` of its unigrams and bigrams. Among similar
    templates, the most specific is kept: the highest-scoring and then longest sentence, and the longest name.
    """
    paragraph_ngrams = _extract_ngrams(paragraph)
    selected = []
    scored = [
        (len(paragraph_ngrams & ngrams) / len(ngrams), ngrams, match)
        for ngrams, match in _SENTENCE_TEMPLATES
    ]
    for overlap, ngrams, match in sorted(
        scored, key=lambda candidate: (-candidate[0], -len(candidate[1]))
    ):
        if overlap >= min_overlap and all(
            2 * len(ngrams & other_ngrams) < len(ngrams) for other_ngrams, _ in selected
        ):
            selected.append((ngrams, match._replace(share=overlap)))
    return [
        *(match for _, match in selected),
        *map(TemplateMatch, _find_granted_families(paragraph)),
    ]


def has_license_grant(paragraph: str) -> bool:
    """Return whether the paragraph contains license grant wording, regardless of the license name."""
    return bool(_GENERIC_GRANT_PATTERN.search(" ".join(normalize_words(paragraph))))


def most_restrictive_cc_family(family: str, text: str) -> str:
    """Narrow a CC-BY family to the most restrictive variant whose terms appear in ``text``; leave others unchanged."""
    if not family.startswith("CC-BY"):
        return family
    normalized = " ".join(normalize_words(text))
    return next(
        (
            variant
            for variant, pattern in CC_TERM_PATTERNS.items()
            if variant == family or re.search(pattern, normalized)
        ),
        family,
    )


def _find_granted_families(paragraph: str) -> list[str]:
    """Return the families named near a grant keyword or in a title or caption, skipping negated mentions."""
    families = []
    is_title = len(normalize_words(paragraph)) <= _GRANT_WINDOW_WORDS
    for clause in _CLAUSE_END_PATTERN.split(paragraph):
        text = " ".join(normalize_words(clause))
        for name_match in _LICENSE_NAME_PATTERN.finditer(text):
            before = text[
                max(name_match.start() - 200, 0) : name_match.start()
            ].split()[-_GRANT_WINDOW_WORDS:]
            after = text[name_match.end() : name_match.end() + 40].split()[:3]
            is_granted = (
                is_title
                or _GRANT_KEYWORDS.intersection(before)
                or "licensed" in after
                or "license" in before[-1:]
            )
            if is_granted and not _NEGATION_PATTERN.search(
                " ".join(before[-_NEGATION_WINDOW_WORDS:])
            ):
                families.append(_FAMILY_BY_NAME[name_match[0]])
    return list(dict.fromkeys(families))
