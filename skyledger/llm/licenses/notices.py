"""Validate per-paragraph classifier predictions against templates and merge adjacent findings into notices."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from skyledger.llm.licenses.comparison import (
    TemplateMatch,
    has_license_grant,
    match_templates,
    most_restrictive_cc_family,
)
from skyledger.llm.licenses.templates import RELATED_FAMILIES, NO_LICENSE, UNKNOWN

_MAX_GAP_WORDS = 100


class Finding(NamedTuple):
    """A license detection: the ``paragraph`` index, the matched template and its probability."""

    paragraph: int
    match: TemplateMatch
    probability: float


class Notice(NamedTuple):
    """A family found in the ``n_paragraphs`` starting at ``paragraph``; ``text`` is its best-matching paragraph."""

    paragraph: int
    family: str
    probability: float
    template_match: float
    text: str
    n_paragraphs: int


def detect_findings(
    index: int,
    paragraph: str,
    class_probs: Mapping[str, float],
    min_probability: float,
    min_template_match: float,
) -> list[Finding]:
    """Return a finding for each template match whose family reaches ``min_probability``.

    Probabilities are summed across related families, so the template determines which of them is reported. An unknown
    license finding is added if no match is confirmed, a matched license falls below the threshold, or the paragraph
    grants an unrecognized license.
    """

    def get_pooled_probability(family: str) -> float:
        related_families = next(
            (families for families in RELATED_FAMILIES if family in families), [family]
        )
        return min(
            sum(class_probs.get(member, 0.0) for member in related_families), 1.0
        )

    matches = match_templates(paragraph, min_template_match)
    candidates = [
        Finding(index, match, get_pooled_probability(match.family)) for match in matches
    ]
    confirmed = [
        finding for finding in candidates if finding.probability >= min_probability
    ]
    has_conflict = any(
        finding not in confirmed and not finding.match.yields for finding in candidates
    )
    has_unrecognized_grant = all(
        match.yields for match in matches
    ) and has_license_grant(paragraph)
    if has_conflict or has_unrecognized_grant or not confirmed:
        unknown_match = TemplateMatch(
            UNKNOWN, 0.0, yields=not (has_conflict or has_unrecognized_grant)
        )
        confirmed.append(Finding(index, unknown_match, 1 - class_probs[NO_LICENSE]))
    return confirmed


def merge_into_notices(
    paragraphs: Sequence[str], findings: Sequence[Finding]
) -> list[Notice]:
    """Merge a document's findings, which must be in paragraph order, into notices.

    Disclaimers, conditions and rights-reserved statements are merged into the adjacent license. A full license text
    counts as a single notice, and its references to other families are ignored.
    """
    notices = []
    for group in _group_adjacent_findings(paragraphs, findings):
        first, last = group[0].paragraph, group[-1].paragraph
        context, best_by_family = " ".join(paragraphs[first : last + 2]), {}
        max_priority = max(map(_finding_priority, group))
        for finding in sorted(
            group, key=lambda finding: (finding.match.share, finding.probability)
        ):
            if _finding_priority(finding) == max_priority:
                best_by_family[finding.match.family] = finding
        resolved = {
            most_restrictive_cc_family(family, context): finding
            for family, finding in best_by_family.items()
        }
        notices += [
            Notice(
                first,
                family,
                probability,
                match.share,
                paragraphs[index],
                last - first + 1,
            )
            for family, (index, match, probability) in sorted(resolved.items())
        ]
    return notices


def _group_adjacent_findings(
    paragraphs: Sequence[str], findings: Sequence[Finding]
) -> Iterator[list[Finding]]:
    word_offsets = [0, *accumulate(len(paragraph.split()) for paragraph in paragraphs)]
    group, full_text, full_text_end = [], None, 0
    for finding in findings:
        start = word_offsets[finding.paragraph]
        match = finding.match
        if (
            group
            and start - max(word_offsets[group[-1].paragraph + 1], full_text_end)
            > _MAX_GAP_WORDS
        ):
            yield group
            group = []
        if start < full_text_end and match.family in (UNKNOWN, *full_text.mentions):
            finding = finding._replace(match=TemplateMatch(UNKNOWN, 0.0, yields=True))
        elif match.full_text:
            full_text = match.full_text
            full_text_end = start + match.full_text.n_words
        group.append(finding)
    if group:
        yield group


def _finding_priority(finding: Finding) -> int:
    return 2 if not finding.match.yields else int(finding.match.family != UNKNOWN)
