"""Regex patterns and SQL expressions that extract candidate PII spans and their features from the ``text`` column.

Quantifiers are possessive or bounded, and patterns only start matching at the boundary of a character run, so matching
takes linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from skyledger.llm.support.expressions import let, prefix_scan, prefix_max

_BYTES_BEFORE, _BYTES_AFTER = 48, 12


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from ``pattern``. ``clue`` is a much cheaper prefilter regex that every match satisfies."""

    kind: str
    pattern: str
    clue: str = "[0-9]"


# Formats that are always treated as PII if they pass validation.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Phrases that precede a password, in English, French, German and Spanish.
_PASSWORD_PREFIX_PATTERN = (
    r"(?:pass(?:word|wd|phrase|code|wort)|pwd|mot de passe|contraseña)s?"
    r"(?:[\x22\x27]? ?[=:] ?| (?:is|was|are|est|ist|es):? )[\x22\x27]?"
)
# Separators between list items: punctuation, bullets, a conjunction or a short note in parentheses.
_LIST_SEPARATOR_PATTERN = r"^(?: ?\(\p{L}{1,12}\))?[\s,;/|&*•-]{0,12}+(?:(?i:and|or|et|ou|und|oder|y|o)\s{1,4}+)?$"

# Ambiguous formats that are prone to false positives, so the model classifies their matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]++)++",
        r"dot[\]) ]",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", "[=:]"
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<![\w+])"
        r"(?:0\d(?:[ .]\d\d){4}|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,5})(?:[ .-]?\d{3,4}){2})(?!\w)",
    ),
    CandidateGenerator(
        "national_id", r"\d(?<![\w-]\d)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "birth_date",
        r"\d(?<!\w\d)(?:\d{3}-\d\d-\d\d|\d?(?:[./]\d\d?[./]|\.? \p{L}{3,9} )\d{4})(?!\w)",
    ),
    CandidateGenerator(
        "birth_date", r"[JFMASOND](?<!\w\w)[a-z]{2,8} \d\d?, \d{4}(?!\w)"
    ),
    CandidateGenerator(
        "address",
        r"\d(?<!\w\d)\d{0,4} (?:[A-Z][a-z]++ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z-]*+[0-9_]|AKIA)[\w-]++",
        "[0-9_]|AKIA",
    ),
    CandidateGenerator(
        "secret", r"(?<=[=:] ?[\x22\x27]?)[^\s\x22\x27,;&]{6,}+", "[=:]"
    ),
    CandidateGenerator(
        "secret",
        rf"(?<=[ =:\x22\x27])(?<=(?i:{_PASSWORD_PREFIX_PATTERN})|\G(?:, |,? and |,? or ))[^\s\x22\x27,;&]{{4,}}+",
        "ass[wpce]|ASS[WPC]|wd|WD|seña",
    ),
    CandidateGenerator("secret", r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", "@"),
    CandidateGenerator(
        "secret",
        r"-----BEGIN ([A-Z ]{0,12}PRIVATE KEY-----)[\s\w+/=\\]++-----END \1",
        "PRIVATE KEY",
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(generator.kind for generator in STRICT_GENERATORS + LOOSE_GENERATORS)
)

# Context keywords that indicate each PII kind, in English, French, German and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|courriel|correo",
    "ip": "ip|address|host|client|login",
    "card": "card|visa|amex|payment|carte|karte|tarjeta",
    "phone": "phone|tel|tél|call|mobile|cell|fax|reach|handy|móvil",
    "national_id": "ssn|social security|taxpayer|passport|national id",
    "iban": "iban|account|bank|transfer|compte|konto|cuenta",
    "birth_date": "born|birth|dob|née? le|naissance|geboren|geburt|nacid|nacimiento",
    "address": "lives?|address|ship|deliver|home|resid",
    "secret": "password|passwd|pwd|secret|token|key|bearer|auth|passwort|mot de passe|contraseña",
}
# Context keywords that indicate a non-personal number or identifier.
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|part|version|build|commit|sha|md5|checksum|ticket|tracking|total|published"
# Words that describe a password or serve as a placeholder for one.
_NON_SECRET_WORDS = (
    "[a-z]+(?:ed|ing|ly|able)|optional|mandatory|string|hidden|none|null|true|false|empty|blank|unknown|invalid"
    "|incorrect|wrong|reset|forgot|enter|your|must|minimum|password|(?:case-)?(?:in)?sensitive|confidential"
)
# Prefixes of key files and of access keys for well-known services.
_KEY_PREFIXES = (
    "-----BEGIN|AKIA|AIza|gh[pos]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-|hf_|eyJ"
)

_LUHN_DIGIT = (
    "IF(i % 2 = 0, ascii(digit) - 48, (ascii(digit) - 48) * 2 - IF(digit > '4', 9, 0))"
)
_LUHN_SUM = f"aggregate(transform(split(reverse(digits), ''), (digit, i) -> {_LUHN_DIGIT}), 0, (sum, n) -> sum + n)"
_IBAN_CHARS = "split(replace(concat(substr(c.value, 5), left(c.value, 4)), ' '), '')"
_IBAN_MOD97_STEP = "(rest, sign) -> IF(sign < 'A', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97"
_DIGITS_SQL = "regexp_replace(c.value, '[^0-9]', '')"

# Validates the value of candidate ``c`` against the checksum, range or length rules for its kind.
WELL_FORMED_SQL = let(
    rf"""CASE c.kind
    WHEN 'ip' THEN concat(c.value, '.') RLIKE r'^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?\.){{4}}$'
    WHEN 'card' THEN length(digits) >= 13 AND length(digits) <= 19 AND {_LUHN_SUM} % 10 = 0
    WHEN 'phone' THEN length(digits) >= 9 AND length(digits) <= 15
    WHEN 'national_id' THEN digits NOT RLIKE '^(000|666|9|...00)|0000$'
    WHEN 'iban' THEN aggregate({_IBAN_CHARS}, 0, {_IBAN_MOD97_STEP}) = 1
    ELSE true END""",
    digits=_DIGITS_SQL,
)

_CONTEXT_KEYWORD_CASES = " ".join(
    rf"WHEN '{kind}' THEN near RLIKE r'(?<!\p{{L}})(?:{keywords})'"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)
_FEATURE_EXPRS = (
    *(f"c.kind = '{kind}'" for kind in PII_KINDS),
    WELL_FORMED_SQL,
    "length(c.value)",
    f"length({_DIGITS_SQL})",
    *(
        f"regexp_count(c.value, '{char_class}') / length(c.value)"
        for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    ),
    "regexp_count(c.value, '[^A-Za-z0-9]')",
    "regexp_count(c.value, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])') / length(c.value)",
    r"c.value RLIKE r'^\p{XDigit}++$'",
    r"c.value RLIKE r'^[+(]|^0\d'",
    r"c.value RLIKE r'^\d{3}([.-])\d{2,3}\1\d{4}$'",
    "contains(c.value, '::')",
    "contains(c.value, '/')",
    f"c.value RLIKE '^(?:{_KEY_PREFIXES})'",
    f"CASE c.kind {_CONTEXT_KEYWORD_CASES} END",
    rf"words RLIKE r'(?:{_CONTEXT_KEYWORDS['secret']})\W{{1,5}}$'",
    f"words RLIKE r'{_PASSWORD_PREFIX_PATTERN}$'",
    rf"lower(c.value) RLIKE r'^\W*+(?:(?:{_NON_SECRET_WORDS})\W*+)?$'",
    "c.is_listed",
    "near <> words",
    r"words RLIKE r'[=:] ?[\x22\x27]?$'",
    r"words RLIKE r'\d[ .,-]$'",
    "endswith(words, '://') AND startswith(c.after, '@')",
    r"c.after RLIKE r'^[ .,-]\d{1,4}(?![\d.])'",
    r"c.after RLIKE r'^ ?(?:%|(?:km|kg|bytes|units|people|dollars|euros)\b)'",
)

# Format and context features of candidate ``c``, as a numeric array. A context keyword applies until the end of its
# sentence or the next non-PII keyword.
FEATURE_VECTOR_SQL = let(
    f"array({', '.join(f'DOUBLE({feature})' for feature in _FEATURE_EXPRS)})",
    words=r"lower(regexp_replace(c.before, r'(?s)^.*(?<!Tel)[.!?]\s+(?=\p{Lu})', ''))",
    near=rf"regexp_replace(words, r'(?s)^.*(?<!\p{{L}})(?:{_NON_PII_KEYWORDS})s?(?!\p{{L}})', '')",
)


def candidates(generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for all candidate spans, with ``start`` and ``end`` in code points, ``byte_end``, value and context.

    Candidates may overlap. Offsets are prefix sums over the matches and the gaps between them, because looking up a
    position in a string takes linear time. All items in a list, however long, share the first item's preceding context.
    """
    prefilters = list(dict.fromkeys(generator.clue for generator in generators))

    def find_matches_sql(generator: CandidateGenerator) -> str:
        pattern_sql = f"r'{generator.pattern}'"
        result_sql = f"struct('{generator.kind}' AS kind, matches AS matches, split(text, {pattern_sql}) AS gaps)"
        matches_sql = f"IF(clues[{prefilters.index(generator.clue)}], regexp_extract_all(text, {pattern_sql}, 0), array())"
        return let(f"IF(size(matches) > 0, {result_sql}, NULL)", matches=matches_sql)

    def end_offsets_sql(length_func: str) -> str:
        return prefix_scan(
            f"transform(found.matches, (value, i) -> {length_func}(found.gaps[i]) + {length_func}(value))"
        )

    def slice_bytes_sql(byte_offset: str, n_bytes: str) -> str:
        return f"make_valid_utf8(STRING(substr(bytes, {byte_offset} + 1, {n_bytes})))"

    left_context_sql = let(
        slice_bytes_sql(
            f"greatest(lead - {_BYTES_BEFORE}, 0)", f"least(lead, {_BYTES_BEFORE})"
        ),
        lead="byte_ends[heads[i]] - octet_length(found.matches[heads[i]])",
    )
    candidate_struct_sql = f"""struct(
        ends[i] - length(value) AS start, ends[i] AS end, byte_ends[i] AS byte_end, found.kind AS kind, value AS value,
        heads[i] < i AS is_listed, {left_context_sql} AS before, {slice_bytes_sql("byte_ends[i]", str(_BYTES_AFTER))} AS after)"""
    candidate_array_sql = let(
        f"transform(found.matches, (value, i) -> {candidate_struct_sql})",
        bytes="BINARY(text)",
        ends=end_offsets_sql("length"),
        byte_ends=end_offsets_sql("octet_length"),
        heads=prefix_max(
            f"transform(found.matches, (value, i) -> IF(found.gaps[i] RLIKE r'{_LIST_SEPARATOR_PATTERN}', 0, i))"
        ),
    )
    return let(
        f"flatten(transform(array_compact(array({', '.join(map(find_matches_sql, generators))})), found -> {candidate_array_sql}))",
        clues="array({})".format(
            ", ".join(f"text RLIKE r'{prefilter}'" for prefilter in prefilters)
        ),
    )
