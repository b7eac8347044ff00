"""Synthetic labelled sentences for the starter model. All values are randomly generated, not real PII."""

from __future__ import annotations

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_SCHEMA = (
    "text: string, spans: array<struct<kind: string, start: int, end: int>>"
)

# Placeholders used in value formats. Each is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "$": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + "234567",
}
_GENERIC_CONTEXTS = ["{}", "{}", "it is {}", "see {}", "({})", "note: {}", "use {} now"]
_IDENTIFIER_CONTEXTS = [
    "order {}",
    "invoice no. {}",
    "serial {}",
    "part number: {}",
    "tracking id {}",
    "ticket {}",
    "build {}",
]
_AMOUNT_CONTEXTS = [
    "{} bytes",
    "a total of {}",
    "{} units",
    "about {} people",
    "{} dollars",
    "ISBN {}",
    "id={}",
]
_SECRET_ASSIGNMENT_CONTEXTS = [
    "password={}",
    "Password: {}",
    'token = "{}"',
    "api_key='{}'",
    '"secret": "{}"',
    "DB_PASSWD={}",
    "pwd = {}",
]
_PASSWORD_PROSE_CONTEXTS = [
    "my password is {}",
    "the password was {}",
    "Das Passwort ist {}",
    "our passphrases are {}",
]
_PASSWORD_FIELD_CONTEXTS = [
    "password: {}",
    "Password: {}",
    "passwd={}",
    '"password": "{}"',
    "Mot de passe : {}",
    "Passwords: {}",
]
_PASSWORD_FORMATS = [
    "~~~~~~#~~~~~~#",
    "~" * 19,
    "~" * 14,
    "^~~~~~##!",
    "~~~~~~#",
    "~~~#",
    "######",
    "*********#",
    "^~~~^~~~~",
]
_CONFIG_CONTEXTS = [
    "name={}",
    "Subject: {}",
    'mode = "{}"',
    "color: {}",
    '"title": "{}"',
    "Example: {}",
    "lang='{}'",
]
_DATE_FORMATS = [
    "19##-0%-1#",
    "1#/0%/19##",
    "%.%.19##",
    "20##-1#-2#",
    "May 1#, 19##",
    "% October 19##",
    "2#. Juli 19##",
]
_PRIVATE_KEY_FORMATS = [
    f"-----BEGIN {key_type}PRIVATE KEY-----\n{'*' * length}+{'*' * 20}/\n{'*' * 30}=\n-----END {key_type}PRIVATE KEY-----"
    for key_type, length in (("", 10), ("RSA ", 200), ("OPENSSH ", 60))
]

# Each case is (PII kind or None for a hard negative, value formats, context templates).
_CASES = [
    (
        "email",
        [
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~(dot)org",
            "~~~## at ~~~~~ dot co dot uk",
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "email",
        ["~~~~~~ at ~~~~~ dot com", "~~~~[at]~~~~~[dot]net"],
        ["write to {}", "contact {}", "e-mail: {}"],
    ),
    (
        None,
        ["look at the dot here", "stop at each dot and", "is at a dot of"],
        _GENERIC_CONTEXTS,
    ),
    (
        "ip",
        [
            "2001:db8:$$$$:$$$:$$$$:$$:$$$$:$$$$",
            "2001:db8::$$$$:$$$",
            "fe80::$$$$:$$$$:$$$$",
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "ip",
        ["2001:db8:$$::#", "$$:$$:$$:$$:$$:$$"],
        ["client {}", "login from {}", "address {}"],
    ),
    (
        None,
        ["1#:%#:%#", "#:%#:%#", "#:#:#", "0#:##:##:##"],
        [*_GENERIC_CONTEXTS, "login at {}"],
    ),
    (
        "card",
        [
            "4###############",
            "5### #### #### ####",
            "4###.####.####.####",
            "37## ###### #####",
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "card",
        ["4###############", "5###-####-####-####"],
        ["card {}", "Visa: {}", "payment with {}", "room 12 {}"],
    ),
    (
        "card",
        ["4###############", "5### #### #### ####"],
        ["{} 0%/2#", "card {} 1#/3# ###", "{} ###"],
    ),
    (
        None,
        [
            "978##########",
            "1############",
            "################",
            "####-####-####",
            "20## 20## 20##",
        ],
        _IDENTIFIER_CONTEXTS,
    ),
    (
        None,
        ["#############", "##################", "#### #### #### ####"],
        _GENERIC_CONTEXTS + _AMOUNT_CONTEXTS,
    ),
    (
        "phone",
        [
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (%##) %##-####",
            "+44 ## #### ####",
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "phone",
        ["0% ## ## ## ##", "0%# #### ####", "+%# ### ### ###", "+1-%##-%##-####"],
        [*_GENERIC_CONTEXTS, "{} 1234567"],
    ),
    (
        "phone",
        ["%#########", "%## ### ###", "0%## #######", "(%##) %##-####"],
        ["call {}", "Tel: {}", "phone no. {}"],
    ),
    (
        "phone",
        ["%#########", "0#########"],
        ["order 12: call {}", "my phones are {}", "Telefon {}", "fax\n- {}"],
    ),
    (
        None,
        ["%#########", "%########"],
        ["call us about order {}", "SSN form, ticket {}", "Call us. It is {}"],
    ),
    (
        None,
        ["%#########", "########", "1###########", "%# ### ###", "%##.###.###"],
        _GENERIC_CONTEXTS + _AMOUNT_CONTEXTS,
    ),
    (
        None,
        ["%#########", "####-####-###", "##-####-####", "%########", "0########"],
        _IDENTIFIER_CONTEXTS,
    ),
    ("national_id", ["%##-%#-%###"], _GENERIC_CONTEXTS),
    (
        "national_id",
        ["%##-%#-%###", "%## %# %###", "%##%#%###"],
        ["SSN {}", "social security number: {}", "passport {}"],
    ),
    (
        None,
        ["9##-##-####", "000-##-####", "%##-00-####"],
        _IDENTIFIER_CONTEXTS + _GENERIC_CONTEXTS,
    ),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "ES######################",
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "iban",
        ["FR## #### #### #### #### #### ###", "NL##^^^^##########"],
        ["IBAN: {}", "transfer to {}"],
    ),
    (
        None,
        ["^^##^^^^####", "^^##########", "^^## #### ####", "^^##^^##########"],
        _IDENTIFIER_CONTEXTS + _GENERIC_CONTEXTS,
    ),
    (
        "birth_date",
        _DATE_FORMATS,
        ["born on {}", "DOB: {}", "date of birth {}", "geboren am {}", "née le {}"],
    ),
    (
        None,
        _DATE_FORMATS,
        [*_GENERIC_CONTEXTS, "published {}", "due on {}", "Date: {}"],
    ),
    (
        "address",
        ["%# ^~~~~ Street", "%### ^~~~~~ Ave", "% ^~~~ ^~~~~ Road", "%## ^~~~ Lane"],
        [*_GENERIC_CONTEXTS, "lives at {}"],
    ),
    (
        "secret",
        [
            "AKIA" + "&" * 16,
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 40,
            "AIza" + "*" * 35,
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "secret",
        ["*" * 24 + "#", "*" * 40 + "#", "xoxb-####-" + "*" * 24],
        [*_GENERIC_CONTEXTS, "Bearer {}"],
    ),
    (
        "secret",
        ["$" * 12, "$" * 20, "$" * 32, "$" * 40, "$" * 64, "*" * 10, "*" * 32],
        _SECRET_ASSIGNMENT_CONTEXTS,
    ),
    (
        "secret",
        ["^~~~~~##!", "~~~~~~#", "~~~~~~~~~~##", "sk-" + "*" * 32],
        _SECRET_ASSIGNMENT_CONTEXTS,
    ),
    (
        "secret",
        ["~~~~~:" + "*" * 12, "~~~~:~~~~~~##", ":" + "$" * 16],
        ["postgres://{}@db/shop", "see ftp://{}@nas"],
    ),
    ("secret", _PRIVATE_KEY_FORMATS, _GENERIC_CONTEXTS),
    (
        None,
        ["$" * 32, "$" * 40, "$" * 64],
        ["commit {}", "sha256: {}", "md5 {}", "checksum={}", "{}"],
    ),
    (
        None,
        [
            "~~~~~~_~~~~~~~_~~~~~~~~",
            "~~~~~~~-~~~~~-20##-~~~~~~",
            "$$$$$$$$-$$$$-4$$$-$$$$-$$$$$$$$$$$$",
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        None,
        [
            "~~~~~~~",
            "^~~~~~~~~~",
            "~~~~~~.~~~",
            "#.##.##",
            "^^^^^_^^^^^^^^_^^^^^^^",
            "~~~~~#",
        ],
        _CONFIG_CONTEXTS,
    ),
    (
        None,
        ["//~~~~~~.org/~~~~~", "//www.~~~~~.com/~~~/####"],
        ["https:{}", "the key is at http:{}"],
    ),
    (
        None,
        ["required", "optional", "string", "<hidden>", "[removed]", "changed", "None"],
        _SECRET_ASSIGNMENT_CONTEXTS + _PASSWORD_FIELD_CONTEXTS,
    ),
    (
        "secret",
        _PASSWORD_FORMATS,
        [
            *_PASSWORD_PROSE_CONTEXTS,
            "the password is {}, thanks",
            "password was {} and then",
        ],
    ),
    (
        "secret",
        _PASSWORD_FORMATS,
        [
            *_PASSWORD_FIELD_CONTEXTS,
            "password: {} and more",
            "pwd={}, please",
            "password: {} or other",
        ],
    ),
    ("secret", ["~~~~~~", "~~~~~~~~", "^~~~~~~~~", "~" * 12], _PASSWORD_FIELD_CONTEXTS),
    (
        None,
        [
            "~~~~",
            "~~~~~~",
            "~~~~~~~.",
            "~~~~~~~~~",
            "incorrect.",
            "automatically",
            "case-sensitive",
        ],
        _PASSWORD_PROSE_CONTEXTS,
    ),
]
_LIST_SEPARATORS = [
    ", ",
    ", ",
    " and ",
    " or ",
    "; ",
    " / ",
    "\n- ",
    " und ",
    " (home), ",
]
_FILLER_WORDS = "the of and to in we she they was has from later please yesterday le la des und der die el los que".split()


def generate_labelled_sentences(
    spark: SparkSession, rows_per_case: int = 90, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans``, with PII and hard negatives surrounded by filler words."""
    rng = random.Random(seed)
    rows = [_sentence(rng, *case) for case in _CASES for _ in range(rows_per_case)]
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{LABELLED_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _sentence(
    rng: random.Random, kind: str | None, formats: list[str], contexts: list[str]
) -> dict:
    """Generate a labelled sentence with one value, or occasionally a list. Among secrets, only passwords form lists."""
    separators = (
        _LIST_SEPARATORS
        if kind != "secret"
        else _LIST_SEPARATORS[:4] if formats is _PASSWORD_FORMATS else []
    )
    n_extra_values = rng.choice([0, 0, 0, 0, 1, 3]) if separators else 0
    prefix, suffix = rng.choice(contexts).split("{}")
    text = " ".join([*rng.choices(_FILLER_WORDS, k=rng.randrange(8)), prefix])
    spans = []
    for separator in ["", *rng.choices(separators, k=n_extra_values)]:
        value = _value(rng, kind, rng.choice(formats))
        text += separator + value
        spans.append({"kind": kind, "start": len(text) - len(value), "end": len(text)})
    suffix = " ".join([suffix, *rng.choices(_FILLER_WORDS, k=rng.randrange(4))])
    return {"text": text + suffix, "spans": spans if kind else []}


def _value(rng: random.Random, kind: str | None, value_format: str) -> str:
    while True:
        value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in value_format)
        if _passes_checksum(kind, value):
            return value


def _passes_checksum(kind: str | None, value: str) -> bool:
    chars = [char for char in value if char.isalnum()]
    if kind == "card":
        return (
            sum(
                sum(divmod(int(digit) << index % 2, 10))
                for index, digit in enumerate(reversed(chars))
            )
            % 10
            == 0
        )
    if kind == "iban":
        return (
            int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1
        )
    return True
