"""Small synthetic input tables that cover as many edge cases as possible.

Values are sampled from short lists to produce duplicate keys, tied counts and heavy key skew. Malformed lines and
cells are intentional.
"""

from datetime import datetime, timedelta
from random import Random

from skyledger.schemas import (
    AIRPORT_ATTRIBUTES,
    AIRPORT_COLUMNS,
    CELL_FIELDS,
    INTRADAY_FLIGHT_KEY,
    HEADER_NAMES,
)
from tests.support import AIRPORT_HEADER, line_rows

INT_MAX = 2**31 - 1

# U+FF21 sorts after the aeroplane emoji (U+1F6EB) in UTF-16, but before it in UTF-8.
CODES = [
    *["QVX"] * 9,
    *["ZUQ"] * 5,
    "AAA",
    "BBB",
    "QV",
    "XZUQ",
    "qvx",
    "QVX ",
    "",
    "0E0",
    "Ａ",
    "\U0001f6eb",
    None,
]
DATES = [
    *[(2007, 1, 1), (2007, 1, 2)] * 6,
    *[
        (2007, 1, 3),
        (2007, 1, 9),
        (2007, 3, 11),
        (2007, 12, 31),
        (2008, 1, 1),
        (2008, 2, 29),
        (2008, 4, 30),
    ]
    * 2,
    *[
        (2007, 2, 29),
        (2007, 13, 1),
        (2007, 1, 0),
        (7, 1, 1),
        (None, 1, 1),
        (2007, None, None),
        (INT_MAX, 1, 1),
    ],
    *[(1000, 1, 1), (1582, 10, 10), (1900, 2, 29), (2000, 2, 29), (9999, 12, 29)],
]
CLOCKS = [
    0,
    30,
    200,
    230,
    600,
    900,
    900,
    930,
    1000,
    1200,
    1201,
    1500,
    1800,
    2330,
    2359,
    2400,
    2401,
    975,
    -5,
    None,
]
DELAYS = [-1425, -3, 0, 14, 15, 15, 16, 40, 90, INT_MAX, -INT_MAX - 1, None]
TAILS = [*["UNKNOWN"] * 4, "T1", "T1", "T2", "t2", "", 'T"\\\t3', "Té", None]
TEXTS = [
    "Alpha",
    " Beta\t",
    "\xa0Gamma\u3000",
    "\x1fDelta\x85",
    "\u200bZero",
    'A "B", C',
    "NA",
    "",
    " ",
    None,
]
LATITUDES = [
    "40",
    "40.1",
    " 40.2 ",
    "40.1",
    "89.9",
    "90",
    "-0.0",
    "0.1",
    "91",
    "4e1",
    ".5",
    "NA",
    None,
]
LONGITUDES = ["179.93", "179.93", "-179.96", "-179.81", "-0.1", "181", "+1", None]


def generate_edge_case_tables(seed=1):
    rng = Random(seed)
    legs = [_random_leg(rng, seq) for seq in rng.sample(range(-50, 5000), 900)]
    legs += [
        rng.choice(legs) | {"seq": 2**40 + seq, "arr_time": rng.choice(CLOCKS)}
        for seq in range(100)
    ]
    legs += [legs[0] | {"seq": 2**41 + seq} for seq in range(200)]
    return {
        "legs": legs,
        "flight_lines": line_rows(_random_flight_files(rng)),
        "flight_cells": [
            _random_cell(rng, seq, rng.choice(legs[:300])) for seq in range(500)
        ],
        "airport_records": [
            {"seq": seq} | _random_airport(rng) for seq in rng.sample(range(1000), 300)
        ],
        "airport_lines": line_rows(
            {name: _random_airport_file(rng) for name in ("b.csv", "a.csv")}
        ),
        "airport_fixes": [_random_fix(rng, fix_id) for fix_id in range(40)],
        "airport_puts": _with_retries(rng, [_put(rng, seq) for seq in range(400)]),
        "lookup_requests": _with_retries(
            rng, [_random_request(rng, request_id) for request_id in range(400)]
        ),
        "planes": [
            (rng.choice(TAILS[3:]), rng.choice(["M2", "M1", "m0", "", None]))
            for _ in range(9)
        ],
        "carriers": [
            ("WX", " Wex Air "),
            ("W", None),
            ("X7", " Wex Air "),
            ("NA", "North"),
        ],
    }


def _random_leg(rng, seq):
    return dict(zip(["year", "month", "day"], rng.choice(DATES))) | {
        "seq": seq,
        "received_at": datetime(2008, 1, 1) + timedelta(seconds=rng.randint(-2, 2)),
        "carrier": rng.choice([*["WX"] * 8, "WX1", "W", "X7", "X7", "wx", "", None]),
        "flight_num": rng.choice([1, 1, 1, 11, 11, 9, 10, 2891, -1, None]),
        "origin": rng.choice(CODES),
        "dest": rng.choice(CODES),
        "dep_time": rng.choice(CLOCKS),
        "arr_time": rng.choice(CLOCKS),
        "sched_dep_time": rng.choice(CLOCKS),
        "tail_num": rng.choice(TAILS),
        "distance": rng.choice([0, -1, 9, 300, 300, 1000, INT_MAX, None]),
        "air_time": rng.choice(
            [*range(48, 56), 0, -7, 300, INT_MAX, -INT_MAX - 1, None]
        ),
        "dep_delay": rng.choice(DELAYS),
        "arr_delay": rng.choice(DELAYS),
        "cancelled": rng.choice([0, 0, 1, 2, None]),
    }


def _random_flight_files(rng):
    def format_field(value):
        edge_case_numbers = [
            " 1",
            "+1",
            "1.0",
            "01",
            "-0",
            "12:05",
            "99999999999",
            "١",
            "",
            "-",
        ]
        return (
            rng.choice(edge_case_numbers)
            if rng.random() < 0.02
            else "NA" if value is None else str(value)
        )

    def generate_lines(columns, n_lines):
        records = (_random_leg(rng, 0) for _ in range(n_lines))
        body = [
            _maybe_corrupt(
                rng, ",".join(format_field(record[name]) for name in columns)
            )
            for record in records
        ]
        header = ",".join(HEADER_NAMES[name] for name in columns)
        return [header, *body, *[header] * bool(body)]

    columns = list(HEADER_NAMES)
    return {
        "2007.csv": generate_lines(columns, 500),
        "2008 a+b%.csv": generate_lines(columns[::-1], 200),
        "header_only.csv": generate_lines(columns, 0),
        "no_tails.csv": generate_lines(
            [name for name in columns if name != "tail_num"], 100
        ),
    }


def _maybe_corrupt(rng, line):
    return (
        rng.choice(["", line + ",", line[: len(line) // 2]])
        if rng.random() < 0.1
        else line
    )


def _random_cell(rng, seq, leg):
    def format_literal(value):
        if isinstance(value, int):
            return rng.choice(
                [*[f"{value}", f"{value}.0"] * 20, f"{value}.5", f"{value}0"]
            )
        return "nan" if value is None else f"'{value}'"

    value = (
        "{"
        + ", ".join(
            f"'{HEADER_NAMES[name]}': {format_literal(leg[name])}"
            for name in CELL_FIELDS
        )
        + "}"
    )
    row_key = f"{leg['year']}{leg['month'] or 0:02d}{leg['day'] or 0:02d}"
    qualifier = "".join(str(leg[name]) for name in INTRADAY_FLIGHT_KEY)
    return (
        seq,
        row_key,
        _maybe_corrupt(rng, qualifier),
        rng.choice([*[_maybe_corrupt(rng, value)] * 20, value + "\n", None]),
    )


def _random_airport(rng):
    code = rng.choice(CODES) if rng.random() < 0.5 else f"U{rng.randrange(100)}"
    coordinates = {"lat": rng.choice(LATITUDES), "long": rng.choice(LONGITUDES)}
    return (
        {"iata": code}
        | {name: rng.choice(TEXTS) for name in AIRPORT_ATTRIBUTES}
        | coordinates
    )


def _random_airport_file(rng):
    def format_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.3
            else text
        )

    records = (_random_airport(rng) for _ in range(120))
    lines = (
        ",".join(format_field(record[name] or "") for name in AIRPORT_COLUMNS)
        for record in records
    )
    return [AIRPORT_HEADER, *(_maybe_corrupt(rng, line) for line in lines)]


def _random_fix(rng, fix_id):
    line_key = {
        "file_name": rng.choice(["a.csv", "b.csv", "c.csv"]),
        "line_no": rng.choice([1, *range(110, 125)]),
    }
    return {"fix_id": fix_id} | line_key | _random_airport(rng)


def _put(rng, seq):
    timestamp = datetime(2007, 1, rng.choice([1, 2, 2, 5])) + timedelta(
        microseconds=rng.choice([0, 0, 1, -1])
    )
    qualifier = rng.choice([*["airport"] * 8, "city", "lat", "City", "remark"])
    return (
        seq,
        timestamp,
        rng.choice([*CODES[:-4], "NEW"]),
        qualifier,
        rng.choice(TEXTS[-5:]),
    )


def _random_request(rng, request_id):
    params_by_kind = {
        "airport": {
            "iata": rng.choice(CODES),
            "wanted": rng.choice(
                [
                    None,
                    [],
                    ["lat"],
                    ["city", "city", None],
                    ["City"],
                    [None],
                    ["long", "iata"],
                ]
            ),
        },
        "flights": {
            "date_prefix": rng.choice(
                [
                    "20070101",
                    "200701",
                    "200706",
                    "20070229",
                    "20080229",
                    "2007",
                    "200713",
                    "200701\n",
                    "09990101",
                    None,
                ]
            )
        },
        "route": {
            "origin": rng.choice([*CODES, "NEW"]),
            "dest": rng.choice([*CODES[12:], "NEW"]),
        },
    }
    kind = rng.choice([*params_by_kind, "route"])
    return {
        "request_id": request_id,
        "asked_at": datetime(2007, 1, 1 + request_id % 9),
        "kind": kind,
    } | params_by_kind[kind]


def _with_retries(rng, rows):
    return rows + rng.choices(rows[:20], k=len(rows) // 2)
