"""Tests for the parameters and stored results of the audits and data quality checks."""

from skyledger.plans.audit.keys import (
    compare_candidate_keys,
    find_consecutive_key_runs,
    find_duplicate_keys,
)
from skyledger.plans.audit.store_diff import audit_store
from skyledger.plans.quality.plausibility import find_overlapping_flights
from skyledger.plans.quality.profile import profile_columns
from skyledger.plans.quality.rules import validate_and_split_records
from tests.support import make_df, make_legs, collect_sorted_rows


def test_key_runs_require_adjacent_rows_but_duplicates_do_not(spark):
    legs = make_legs(
        spark,
        *({"tail_num": tail_num} for tail_num in ["A", "A", None, None, "B", "A"]),
    )
    assert collect_sorted_rows(find_consecutive_key_runs(legs, ["tail_num"])) == [
        (1, 2, "A", 2),
        (3, 4, None, 2),
        (5, 5, "B", 1),
        (6, 6, "A", 1),
    ]
    assert collect_sorted_rows(find_duplicate_keys(legs, ["tail_num"])) == [
        (1, 6, "A", 3),
        (3, 4, None, 2),
    ]


def test_candidate_keys_need_not_be_nested_or_distinct(spark):
    legs = make_legs(spark, {}, {"origin": None}, {"origin": None, "dest": "CCC"})
    candidates = {
        "from": ["origin"],
        "to": ["dest"],
        "pair": ["origin", "dest"],
        "reversed": ["dest", "origin"],
    }
    assert collect_sorted_rows(compare_candidate_keys(legs, candidates)) == [
        ("from", 2, 1, 1, 2, False),
        ("pair", 3, 0, 0, 1, True),
        ("reversed", 3, 0, 0, 1, True),
        ("to", 2, 1, 1, 2, False),
    ]


def test_audit_stores_keys_of_mismatched_cells(spark, warehouse):
    def make_cell(flight_num, distance):
        fields = f"'FlightNum': {flight_num}, 'Origin': 'AAA', 'Dest': 'BBB', 'TailNum': 'T1', 'Distance': {distance}"
        return (
            flight_num,
            "20070101",
            f"WX{flight_num}AAABBB",
            f"{{'DepTime': 900.0, 'ArrTime': nan, {fields}}}",
        )

    legs = make_legs(
        spark,
        *({"flight_num": flight_num, "arr_time": None} for flight_num in (1, 2, 3)),
    )
    cells = make_df(
        spark, "flight_cells", [make_cell(2, 300), make_cell(3, 301), make_cell(4, 300)]
    )
    assert collect_sorted_rows(audit_store(legs, cells, warehouse)) == [
        ("20070101", 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(
        warehouse.table("cell_differences").read(), "qualifier", "status"
    ) == [
        ("WX1AAABBB", "missing"),
        ("WX3AAABBB", "different"),
        ("WX4AAABBB", "extra"),
    ]


def test_each_record_is_stored_once_as_valid_or_with_all_rejection_reasons(
    spark, warehouse
):
    null_fields = {"dep_time": None, "tail_num": None, "air_time": None}
    legs = make_legs(
        spark,
        {},
        null_fields,
        {"origin": "aaa", "arr_time": 1260, "day": None},
        null_fields | {"distance": 0},
    )
    assert collect_sorted_rows(
        validate_and_split_records(legs, warehouse).read(), "seq", "reasons"
    ) == [
        (3, ("bad_date", "bad_clock", "bad_code")),
        (4, ("bad_measure",)),
    ]
    assert collect_sorted_rows(
        warehouse.table("sound_records").read()
    ) == collect_sorted_rows(legs.filter("seq <= 2"))


def test_profile_compares_numbers_numerically_and_strings_lexicographically(spark):
    df = make_df(
        spark, "number int, text string, blank int", [(9, "9"), (10, "10"), ()]
    )
    assert collect_sorted_rows(profile_columns(df, df.columns)) == [
        ("blank", 3, 0, None, None, None, None),
        ("number", 1, 2, "9", "10", "9", 1),
        ("text", 1, 2, "10", "9", "10", 1),
    ]


def test_overlaps_span_midnight_and_exclude_back_to_back_flights(spark):
    schedules = [
        (1, 2300, 100),
        (2, 30, 200),
        (2, 200, 300),
        (2, 200, 200),
        (2, 45, 45),
    ]
    flights = (
        dict(zip(["day", "dep_time", "arr_time"], schedule), flight_num=n)
        for n, schedule in enumerate(schedules)
    )
    assert collect_sorted_rows(
        find_overlapping_flights(make_legs(spark, *flights)), "seq", "n_overlaps"
    ) == [(1, 2), (2, 2), (5, 2)]
