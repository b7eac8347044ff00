"""End-to-end CLI tests, from CSV files to query results. The fourth airport line is intentionally malformed."""

import pytest

from skyledger.cli import main
from tests.support import AIRPORT_HEADER, FLIGHT_HEADER, collect_sorted_rows

FILES = {
    "airports.csv": [
        AIRPORT_HEADER,
        "AAA,Alpha Field,Alphaville,CA,USA,34.50,-117.25",
        'BBB,"Beta, Regional",Betatown,NV,USA,36.08,-115.15',
        "1C2,Gamma County, Smith,Gamma,SC,USA,34.68,-81.64",
    ],
    "2007.csv": [
        FLIGHT_HEADER,
        "2007,1,2,WX,11,AAA,BBB,905,1010,T1,300,50",
        "2007,1,2,WX1,1,AAA,BBB,1,2,T2,300,70",
    ],
    "2008.csv": [FLIGHT_HEADER, "2008,4,30,WX,9,AAA,BBB,800,900,T1,300,60"],
    "fixes.csv": [
        f"fix_id,file_name,line_no,{AIRPORT_HEADER}",
        '1,airports.csv,4,1C2,"Gamma County, Smith",Gamma,SC,USA,34.68,-81.64',
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    for name, lines in FILES.items():
        (source_dir / name).write_text("\n".join(lines) + "\n")
    return str(source_dir)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    main(["load", source, root, "--fixes", f"{source}/fixes.csv"], spark)
    return root


def test_airport_flight_and_route_lookups(shown, loaded):
    assert shown("airport", loaded, "1C2", "airport") == [
        ["1C2", "Gamma County, Smith"]
    ]
    assert [row[-2] for row in shown("flights", loaded, "20070102")] == [
        "WX11AAABBB",
        "WX11AAABBB",
    ]
    assert [row[0] for row in shown("flights", loaded, "200804")] == ["20080430"]
    assert [row[2:5] for row in shown("route", loaded, "AAA", "BBB")] == [
        ["WX", "1", "2"],
        ["WX1", "2", "1"],
    ]


def test_load_without_fixes_reports_missing_airport(shown, source, tmp_path):
    assert sorted(shown("load", source, tmp_path)) == [
        ["airports", "3", "2", "false"],
        ["flight_days", "2", "2", "true"],
        ["flights", "3", "3", "true"],
        ["routes", "1", "1", "true"],
    ]


def test_export_keeps_latest_flight_on_id_collision(spark, shown, loaded, tmp_path):
    shown("export", loaded, tmp_path)
    airports, flights, routes = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("airports", "flights", "routes")
    )
    assert (airports.count(), flights.count(), routes.count()) == (18, 2, 3)
    assert '"TailNum":"T2"' in flights.filter("row_key = '20070102'").first().document


def test_source_files_can_be_inspected(shown, source):
    malformed_line = FILES["airports.csv"][3]
    assert shown("malformed", source, "flights") == []
    assert shown("malformed", source, "airports") == [
        ["airports.csv", "4", "8", "7", malformed_line]
    ]
    assert shown("lines", source, "airports.csv", 4) == [["4", malformed_line]]
    assert shown("search", source, "^2008,4,") == [
        ["2008.csv", "2", FILES["2008.csv"][1]]
    ]


def test_trial_resume_and_pickup_commands_load_flights(
    shown, source, warehouse, tmp_path
):
    assert len(shown("trial", source, tmp_path / "trial", "--records", 1)) == 2
    assert sorted(shown("resume", source, warehouse.root)) == [
        ["2007.csv", *"2020"],
        ["2008.csv", *"1010"],
    ]
    shown("pickup", source, warehouse.root)
    assert warehouse.table("flight_records").read().count() == 3


def test_query_command_writes_result_to_output_path(spark, shown, empty_dir, tmp_path):
    assert (
        shown("query", "source_counts", empty_dir, "--output", tmp_path / "counts")
        == []
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        (0,) * 6
    ]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["flights", "{loaded}", "2007"], "not a day"),
        (["route", "{loaded}/absent", "AAA", "BBB"], "No table"),
        (["query", "absent", "{loaded}"], "Unknown query"),
        (["load", "{source}", "{loaded}", "--files", "typo*.csv"], "No file"),
    ],
)
def test_invalid_arguments_are_reported_as_usage_errors(
    shown, capsys, source, loaded, arguments, complaint
):
    with pytest.raises(SystemExit):
        shown(
            *(argument.format(loaded=loaded, source=source) for argument in arguments)
        )
    assert complaint in capsys.readouterr().err
