"""Tests for landing and loading. The malformed lines and edge-case strings are synthetic."""

import logging
import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reelmart.ingest import csv_files, landing, loading, queries
from reelmart.ingest.audit import audit_delivery
from reelmart.session import changed_settings
from reelmart.sources.schemas import DATA_COLUMNS, DATA_FIELDS, SCHEMAS, TEXT_LIMITS
from reelmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_raw_row, create_df, collect_sorted

VALID_NUMBERS = [
    *(
        "",
        "NULL",
        '"null"',
        "7",
        " -007 ",
        '"+12"',
        "8.5",
        "-8.5",
        ".5",
        "5.",
        "25e-1",
        "1E3",
    ),
    *(
        "0." + "4" + "9" * 60,
        "0e999999",
        "1e-999999999",
        "0" * 60 + "1",
        "1" + "0" * 50 + "e-49",
    ),
    *("9223372036854775807", "9223372036854775807.4", "-9223372036854775808.4"),
]
INVALID_NUMBERS = [
    *(
        "NaN",
        "Infinity",
        "8.5d",
        "Null",
        "0x10",
        "1_0",
        "٣",
        ".",
        "e5",
        "1e",
        "--1",
        "\t1",
        '" 1"',
    ),
    *("9223372036854775807.5", "1e19", "1e400"),
]
VALID_TEXTS = [
    "",
    '""',
    "Null",
    " a b ",
    '" a, b "',
    '"a""b"',
    '""""',
    'a"b\\',
    "\ta\t",
    "😀" * 200,
]
INVALID_TEXTS = [
    '"',
    '"a',
    '"a"b',
    '"a" "b"',
    "a,b",
    '"a""',
    "😀" * 201,
    "x" * 501,
    '"' + '""' * 9000,
]


def reference_split_line(line: str) -> list[str] | None:
    """Split a CSV line character by character, returning None if its quoting is malformed."""
    fields, remaining = [], line + ","
    while remaining:
        remaining = remaining.lstrip(" ")
        if remaining.startswith('"'):
            pos = 1
            while remaining[pos : pos + 1] != '"' or remaining[pos : pos + 2] == '""':
                if pos >= len(remaining):
                    return None
                pos += 2 if remaining[pos] == '"' else 1
            padding, _, tail = remaining[pos + 1 :].partition(",")
            if padding.strip(" "):
                return None
            fields.append(remaining[1:pos].replace('""', '"'))
        else:
            field, _, tail = remaining.partition(",")
            fields.append(field.rstrip(" "))
        remaining = tail
    return fields


def reference_parse_line(line: str) -> tuple:
    """Return the 14 parsed values, or the reason and column of the first error."""
    fields = reference_split_line(line)
    if fields is None or len(fields) != len(DATA_FIELDS):
        return "bad_shape", None
    values = []
    for text, field in zip(fields, DATA_FIELDS, strict=True):
        if text in ("", "NULL", "null"):
            values.append(None)
        elif field.name in TEXT_LIMITS:
            if len(text) > TEXT_LIMITS[field.name]:
                return "too_long", field.name
            values.append(text)
        else:
            is_number = re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
            )
            if not is_number or math.isinf(float(text)):
                return "bad_number", field.name
            if field.dataType.simpleString() == "double":
                values.append(float(text))
            elif (
                -(2**63)
                <= (rounded := int(Decimal(text).to_integral_value(ROUND_HALF_UP)))
                < 2**63
            ):
                values.append(rounded)
            else:
                return "bad_number", field.name
    return tuple(values)


def random_line(rng: random.Random) -> str:
    def random_field(name: str) -> str:
        valid, invalid = (
            (VALID_TEXTS, INVALID_TEXTS)
            if name in TEXT_LIMITS
            else (VALID_NUMBERS, INVALID_NUMBERS)
        )
        return rng.choice(invalid if rng.random() < 0.06 else valid)

    return ",".join(map(random_field, DATA_COLUMNS))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_lines_matches_reference_parser(spark, ansi):
    rng = random.Random(7)
    lines = [(1, line_no, random_line(rng)) for line_no in range(2, 1500)]
    expected = [(line_no, *reference_parse_line(line)) for _, line_no, line in lines]
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = loading.parse_lines(create_df(spark, lines, "landing_lines"))
        valid_rows = collect_sorted(
            loading.select_valid_rows(parsed_df), "line_no", *DATA_COLUMNS
        )
        rejected_rows = collect_sorted(
            loading.select_rejected_lines(parsed_df), "line_no", "reason", "column_name"
        )
    assert valid_rows == [row for row in expected if len(row) > 3]
    assert rejected_rows == [row for row in expected if len(row) == 3]
    assert len(valid_rows) > 300 and {row[1] for row in rejected_rows} == {
        "bad_shape",
        "bad_number",
        "too_long",
    }


def test_reload_overwrites_existing_rows(spark, warehouse):
    lines_df = create_df(
        spark, [(1, 1, "header"), (1, 2, "1,A,2000" + "," * 11)], "landing_lines"
    )
    assert loading.reload_raw_table(lines_df, warehouse) == 1
    assert loading.reload_raw_table(lines_df, warehouse) == 1
    assert loading.reload_raw_table(lines_df.filter("line_no = 1"), warehouse) == 0
    assert warehouse.read(loading.RAW_TABLE).schema == SCHEMAS["movies_raw"]


def test_missing_raw_table_is_created_empty_with_declared_schema(warehouse):
    warehouse.create_if_absent(loading.RAW_TABLE, SCHEMAS[loading.RAW_TABLE])
    raw_df = warehouse.read(loading.RAW_TABLE)
    assert raw_df.isEmpty() and ", ".join(map(" ".join, raw_df.dtypes)) == (
        "rank bigint, title string, year bigint, genres string, director string, "
        "main_actors string, country string, imdb_rating double, rotten_tomatoes_pct bigint, "
        "runtime_mins bigint, language string, oscars_won bigint, box_office_millions double, "
        "metacritic_score bigint, loaded_at timestamp_ntz"
    )


def test_delivery_lands_as_plain_csv_with_data_lines_unchanged(spark, warehouse):
    data_lines = ["", "\ufeffmarked", ' "a,b" ,\t\x00\u2028, ', "1,A,2000" + "," * 11]
    lines = [
        (-1, 1, data_lines[-1]),
        *((2**40, line_no, line) for line_no, line in enumerate(data_lines, 2)),
    ]
    landing.land_delivery(
        create_df(spark, [(5, 5, "yesterday")], "landing_lines"), warehouse
    )
    delivery_df = create_df(spark, lines, "landing_lines").repartition(2)
    assert landing.land_delivery(delivery_df, warehouse) == 5

    files = list(Path(warehouse.path(landing.DELIVERY_PATH)).glob("*.csv"))
    assert len(files) == 2 and all(
        file.read_bytes().startswith(b"rank,title,") for file in files
    )
    landed_df = csv_files.read_csv_lines(spark, warehouse.path(landing.DELIVERY_PATH))
    assert collect_sorted(landed_df.filter(loading.is_data_line()), "line") == sorted(
        zip(data_lines)
    )
    assert collect_sorted(loading.build_raw_rows(landed_df), "title") == [("A",)]

    scanned_df = landing.read_delivery(warehouse)
    assert {Path(file).name for file in scanned_df.inputFiles()} == {
        file.name for file in files
    }
    assert collect_sorted(scanned_df.filter(loading.is_data_line()), "line") == sorted(
        zip(data_lines)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "large.csv": [f"line {n}" if n % 7 else "" for n in range(900)],
        "a b.csv": ["é"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = csv_files.read_csv_lines(spark, str(tmp_path))
    files_df = csv_files.list_csv_files(spark, str(tmp_path))

    actual = collect_sorted(
        lines.join(files_df, "file_id"), "object_key", "line_no", "line"
    )
    assert_same_rows(
        [(key.rpartition("/")[2], line_no, line) for key, line_no, line in actual],
        [
            (name, *line)
            for name, file_lines in lines_by_file.items()
            for line in enumerate(file_lines, 1)
        ],
    )
    audit_df = audit_delivery(files_df, lines)
    assert collect_sorted(audit_df, "data_lines", "status") == [(0, "OK"), (899, "OK")]


def test_snapshot_round_trip_preserves_values(spark, warehouse):
    rng = random.Random(3)
    tokens = [*',"\\ \t\n\r#a\x00\ufeff\u2028😀', "\r\n", '""', "NULL"]
    titles = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2000)]
    rows = [
        make_raw_row(
            index - 2**63,
            title,
            genres=title[::-1],
            imdb_rating=rng.random() * 10.0 ** (index % 40),
        )
        for index, title in enumerate(titles)
    ]
    raw_df = create_df(
        spark, [*rows, *[make_raw_row(None, None, None)] * 2], "movies_raw"
    )
    result = landing.land_snapshot(raw_df, warehouse)
    assert result.complete and result.landed_rows == 2002 and result.landed_bytes > 0
    assert collect_sorted(landing.read_snapshot(spark, result.location)) == [
        tuple(None if value in ("", "NULL") else value for value in row)
        for row in collect_sorted(raw_df, *DATA_COLUMNS)
    ]


def test_snapshot_can_be_loaded_as_delivery(spark, warehouse):
    raw_df = create_df(
        spark, [make_raw_row(1, ' A, "B" \\', box_office_millions=1.5e10)], "movies_raw"
    )
    lines_df = csv_files.read_csv_lines(
        spark, landing.land_snapshot(raw_df, warehouse).location
    )
    assert collect_sorted(
        loading.build_raw_rows(lines_df), *DATA_COLUMNS
    ) == collect_sorted(raw_df, *DATA_COLUMNS)


def test_retained_snapshot_is_not_overwritten(spark, warehouse):
    old_df, new_df = (
        create_df(spark, [make_raw_row(1, title)], "movies_raw")
        for title in ("Old", "New")
    )
    run_time = datetime(2025, 3, 20, 6, 1, 17)
    retained = landing.land_snapshot(old_df, warehouse, run_time, keep=True)
    landing.land_snapshot(old_df, warehouse)
    current = landing.land_snapshot(new_df, warehouse)
    with pytest.raises(AnalysisException, match="already exists"):
        landing.land_snapshot(new_df, warehouse, run_time, keep=True)

    assert retained.location == f"{current.location}_20250320_060117"
    assert collect_sorted(landing.read_snapshot(spark, retained.location), "title") == [
        ("Old",)
    ]
    assert collect_sorted(landing.read_snapshot(spark, current.location), "title") == [
        ("New",)
    ]


def test_row_count_mismatch_logs_warning_without_raising(
    spark, warehouse, monkeypatch, caplog
):
    monkeypatch.setattr(landing, "read_snapshot", lambda *_: spark.range(0))
    with caplog.at_level(logging.WARNING):
        result = landing.land_snapshot(
            create_df(spark, [make_raw_row(1, "A")], "movies_raw"), warehouse
        )
    assert not result.complete and "row counts differ" in caplog.text


def test_missing_source_or_destination_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="No warehouse folder"):
        Warehouse(spark, "")
    with pytest.raises(ValueError, match="No source folder"):
        queries.land_snapshot(spark, "")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.land_snapshot(spark, str(tmp_path))
