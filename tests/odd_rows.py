"""Edge-case rows for every input table. All data, including the malformed lines, is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import LOADED_AT, make_raw_row, get_sample_dir, update, write_tables

LARGE_ID = 2**40
THREE_ACTORS = "Ann Lee|Bo Chen|Cy Diaz"
CHAINED_TITLES = ["abcdef", "ABCDEF", "abcdxy", "abzzxy", "é😀zzxy", "q", "rs"]

RAW_ROWS = [
    make_raw_row(None, None, None),
    make_raw_row(None, "Unranked", main_actors="Only Here"),
    *[
        make_raw_row(
            LARGE_ID,
            "Copied",
            genres="Drama",
            director="Ann Lee",
            main_actors=THREE_ACTORS,
        )
    ]
    * 3,
    make_raw_row(
        LARGE_ID,
        "Same Id",
        genres="drama|Noir",
        director="ann lee",
        box_office_millions=9000.0,
    ),
    make_raw_row(
        LARGE_ID,
        "Same Id Too",
        country="B|A| A",
        main_actors=THREE_ACTORS,
        box_office_millions=9000.0,
    ),
    make_raw_row(LARGE_ID + 1, "Tie", imdb_rating=None, country="A"),
    make_raw_row(
        LARGE_ID + 1, "Tie (dup)", imdb_rating=9.0, country="C|B", language="Zulu"
    ),
    make_raw_row(
        LARGE_ID + 1, " Tie (dup7) ", imdb_rating=9.0, country="C|B", language="Éwé"
    ),
    make_raw_row(LARGE_ID + 1, "Tie", imdb_rating=9.0, country="C|B", language="Zulu")
    | {"loaded_at": LOADED_AT - timedelta(minutes=5)},
    make_raw_row(
        -3, "   ", -1, genres="|", director=" ", main_actors=" | |", runtime_mins=-1
    ),
    make_raw_row(
        0, "", 0, director="Unknown", main_actors="Unknown|Ann Lee", oscars_won=-1
    ),
    make_raw_row(
        LARGE_ID + 2,
        "A (dup) B (dup2)(dup) (DUP)",
        9999,
        main_actors=f"{THREE_ACTORS}|Di Eng|Bo Chen",
    ),
    make_raw_row(
        LARGE_ID + 3,
        'Quote " comma , slash \\ \n break',
        genres="NULL",
        director="null",
    ),
    make_raw_row(
        LARGE_ID + 4,
        "Tabs",
        main_actors="Ann Lee\t|\u00a0Ann Lee|Lee, Ann|A. Lee|😀|\uffee",
    ),
    *(
        make_raw_row(LARGE_ID + 10 + i, title, 1950, director="Chain")
        for i, title in enumerate(CHAINED_TITLES)
    ),
]


def _make_snapshot_rows(day: int, *rows: dict) -> list[dict]:
    # 02:30 on 9 March falls in the DST gap of the test session's time zone.
    return [
        row | {"snapshot_at": datetime(2025, 3, day, 2, 30, 0, 250_000)} for row in rows
    ]


SNAPSHOTS = [
    *_make_snapshot_rows(
        6, make_raw_row(5, "Returns"), make_raw_row(9, "Climbs", genres="A")
    ),
    *_make_snapshot_rows(7, make_raw_row(None, "Nothing Is Left Of This Load")),
    *_make_snapshot_rows(
        8,
        make_raw_row(5, "Returns"),
        make_raw_row(5, "Returns"),
        make_raw_row(LARGE_ID, "Climbs", genres="A"),
    ),
    *_make_snapshot_rows(
        9, make_raw_row(5, "Returns (dup)"), make_raw_row(5, "Climbs", imdb_rating=11.0)
    ),
]

UPDATES = [
    *[
        update(
            LARGE_ID,
            3,
            7,
            "Copied",
            main_actors="New Face|New Face| Ann Lee",
            genres="Fresh",
        )
    ]
    * 2,
    update(
        LARGE_ID + 1,
        2,
        8,
        "Copied",
        main_actors="Too Old",
        loaded_at=datetime(2025, 4, 1),
    ),
    update(LARGE_ID + 2, 5, None, "Tie (dup)", is_deleted=True),
    update(LARGE_ID + 3, 4, 1, "Tie", loaded_at=datetime(2025, 4, 1)),
    update(LARGE_ID + 4, 6, None, "Same Id", imdb_rating=9.5),
    update(
        LARGE_ID + 6, 7, 2 * LARGE_ID, "Brand New", year=1890, box_office_millions=1e-12
    ),
    update(LARGE_ID + 5, 7, 3, "Brand New", year=1890, is_deleted=True),
    update(
        LARGE_ID + 7,
        8,
        4,
        None,
        rotten_tomatoes_pct=101,
        changed_at=datetime(2025, 3, 9, 2, 59),
    ),
    update(
        LARGE_ID + 8,
        9,
        4,
        "Never Existed",
        is_deleted=True,
        loaded_at=datetime(2025, 3, 2, 10),
    ),
]

VALID_LINE = '1, " A, ""B"" " ,1999.5,NULL,"null",Null,"",.5e1,-0.5,1.,x"y\\,+7,1E2,'
LINES = [
    (LARGE_ID, 1, VALID_LINE),
    (LARGE_ID, 2, VALID_LINE),
    (LARGE_ID, 3, VALID_LINE),
    (LARGE_ID, 4, ""),
    (LARGE_ID, 5, '1,"Open,2000,,,,,,,,,,,'),
    (LARGE_ID, 6, '1,"Closed"early,2000,,,,,,,,,,,'),
    (LARGE_ID, 7, f"1,{'é' * 501},NaN,,,,,,,,,,,"),
    (LARGE_ID, 8, "9223372036854775808,Too Big,2000,,,,,,,,,,,"),
    (LARGE_ID, 9, "1,Endless,2000,,,,,1e999,,,,,,"),
    (LARGE_ID + 1, 1, "only a header"),
    (LARGE_ID + 2, 7, "no header"),
    (LARGE_ID + 4, 1, "a copy under another header"),
    (LARGE_ID + 4, 7, "no header"),
    (LARGE_ID + 5, 8, "no header"),
]

FILES = [
    (LARGE_ID, "raw/unverified.csv", None, LOADED_AT),
    (LARGE_ID + 1, "raw/folder/", 0, LOADED_AT),
    (LARGE_ID + 3, "raw/missing.csv", 10, LOADED_AT),
]


def write_sample_with_edge_cases(data_dir: Path) -> str:
    """Write the smallest sample tables with the edge-case rows appended and return the directory."""
    edge_cases = {
        "movies_raw": RAW_ROWS,
        "movie_snapshots": SNAPSHOTS,
        "movie_updates": UPDATES,
        "landing_lines": LINES,
        "landing_files": FILES,
    }
    sample_tables = {
        name: pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        for name in edge_cases
    }
    return write_tables(
        data_dir,
        **{
            name: sample_tables[name].to_pylist() + edge_cases[name]
            for name in edge_cases
        },
    )
