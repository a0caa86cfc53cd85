"""End-to-end tests of the warehouse CLI. The movie chart data is synthetic."""

from pathlib import Path

import pytest

from reelmart.cli import FAILED, FILE_SUMMARY_TABLE, TESTS_FAILED, main
from reelmart.incremental.attributes import GrowingDimension
from reelmart.ingest import upload
from reelmart.plans.marts import ACTOR
from reelmart.sources.warehouse import Warehouse
from tests.support import collect_sorted, update, write_tables

CHART_CSV = """\
Rank,Title,Year,Genres,Director,Cast,Country,Audience,Critics,Length,Language,Awards,Gross,Score
1,"Salt, Wind",1994,Drama|Noir,Ann Lee,Bo Chen|Cy Diaz,Norland,9.1,90,142,Norlish,0,58.3,80
2,Glass Orchard,1999,Drama,Ann Lee|Di Eng,Bo Chen,Norland,8.2,NULL,101,Norlish,3,1200,
3,Glass Orchard (dup),1999,Drama,Ann Lee,Bo Chen,Norland,8.0,,101,Norlish,3,1,
4,Cut Off,19
"""


def test_commands_build_validate_query_and_update_warehouse(spark, tmp_path, capsys):
    csv_path = tmp_path / "chart.csv"
    output_path = str(tmp_path / "result")
    csv_path.write_text(CHART_CSV, encoding="utf-8")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    assert (
        main(
            [
                "refresh",
                "--csv",
                str(csv_path),
                "--expected-movies",
                "2",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["load", "--csv", str(csv_path), *warehouse_args]) == 0
    assert "PARTIALLY_LOADED" in capsys.readouterr().out
    for command in (["stage"], ["marts"], ["snapshot", "--keep"]):
        assert main([*command, *warehouse_args]) == 0
    assert main(["test", *warehouse_args]) == TESTS_FAILED

    statement = """
        SELECT decade, sum(box_office_millions) AS takings
        FROM fact_movie_performance JOIN dim_time USING (time_id) GROUP BY decade"""
    assert main(["sql", statement, "--output", output_path, *warehouse_args]) == 0
    assert collect_sorted(spark.read.parquet(output_path)) == [(1990, 1258.3)]

    late_entry = update(1, 1, 9, "Late Entry", main_actors="Al Bo")
    tables_dir = write_tables(tmp_path / "tables", movie_updates=[late_entry])
    update_args = ["--updates", f"{tables_dir}/movie_updates.parquet"]
    assert main(["merge", "--bridges", "actor", *update_args, *warehouse_args]) == 0
    actors_df = GrowingDimension(Warehouse(spark, warehouse_args[1]), ACTOR).members()
    assert collect_sorted(actors_df) == [(1, "Bo Chen"), (2, "Cy Diaz"), (3, "Al Bo")]
    capsys.readouterr()
    assert (
        main(
            [
                "stream",
                "live_decade_report",
                "--inbox",
                f"{tables_dir}/movie_up*",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "|1990  |2     |1258.3" in capsys.readouterr().out

    for command, expected_output in [
        (
            ["correct", *update_args],
            "|dim_actors            |2          |1         |0           |3 ",
        ),
        (["report", "--names", "box_office_by_decade"], "|total_box_office|2        |"),
        (["rollback"], ""),
        (["publish", "--target", "from_cli"], "|dim_actors            |table|2 "),
        (["drift", "--csv", str(csv_path)], "|release_year       |2         |2 "),
    ]:
        assert (
            main([*command, *warehouse_args]) == 0
            and expected_output in capsys.readouterr().out
        )


def test_predefined_queries_run_by_name(spark, odd_dir, capsys):
    assert main(["query", "analytics.top_box_office", "--tables", odd_dir]) == 0
    assert main(["query", "inspection.total_records", "--tables", odd_dir]) == 0
    stdout = capsys.readouterr().out
    assert "Same Id" in stdout and "total_records" in stdout


def test_unknown_query_error_refers_to_help_listing(capsys):
    with pytest.raises(SystemExit):
        main(["query", "analytics.nothing", "--tables", "anywhere"])
    assert "query --help" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "graph.costar_distance\n    Each actor's degrees" in capsys.readouterr().out


def test_audit_and_load_results_are_persisted_for_every_file(
    spark, warehouse, tmp_path
):
    contents = {f"{i}.csv": CHART_CSV.encode() for i in range(110)}
    contents |= {"crlf.csv": CHART_CSV.replace("\n", "\r\n").encode(), "empty.csv": b""}
    contents |= {
        "no end.csv": CHART_CSV.strip().encode(),
        "deep/odd%20.gz": bytes(range(256)),
    }
    (source_dir := tmp_path / "source").joinpath("deep").mkdir(parents=True)
    for name, content in contents.items():
        (source_dir / name).write_bytes(content)
    warehouse_args = ["--warehouse", warehouse.root]
    assert (
        main(["upload", "--source", str(tmp_path / "absent"), *warehouse_args])
        == FAILED
    )
    assert main(["upload", "--source", str(source_dir), *warehouse_args]) == 0
    landing_dir = Path(upload.get_current_upload(warehouse).path(upload.FILES))
    assert {name: (landing_dir / name).read_bytes() for name in contents} == contents

    (landing_dir / "0.csv").write_text(CHART_CSV.splitlines(keepends=True)[0])
    (landing_dir / "1.csv").rename(landing_dir / "stray.csv")
    assert main(["audit", *warehouse_args]) == 0
    expected_failures = {
        "0.csv": "MISMATCH",
        "1.csv": "MISSING",
        "stray.csv": "UNLISTED",
    }
    statuses = dict(collect_sorted(warehouse.read(upload.OUTCOME), "name", "status"))
    assert statuses == dict.fromkeys(contents, "OK") | expected_failures

    assert main(["load", "--csv", f"{landing_dir}/*.csv", *warehouse_args]) == 0
    assert collect_sorted(warehouse.read(FILE_SUMMARY_TABLE), "rows_loaded") == [
        (0,),
        *[(3,)] * 111,
    ]


def test_backfills_only_selected_snapshot(spark, odd_dir, tmp_path, capsys):
    snapshot_args = [
        "--snapshots",
        f"{odd_dir}/movie_snapshots.parquet",
        "--only",
        "2025-02-19T06:00",
    ]
    assert (
        main(["backfill", *snapshot_args, "--warehouse", str(tmp_path / "warehouse")])
        == 0
    )
    assert capsys.readouterr().out.count("|2025-") == 1
