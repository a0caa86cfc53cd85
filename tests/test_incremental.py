import pytest

from reelmart.incremental import queries
from reelmart.incremental.attributes import GrowingDimension, IncrementalBridge
from reelmart.incremental.catalogue import Catalogue
from reelmart.incremental.decade_report import DecadeReport
from reelmart.plans.marts import ACTOR, DIRECTOR, compute_performance_measures
from tests.support import make_raw_row, create_df, collect_sorted, update


def create_catalogue(warehouse, *rows):
    return Catalogue(warehouse).create_if_absent(
        create_df(warehouse.spark, rows, "movies_raw")
    )


def merge(warehouse, *updates):
    return Catalogue(warehouse).merge(
        create_df(warehouse.spark, updates, "movie_updates")
    )


def test_only_newer_updates_overwrite_or_restore_rows(warehouse):
    catalogue = create_catalogue(
        warehouse,
        make_raw_row(1, "A", genres="Old"),
        make_raw_row(2, "B"),
        make_raw_row(3, "C"),
    )
    columns = ("movie_title", "movie_id", "genres_raw", "update_id")
    merge(
        warehouse,
        update(10, 5, 9, "A (dup)"),
        update(11, 5, None, "B", is_deleted=True),
    )
    merge(
        warehouse, update(12, 4, 7, "A"), update(9, 5, 7, "B"), update(13, 9, None, "C")
    )
    assert collect_sorted(catalogue.movies(), *columns) == [
        ("A", 9, None, 10),
        ("C", 3, None, None),
    ]

    restore_update = update(12, 5, 8, "B")
    merge(warehouse, restore_update)
    assert catalogue.table.changes(merge(warehouse, restore_update)).isEmpty()
    assert collect_sorted(create_catalogue(warehouse).movies(), "movie_id") == [
        (3,),
        (8,),
        (9,),
    ]


def test_incremental_bridge_matches_full_rebuild_with_stable_surrogate_keys(warehouse):
    catalogue = create_catalogue(
        warehouse,
        make_raw_row(1, "Moves", main_actors="M|M|Z"),
        make_raw_row(1, "Stays", main_actors="M"),
    )
    actor_dim = GrowingDimension(warehouse, ACTOR)
    bridge = IncrementalBridge(warehouse, actor_dim)
    bridge.catch_up(catalogue)

    merge(warehouse, update(1, 1, 2, "Moves", main_actors="M|B|A|A"))
    bridge.catch_up(catalogue)
    bridge.catch_up(catalogue)
    assert collect_sorted(actor_dim.members()) == [
        (1, "M"),
        (2, "Z"),
        (3, "A"),
        (4, "B"),
    ]
    assert collect_sorted(bridge.changes(1)) == [
        (1, 1, "M", 3, 1),
        (1, 2, "Z", 1, 0),
        (2, 1, "M", 0, 1),
        (2, 3, "A", 0, 2),
        (2, 4, "B", 0, 1),
    ]

    merge(warehouse, update(2, 2, None, "Stays", is_deleted=True))
    merge(warehouse, update(3, 3, 1, "Back", main_actors="Z|C"))
    bridge.catch_up(catalogue)
    assert collect_sorted(actor_dim.added(3)) == [(5, "C")]
    assert collect_sorted(bridge.links(), "movie_id", "actor_name") == collect_sorted(
        ACTOR.mentions(catalogue.movies(), "movie_id")
    )


def test_incremental_fact_matches_full_rebuild(spark, odd_dir):
    rebuilt_df = compute_performance_measures(
        queries.merge_movie_updates(spark, odd_dir)
    )
    incremental_df = queries.incremental_fact(spark, odd_dir)
    assert incremental_df.dtypes == rebuilt_df.dtypes and collect_sorted(
        incremental_df
    ) == collect_sorted(rebuilt_df)


def test_incremental_bridge_rejects_case_insensitive_dimension(warehouse):
    with pytest.raises(ValueError, match="ignores case"):
        IncrementalBridge(warehouse, GrowingDimension(warehouse, DIRECTOR))


def test_updates_and_deletes_are_retracted_exactly_from_decade_totals(warehouse):
    catalogue = create_catalogue(
        warehouse,
        make_raw_row(
            1, "Huge", box_office_millions=1e300, imdb_rating=7.1, oscars_won=2
        ),
        make_raw_row(2, "Large", box_office_millions=123456789.1),
        make_raw_row(3, "Small", box_office_millions=0.1),
        make_raw_row(4, "Alone", 1955, box_office_millions=3.0),
    )
    report = DecadeReport(warehouse)
    report.catch_up(catalogue)
    merge(
        warehouse, update(1, 1, 1, "Huge"), update(2, 1, None, "Large", is_deleted=True)
    )
    merge(warehouse, update(3, 1, None, "Alone", year=1955, is_deleted=True))
    report.catch_up(catalogue)
    report.catch_up(catalogue)
    assert collect_sorted(report.read()) == [(2000, 2, 0.1, None, 0)]


def test_new_full_load_resets_incremental_state(spark, warehouse):
    for title in ("First", "Second"):
        raw_df = warehouse.replace(
            "movies_raw", create_df(spark, [make_raw_row(1, title)], "movies_raw")
        )
        catalogue = Catalogue(warehouse).create_if_absent(raw_df)
        merge(warehouse, update(1, 1, 2, f"After {title}"))
        assert collect_sorted(catalogue.movies(), "movie_title") == [
            (f"After {title}",),
            (title,),
        ]
