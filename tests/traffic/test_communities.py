from reelmart.graph.communities import find_communities
from tests.support import collect_sorted
from tests.traffic.support import costar_links, run_and_measure_shuffle


def test_iterations_do_not_shuffle_edges_and_labels_are_independent_of_block_size(
    spark, monkeypatch
):
    edges_df = costar_links(spark, 2000)
    labels, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: find_communities(edges_df)
    )
    assert shuffle_bytes < 60 * edges_df.count()

    monkeypatch.setattr(
        "reelmart.graph.blocks.MOST_LINKS_PER_BLOCK", edges_df.count() // 3 + 1
    )
    assert collect_sorted(find_communities(edges_df)) == labels
