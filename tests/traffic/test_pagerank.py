from reelmart.graph.pagerank import pagerank
from tests.support import collect_sorted
from tests.test_graph import assert_solves_pagerank
from tests.traffic.support import costar_links, run_and_measure_shuffle


def test_pagerank_limits_shuffle_size_and_converges_for_any_block_size(
    spark, monkeypatch
):
    edges_df = costar_links(spark, 2000)
    scores, shuffle_bytes = run_and_measure_shuffle(spark, lambda: pagerank(edges_df))
    assert shuffle_bytes < 100 * edges_df.count()
    assert_solves_pagerank(scores, collect_sorted(edges_df))

    monkeypatch.setattr(
        "reelmart.graph.blocks.MOST_LINKS_PER_BLOCK", edges_df.count() // 3 + 1
    )
    assert_solves_pagerank(collect_sorted(pagerank(edges_df)), collect_sorted(edges_df))
