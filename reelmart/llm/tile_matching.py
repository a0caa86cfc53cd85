"""Per-task kernels of the Jaccard join. Each processes a cell: one or two bounded-size tiles."""

import numpy as np
import pyarrow as pa

from reelmart.llm import arrays
from reelmart.llm.parity_sketch import (
    Sets,
    SimilarityConfig,
    passes_hamming_filter,
    compute_intersection_sizes,
    build_shingle_sets,
)

FOREST_SCHEMA = "src long, dst long, links long"
SLACK_SCHEMA = "vertex long, core long, copies long, slack long"


def screen(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Return the rows in at least one new candidate pair that passes the sketch filter."""
    return cell.take(np.union1d(*_find_candidate_pairs(similarity, cell)))


def verify(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return `FOREST_SCHEMA` rows.

    Each matched set gets its component root within this cell and the number of rows it matches.
    """
    left, right = _find_candidate_pairs(similarity, cell)
    sets = build_shingle_sets(cell["text"].combine_chunks(), similarity.words)
    overlap = compute_intersection_sizes(sets, left, right)
    is_match = 100 * overlap >= similarity.percent * (
        sets.sizes[left] + sets.sizes[right] - overlap
    )
    left, right = left[is_match], right[is_match]

    vertex = cell["vertex"].to_numpy()
    copies = cell["copies"].to_numpy()
    links = np.zeros(len(vertex), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    linked = links > 0
    roots = _find_component_roots(len(vertex), left, right)
    return pa.table(
        {"src": vertex[linked], "dst": vertex[roots[linked]], "links": links[linked]}
    )


def measure_slack(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Return `SLACK_SCHEMA` rows for one tile of a large candidate group.

    The cell also contains all of the group's voters, the rows that determine its consensus set.
    """
    sets = build_shingle_sets(cell["text"].combine_chunks(), similarity.words)
    slack = compute_consensus_slack(
        sets, np.flatnonzero(cell["votes"].to_numpy()), similarity
    )
    slack_table = pa.table(
        {
            "vertex": cell["vertex"],
            "core": cell["leader"],
            "copies": cell["copies"],
            "slack": slack,
        }
    )
    return slack_table.filter(cell["tile"].to_numpy() == cell["low"].to_numpy())


def compute_consensus_slack(
    sets: Sets, voter_indices: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute each set's slack. Two sets are guaranteed to match if their slacks sum to >= 0.

    The consensus contains the shingles found in a majority of the voter sets. The intersection of
    two sets is at least the consensus minus the shingles either is missing, and their union is at
    most the consensus plus the extra shingles of either. These bounds hold for any consensus, so
    a poor choice of voters proves fewer matches but never causes a false positive.
    """
    shingles, votes = np.unique(sets.take(voter_indices).hashes, return_counts=True)
    consensus = shingles[2 * votes > len(voter_indices)]
    overlap = arrays.row_sums(np.isin(sets.hashes, consensus), sets.bounds)
    penalty = 100 * (len(consensus) - overlap) + similarity.percent * (
        sets.sizes - overlap
    )
    return (100 - similarity.percent) * len(consensus) - 2 * penalty


def _find_candidate_pairs(
    similarity: SimilarityConfig, cell: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs that pass the Hamming filter and aren't handled elsewhere."""
    tile = cell["tile"].to_numpy()
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    if low == high:
        left, right = np.triu_indices(len(tile), 1)
    else:
        left, right = np.nonzero((tile == low)[:, None] & (tile == high))
    core = cell["core"].fill_null(-1).to_numpy()
    is_unresolved = (core[left] < 0) | (core[left] != core[right])
    left = left[is_unresolved]
    right = right[is_unresolved]

    sketches = cell["parity"].combine_chunks()
    sizes = cell["n_shingles"].to_numpy()
    is_close = passes_hamming_filter(sketches, sizes, left, right, similarity)
    left, right = left[is_close], right[is_close]

    earlier = cell["earlier"].combine_chunks()
    earlier_sets = Sets(
        earlier.flatten().to_numpy(),
        arrays.lengths_to_offsets(earlier.value_lengths().to_numpy()),
    )
    is_new = compute_intersection_sizes(earlier_sets, left, right) == 0
    return left[is_new], right[is_new]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small graph."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
