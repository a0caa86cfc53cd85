"""Weighted PageRank on an undirected graph, with a guaranteed relative error bound.

An undirected graph's transition matrix has real eigenvalues, so the power iteration can use
Chebyshev acceleration (Golub and Varga, 1961). At damping 0.85 the error then shrinks by a factor
of 0.56 instead of 0.85 per iteration, which saves more than two thirds of the shuffles.

Each vertex sends only the delta of its contribution, in single precision, and updates its own score
by the same rounded amount. Sums and residuals thus keep double precision at half the shuffle size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.graph.blocks import (
    ColumnArrays,
    Inbox,
    EdgeBlocks,
    Message,
    collect_max_metrics,
    send_to_neighbours,
)
from reelmart.sources.scratch import Scratch, spill

CHECKPOINT_INTERVAL = 6
MAX_ITERATIONS = 600
# Extra residual allowed for a vertex per unit of edge weight; see `_error_factors`.
HUB_TOLERANCE_FACTOR = 0.02


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return (vertex, degree, score) for materialized symmetric edges with a self-loop per vertex.

    A score is `1 - damping` plus `damping` times the neighbours' contributions, each proportional
    to edge weight. Every score has a relative error of at most `tolerance`.
    """
    with Scratch(edges.sparkSession) as scratch, EdgeBlocks(edges) as blocks:
        mean_strength = max(blocks.total_weight / max(blocks.vertex_count, 1), 1)
        state = blocks.exchange(
            partial(_init_state, damping, mean_strength), None, "vertices"
        )
        weights = _chebyshev_weights(damping)
        for _ in range(MAX_ITERATIONS // CHECKPOINT_INTERVAL):
            next_state = blocks.exchange(
                _resume_from_state, state.filter("kind = 'state'"), "routes"
            )
            for weight in islice(weights, CHECKPOINT_INTERVAL):
                step = partial(_step, damping, weight)
                next_state = blocks.exchange(
                    step, next_state, "vertices", "routes", "links"
                )
            next_state = scratch.spill(next_state.filter("kind != 'changes'"))
            scratch.release(state)
            state = next_state
            error = collect_max_metrics(state, "error")
            if error["residual"] * error["spread"] <= tolerance / (1 + tolerance):
                final_state = state.filter("kind = 'state'")
                schema = "vertex bigint, degree bigint, score double"
                return spill(
                    blocks.rows(
                        partial(_to_score_table, damping),
                        schema,
                        final_state,
                        "vertices",
                    )
                )
    raise RuntimeError(
        f"PageRank is not within {tolerance} after {MAX_ITERATIONS} steps"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _init_state(
    damping: float, mean_strength: float, block: int, inbox: Inbox
) -> Iterator[Message]:
    """Initialize `sent` (score per unit of edge weight), `change` (its next delta) and `inflow`.

    Scores roughly follow weighted degree, so using it as the initial guess saves a few iterations.
    """
    strength = inbox["vertices"][block]["strength"]
    initial_scores = 1 - damping + damping * strength / mean_strength
    change = (initial_scores / np.maximum(strength, 1)).astype(np.float32)
    zeros = np.zeros(len(initial_scores))
    yield block, "state", {"sent": zeros, "change": change, "inflow": zeros}


def _resume_from_state(block: int, inbox: Inbox) -> Iterator[Message]:
    return _propagate_changes(block, inbox, inbox["state"][block])


def _propagate_changes(
    block: int, inbox: Inbox, state: ColumnArrays
) -> Iterator[Message]:
    yield block, "state", state
    yield from send_to_neighbours(inbox, "changes", change=state["change"])


def _step(damping: float, weight: float, block: int, inbox: Inbox) -> Iterator[Message]:
    state = inbox["state"][block]
    strength = inbox["vertices"][block]["strength"]
    inflow = state["inflow"].copy()
    for source_block, edges in inbox["links"].items():
        changes = inbox["changes"][source_block]["change"].astype(np.float64)
        np.add.at(inflow, edges["target"], changes[edges["source"]] * edges["weight"])
    scale = np.maximum(strength, 1)
    sent = state["sent"] + state["change"]
    previous = state["sent"] * scale
    current = sent * scale
    power_step = 1 - damping + damping * inflow
    change = ((previous + weight * (power_step - previous)) / scale - sent).astype(
        np.float32
    )
    yield block, "error", _error_factors(
        damping, current, power_step - current, strength
    )
    yield from _propagate_changes(
        block, inbox, {"sent": sent, "change": change, "inflow": inflow}
    )


def _error_factors(
    damping: float, scores: np.ndarray, residuals: np.ndarray, strength: np.ndarray
) -> ColumnArrays:
    """Return two maxima whose product bounds the relative error of the scores.

    Residuals within c(1 - damping)(1 + h * strength) imply errors within c(score + h * strength),
    for any h. A positive h avoids requiring more than double precision for hub vertices.
    """
    hub_tolerance = HUB_TOLERANCE_FACTOR * strength
    return {
        "residual": np.max(abs(residuals) / (1 + hub_tolerance), keepdims=True)
        / (1 - damping),
        "spread": 1
        + np.max(hub_tolerance / np.maximum(scores, 1 - damping), keepdims=True),
    }


def _to_score_table(damping: float, block: int, inbox: Inbox) -> pa.Table:
    vertices = inbox["vertices"][block]
    inflow = inbox["state"][block]["inflow"]
    score = 1 - damping + damping * inflow
    return pa.table(
        {"vertex": vertices["vertex"], "degree": vertices["degree"], "score": score}
    )
