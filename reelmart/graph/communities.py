"""Community detection by label propagation with a modularity penalty (Barber and Clark, 2009).

Each vertex repeatedly adopts the label with the highest total edge weight among its neighbours,
minus the weight expected by chance for a community of that size. The penalty stops a few hub
vertices from collapsing the graph into one community. Tie-breaking and update scheduling are
hash-based, so the result depends only on the graph and not on its partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from reelmart.functions.hashing import hash_int, hash_long
from reelmart.functions.runs import runs
from reelmart.graph.blocks import (
    ColumnArrays,
    Inbox,
    EdgeBlocks,
    Message,
    group_by_peer,
    collect_max_metrics,
    send_to_neighbours,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import keep_best
from reelmart.sources.scratch import Scratch, spill

# If every vertex updated in every pass, strongly linked pairs would swap labels forever.
UPDATE_PERCENT = 75
# Once the fraction of unconverged vertices in every block is below this, blocks cache a baseline
# and exchange only deltas.
CONVERGENCE_THRESHOLD = 0.03


def find_communities(links: DataFrame) -> DataFrame:
    """Run `propagate_labels`, then merge leftover fragments into adjacent larger communities."""
    labels = propagate_labels(links)
    with_targets = lookup_join(
        labels, _find_fragment_merge_targets(links, labels), ["label"], "left"
    )
    return spill(with_targets.selectExpr("vertex", "coalesce(host, label) AS label"))


def propagate_labels(links: DataFrame, max_passes: int = 500) -> DataFrame:
    """Run label propagation and return the materialized (vertex, label) rows.

    `links` must be materialized and symmetric, with a self-loop for each vertex. Iterates until no
    vertex can increase modularity by joining a neighbour's community, and raises `RuntimeError`
    if that takes more than `max_passes`.
    """
    with Scratch(links.sparkSession) as scratch, EdgeBlocks(links) as blocks:
        state = scratch.spill(
            blocks.exchange(partial(_init_labels, blocks.count), None, "vertices")
        )
        unconverged_ratio, base_state = 1.0, None
        for pass_number in range(max_passes):
            volumes = blocks.exchange(
                _aggregate_volumes, state.filter("kind = 'shares'"), "vertices"
            )
            labels_and_volumes = state.filter("kind = 'labels'").unionByName(volumes)
            label_messages = blocks.exchange(
                partial(_send_labels, blocks.count),
                labels_and_volumes,
                "routes",
                "base",
            )
            if base_state is None and unconverged_ratio < CONVERGENCE_THRESHOLD:
                blocks.keep(label_messages.withColumn("kind", lit("base")))
                label_messages, base_state = None, state
            select_labels = partial(
                _select_next_labels,
                blocks.count,
                max(blocks.total_weight, 1),
                pass_number,
            )
            next_state = scratch.spill(
                blocks.exchange(
                    select_labels, label_messages, "vertices", "links", "base"
                )
            )
            if state is not base_state:
                scratch.release(state)
            state = next_state
            if not (
                unconverged_ratio := collect_max_metrics(state, "progress")["restless"]
            ):
                labels, schema = (
                    state.filter("kind = 'labels'"),
                    "vertex bigint, label bigint",
                )
                return spill(
                    blocks.rows(_to_label_table, schema, labels, "vertices", "base")
                )
    raise RuntimeError(f"The communities did not settle in {max_passes} passes")


def _xor_with_base(inbox: Inbox, peer: int, columns: ColumnArrays) -> ColumnArrays:
    """Delta-encode or decode the columns by XORing them with the baseline, if there is one."""
    base = inbox["base"].get(peer)
    return (
        {name: values ^ base[name] for name, values in columns.items()}
        if base
        else columns
    )


def _get_labels(block: int, inbox: Inbox) -> np.ndarray:
    return _xor_with_base(inbox, block, inbox["labels"][block])["label"]


def _init_labels(blocks: int, block: int, inbox: Inbox) -> Iterator[Message]:
    return _update_labels(blocks, block, inbox, inbox["vertices"][block]["vertex"])


def _update_labels(
    blocks: int, block: int, inbox: Inbox, labels: np.ndarray
) -> Iterator[Message]:
    """Store the labels and send each label's partial volume to the block that aggregates it."""
    yield block, "labels", _xor_with_base(inbox, block, {"label": labels})
    strength = inbox["vertices"][block]["strength"]
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    partial_volumes = np.bincount(inverse, strength).astype(strength.dtype)
    for peer, indices in group_by_peer(unique_labels % blocks):
        label_deltas = np.diff(unique_labels[indices] // blocks, prepend=0)
        yield peer, "shares", {"gap": label_deltas, "share": partial_volumes[indices]}


def _aggregate_volumes(block: int, inbox: Inbox) -> Iterator[Message]:
    """Sum the partial volumes per label and send the totals back to the contributing blocks."""
    if requests := inbox["shares"]:
        labels = np.concatenate(
            [np.cumsum(request["gap"]) for request in requests.values()]
        )
        partial_volumes = np.concatenate(
            [request["share"] for request in requests.values()]
        )
        inverse = np.unique(labels, return_inverse=True)[1]
        volumes = np.bincount(inverse, partial_volumes).astype(partial_volumes.dtype)[
            inverse
        ]
        end_offsets = np.cumsum([len(request["gap"]) for request in requests.values()])
        for peer, peer_volumes in zip(
            requests, np.split(volumes, end_offsets[:-1]), strict=True
        ):
            yield peer, "volumes", {"volume": peer_volumes}


def _send_labels(blocks: int, block: int, inbox: Inbox) -> Iterator[Message]:
    """Send each vertex's label and that label's volume to its neighbours."""
    labels = _get_labels(block, inbox)
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    received_volumes = np.concatenate(
        [message["volume"] for message in inbox["volumes"].values()]
    )
    volumes = np.empty_like(received_volumes)
    volumes[np.argsort(unique_labels % blocks, kind="stable")] = received_volumes
    payload = _xor_with_base(
        inbox, block, {"label": labels, "volume": volumes[inverse]}
    )
    return send_to_neighbours(inbox, "ballots", **payload)


def _select_next_labels(
    blocks: int, total_weight: int, pass_number: int, block: int, inbox: Inbox
) -> Iterator[Message]:
    """Select each vertex's next label and report the fraction of vertices that found a better one."""
    received = {
        peer: _xor_with_base(inbox, peer, message)
        for peer, message in inbox["ballots"].items()
    }
    label_messages = received or inbox["base"]
    vertices = inbox["vertices"][block]
    current_labels = label_messages[block]["label"]
    target, label, volume, votes = _count_votes(
        list(label_messages.values()), list(inbox["links"].values())
    )
    strength = vertices["strength"][target]
    is_current = label == current_labels[target]
    score = votes - strength / total_weight * (volume - is_current * strength)
    candidates = np.arange(len(target))
    for criterion in (score, is_current, hash_long(label)):
        starts, lengths = runs(target[candidates])
        values = criterion[candidates]
        candidates = candidates[
            values == np.maximum.reduceat(values, starts).repeat(lengths)
        ]
    best_labels = label[candidates]
    should_update = (
        hash_int(pass_number, hash_long(vertices["vertex"])) % 100 < UPDATE_PERCENT
    )
    yield block, "progress", {
        "restless": np.mean(best_labels != current_labels, keepdims=True)
    }
    yield from _update_labels(
        blocks, block, inbox, np.where(should_update, best_labels, current_labels)
    )


def _count_votes(
    messages: list[ColumnArrays], links: list[ColumnArrays]
) -> tuple[np.ndarray, ...]:
    """Sum a block's edge weights by vertex and neighbour label into (target, label, volume, votes)."""
    labels, inverse = np.unique(
        np.concatenate([message["label"] for message in messages]), return_inverse=True
    )
    volumes = np.empty(len(labels), messages[0]["volume"].dtype)
    volumes[inverse] = np.concatenate([message["volume"] for message in messages])
    label_indices_by_peer = np.split(
        inverse, np.cumsum([len(message["label"]) for message in messages])[:-1]
    )
    group_keys = [
        edges["target"] * len(labels) + label_indices[edges["source"]]
        for edges, label_indices in zip(links, label_indices_by_peer, strict=True)
    ]
    group_keys, group_index = np.unique(np.concatenate(group_keys), return_inverse=True)
    votes = np.bincount(
        group_index, np.concatenate([edges["weight"] for edges in links])
    )
    target, label_index = np.divmod(group_keys, len(labels))
    return target, labels[label_index], volumes[label_index], votes


def _to_label_table(block: int, inbox: Inbox) -> pa.Table:
    return pa.table(
        {
            "vertex": inbox["vertices"][block]["vertex"],
            "label": _get_labels(block, inbox),
        }
    )


def _find_fragment_merge_targets(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (label, host) pairs mapping each fragment to the larger community to merge it into.

    A community is a fragment of another if the edge weight between them exceeds both its own
    internal weight and the weight expected by chance for two communities of their sizes.
    """
    labelled_edges = unique_edges = links.filter("src < dst")
    for vertex_col, label_col in (("src", "label"), ("dst", "host")):
        labelled_edges = lookup_join(
            labelled_edges,
            labels.toDF(vertex_col, label_col),
            [vertex_col],
            keys_from=unique_edges,
        )
    both_directions = "array(struct(label, host), struct(host AS label, label AS host))"
    labelled_edges = labelled_edges.selectExpr(f"inline({both_directions})", "weight")
    with Scratch(links.sparkSession) as scratch:
        community_edges, totals = scratch.spill_and_measure(
            labelled_edges.groupBy("label", "host").agg(expr("sum(weight) AS weight")),
            expr("coalesce(sum(weight), 1) AS weight"),
        )
        internal_weight = expr("sum(if(label = host, weight, 0)) / 2 AS within")
        sizes = scratch.spill(
            community_edges.groupBy("label").agg(
                expr("sum(weight) AS volume"), internal_weight
            )
        )
        fragment_edges = lookup_join(community_edges, sizes, ["label"]).filter(
            "label != host AND weight > within"
        )
        candidates = (
            lookup_join(
                fragment_edges,
                sizes.selectExpr("label AS host", "volume AS host_volume"),
                ["host"],
            )
            .withColumn(
                "gain", expr(f"weight - volume / {totals['weight']} * host_volume")
            )
            .filter(
                "gain > 0 AND if(host_volume = volume, host < label, host_volume > volume)"
            )
        )
        return spill(
            keep_best(candidates, ["label"], [desc("gain"), "host"]).select(
                "label", "host"
            )
        )
