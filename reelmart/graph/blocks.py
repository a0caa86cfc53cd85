"""A graph partitioned into vertex blocks, for iterative jobs that scan all edges many times.

Each block's edges are packed into arrays and cached once. Every pair of blocks knows which
vertices connect them, so an iteration exchanges only arrays of those vertices' values. Edges and
vertex IDs are never reshuffled. A block holds all edges of its vertices, even high-degree ones.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.runs import runs
from reelmart.sources.sizes import choose_partition_count

MIN_EDGES_PER_BLOCK = 50_000
MOST_LINKS_PER_BLOCK = 5_000_000
EDGE_BUFFER_SIZE = 1_000_000
MESSAGE_SCHEMA = "block int, peer int, kind string, data binary"

ColumnArrays = Mapping[str, np.ndarray]
# A block's input data, keyed by kind and then by the peer block it comes from or describes.
Inbox = Mapping[str, Mapping[int, ColumnArrays]]
# (destination block, kind, payload)
Message = tuple[int, str, ColumnArrays]


class EdgeBlocks:
    """Context manager that caches a graph's edges, partitioned into blocks.

    The input edges must be materialized and symmetric, with a self-loop for each vertex.
    Self-loops are given weight 0. Each block caches:

    - `vertices` (vertex, degree, strength).
    - `routes` (at), per peer: the indices of its vertices that have an edge to that peer.
    - `links` (source, target, weight), per peer: edges from an index in the peer's route to an
      index in its own vertices.
    """

    def __init__(self, links: DataFrame):
        weight_expr = "if(src = dst, 0, weight)"
        edge_count, self.vertex_count, self.total_weight = links.selectExpr(
            "count(*)", "count_if(src = dst)", f"coalesce(sum({weight_expr}), 0)"
        ).first()
        parallelism = min(
            choose_partition_count(links), edge_count // MIN_EDGES_PER_BLOCK
        )
        self.count = num_blocks = max(
            1, parallelism, math.ceil(edge_count / MOST_LINKS_PER_BLOCK)
        )
        block_exprs = (
            f"pmod(hash(dst), {num_blocks}) AS block",
            f"pmod(hash(src), {num_blocks}) AS peer",
        )
        assigned = links.selectExpr(
            *block_exprs, "src", "dst", f"{weight_expr} AS weight"
        )
        partitioned = self._by_block(
            assigned.mapInArrow(_partition_edges, MESSAGE_SCHEMA)
        )
        packed = partitioned.groupBy("block").applyInArrow(_build_block, MESSAGE_SCHEMA)
        self._kept = self._by_block(packed).sortWithinPartitions("block")

    def __enter__(self) -> Self:
        self._kept.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._kept.unpersist()

    def keep(self, messages: DataFrame) -> None:
        """Cache messages alongside the edges. Their upstream data must stay materialized."""
        previous = self._kept
        self._kept = self._by_block(
            previous.unionByName(messages)
        ).sortWithinPartitions("block")
        try:
            self._kept.persist().count()
        finally:
            previous.unpersist()

    def exchange(
        self,
        func: Callable[[int, Inbox], Iterable[Message]],
        messages: DataFrame | None,
        *cached_kinds: str,
    ) -> DataFrame:
        """Apply `func` to each block's messages and `cached_kinds`; return the outgoing messages."""

        def send(block: int, inbox: Inbox) -> pa.Table:
            return _to_message_table(
                (dest, block, kind, data) for dest, kind, data in func(block, inbox)
            )

        return self.rows(send, MESSAGE_SCHEMA, messages, *cached_kinds)

    def rows(
        self,
        func: Callable[[int, Inbox], pa.Table],
        schema: str,
        messages: DataFrame | None,
        *cached_kinds: str,
    ) -> DataFrame:
        """Like `exchange`, but `func` returns rows matching `schema` instead of messages."""

        def process_block(*tables: pa.Table) -> pa.Table:
            inbox = defaultdict(dict)
            received = [row for table in tables for row in table.to_pylist()]
            for row in sorted(received, key=lambda row: row["peer"]):
                inbox[row["kind"]][row["peer"]] = _deserialize(row["data"])
            return func(received[0]["block"], inbox)

        grouped = self._kept.filter(col("kind").isin(*cached_kinds)).groupBy("block")
        if messages is None:
            return grouped.applyInArrow(lambda cached: process_block(cached), schema)
        cogrouped = grouped.cogroup(self._by_block(messages).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda cached, incoming: process_block(cached, incoming), schema
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "block")


def send_to_neighbours(
    inbox: Inbox, kind: str, **values: np.ndarray
) -> Iterator[Message]:
    """Send each vertex's values to every block in which it has an edge, including its own."""
    for peer, route in inbox["routes"].items():
        yield peer, kind, {name: column[route["at"]] for name, column in values.items()}


def group_by_peer(peers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block ID with its indices in `peers`, in ascending order."""
    order = np.argsort(peers, kind="stable")
    for start, length in zip(*runs(peers[order]), strict=True):
        yield int(peers[order[start]]), order[start : start + length]


def collect_max_metrics(messages: DataFrame, kind: str) -> dict[str, float]:
    """Collect the blocks' small metric messages and return each metric's maximum (default 0)."""
    metrics = defaultdict(float)
    for (data,) in messages.filter(col("kind") == kind).select("data").collect():
        for name, values in _deserialize(data).items():
            metrics[name] = max(metrics[name], values.max())
    return metrics


def _partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def split_by_block(edge_batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = pa.concat_batches(edge_batches).sort_by("dst")
        columns = {
            name: links[name].to_numpy() for name in ("peer", "src", "dst", "weight")
        }
        for block, indices in group_by_peer(links["block"].to_numpy()):
            chunk = {name: values[indices] for name, values in columns.items()}
            yield from _to_message_table([(block, block, "dealt", chunk)]).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BUFFER_SIZE:
            yield from split_by_block(buffer)
            buffer = []
    if buffer:
        yield from split_by_block(buffer)


def _build_block(dealt: pa.Table) -> pa.Table:
    block = dealt["block"][0].as_py()
    chunks = (_deserialize(data.as_py()).values() for data in dealt["data"])
    peers, src, dst, weight = map(np.concatenate, zip(*chunks, strict=True))
    vertex, target = np.unique(dst, return_inverse=True)
    degree = np.bincount(target[src != dst], minlength=len(vertex))
    strength = np.bincount(target, weight).astype(weight.dtype)
    records = [
        (
            block,
            block,
            "vertices",
            {"vertex": vertex, "degree": degree, "strength": strength},
        )
    ]
    for peer, indices in group_by_peer(peers):
        indices = indices[np.lexsort((src[indices], target[indices]))]
        source = np.unique(src[indices], return_inverse=True)[1]
        edges = {"source": source, "target": target[indices], "weight": weight[indices]}
        route = {"at": target[indices][runs(target[indices])[0]]}
        records += [(block, peer, "links", edges), (block, peer, "routes", route)]
    return _to_message_table(records)


def _to_message_table(
    records: Iterable[tuple[int, int, str, ColumnArrays]],
) -> pa.Table:
    types = {
        "block": pa.int32(),
        "peer": pa.int32(),
        "kind": pa.string(),
        "data": pa.binary(),
    }
    rows = [
        dict(zip(types, (*header, _serialize(data)), strict=True))
        for *header, data in records
    ]
    return pa.Table.from_pylist(rows, pa.schema(types))


def _serialize(columns: ColumnArrays) -> bytes:
    def downcast(values: np.ndarray) -> np.ndarray:
        is_non_negative_int = values.dtype.kind == "i" and values.min(initial=0) == 0
        return (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            if is_non_negative_int
            else values
        )

    batch = pa.record_batch(
        {name: downcast(values) for name, values in columns.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(data: bytes) -> ColumnArrays:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(data, options=options).read_next_batch()
    return {
        name: (
            values.cast(pa.int64()) if pa.types.is_integer(values.type) else values
        ).to_numpy()
        for name, values in zip(batch.schema.names, batch.columns, strict=True)
    }
