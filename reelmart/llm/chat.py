"""Format conversations of typed content parts into training samples with loss masks.

Conversations are partitioned into sections of consecutive turn numbers, and each section is split
at turn boundaries into samples of bounded length, so no task or row has to hold a very large
conversation. Most conversations fit in a single sample.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nvl, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm import arrays
from reelmart.llm.content_parts import (
    TurnRenderer,
    Text,
    TokenRates,
    typed_part,
    unescape,
)
from reelmart.llm.encoding import Encoder, broadcast_encoder
from reelmart.llm.tasks import WorkerCache
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import spill

SAMPLE_SCHEMA = (
    "conv_id bigint, section bigint, piece bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start bigint, end bigint>>, "
    "attachments "
    "array<struct<kind string, uri string, n_tokens bigint, start bigint, end bigint>>, "
    "n_tokens bigint"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)
TURN_PATTERN = re.compile(r"<turn>([^<]*)<body>(.*?)</turn>\n", re.DOTALL)
ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class ChatFormat:
    """Formatting options: the role to train on, attachment token rates, and split sizes."""

    trained_role: str = "assistant"
    rates: TokenRates = TokenRates()
    turns_per_section: int = 1024
    sample_chars: int = 1 << 16


def format_conversations(
    turns_df: DataFrame,
    chat: ChatFormat = ChatFormat(),
    encoder: WorkerCache[Encoder] | None = None,
) -> DataFrame:
    """Build `SAMPLE_SCHEMA` rows from (conv_id, turn, role, text) and optional typed `parts`.

    A turn's content is its text followed by its parts (see `content_parts.PARTS_TYPE`). A `parts`
    column that is not an array of structs is ignored, as are any extra columns. `n_tokens` is the
    sample's token count with each placeholder expanded to its attachment's tokens.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role,
    text and parts, and duplicate rows are kept as separate turns. Rows with a null conv_id form
    one conversation. A turn is never split, however long, and empty input produces no samples.
    """
    content_cols = [nvl(name, lit("")).alias(name) for name in ("role", "text")]
    if dict(turns_df.dtypes).get("parts", "").startswith("array<struct"):
        content_cols.append(col("parts"))
    normalized_df = turns_df.select(
        col("conv_id").cast("bigint"), col("turn").cast("bigint"), *content_cols
    )
    sorted_df = (
        normalized_df.withColumn("section", _section_index(chat))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *normalized_df.columns[1:])
    )
    render = partial(
        _render_samples,
        chat,
        encoder or broadcast_encoder(turns_df.sparkSession),
        _ddl_to_arrow_schema(SAMPLE_SCHEMA),
    )
    return sorted_df.mapInArrow(render, SAMPLE_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a sample into (role, content) pairs, leaving attachments as placeholders."""
    return [
        (unescape(role), unescape(body)) for role, body in TURN_PATTERN.findall(text)
    ]


def digest_conversations(samples_df: DataFrame) -> DataFrame:
    """Re-parse the samples and return hashes and counts per conversation, as `DIGEST_SCHEMA`.

    SHA-256 cannot be partially aggregated, so each conversation's samples are streamed through a
    single task in constant memory.
    """
    sorted_df = samples_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    return _digest_partitions(sorted_df)


def format_and_digest(
    turns_df: DataFrame,
    chat: ChatFormat = ChatFormat(),
    encoder: WorkerCache[Encoder] | None = None,
) -> DataFrame:
    """Equivalent to `format_conversations` then `digest_conversations`, including edge cases.

    A single-section conversation is already sorted within one partition after formatting, so only
    the samples of the other conversations need a second shuffle.
    """
    encoder = encoder or broadcast_encoder(turns_df.sparkSession)
    # Hash conv_id to get a non-null join key. A collision only causes an unnecessary shuffle.
    keyed_df = turns_df.withColumn("key", xxhash64(col("conv_id").cast("bigint")))
    multi_section_keys_df = spill(
        keyed_df.filter(_section_index(chat) != 0).select("key").distinct()
    )
    if multi_section_keys_df.isEmpty():
        return _digest_partitions(format_conversations(turns_df, chat, encoder))
    single_section_df, multi_section_df = (
        format_conversations(
            lookup_join(keyed_df, multi_section_keys_df, ["key"], how), chat, encoder
        )
        for how in ("left_anti", "left_semi")
    )
    return _digest_partitions(single_section_df).union(
        digest_conversations(multi_section_df)
    )


def _section_index(chat: ChatFormat) -> Column:
    return expr(f"nvl(bigint(turn) div {chat.turns_per_section}, {2**63 - 1})")


def _digest_partitions(samples_df: DataFrame) -> DataFrame:
    return samples_df.mapInArrow(
        partial(_digest_batches, _ddl_to_arrow_schema(DIGEST_SCHEMA)), DIGEST_SCHEMA
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _flatten_sections(
    chat: ChatFormat, turns: Iterator[dict]
) -> Iterator[tuple[dict, TurnRenderer]]:
    for (conv_id, section), section_turns in groupby(
        turns, itemgetter("conv_id", "section")
    ):
        key = {"conv_id": conv_id, "section": section, "piece": 0}
        sample = TurnRenderer(chat.rates, chat.trained_role)
        for turn in section_turns:
            if sample.length >= chat.sample_chars:
                yield key, sample
                key = key | {"piece": key["piece"] + 1}
                sample = TurnRenderer(chat.rates, chat.trained_role)
            parts = map(typed_part, turn.get("parts") or ())
            sample.add_turn(turn["role"], [Text(turn["text"]), *parts])
        yield key, sample


def _render_samples(
    chat: ChatFormat,
    encoder: WorkerCache[Encoder],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    samples = _flatten_sections(chat, _iter_rows(batches))
    while chunk := list(islice(samples, ROWS_PER_BATCH)):
        texts = pa.array([sample.between_attachments() for _, sample in chunk])
        _, token_offsets = encoder.get().encode(texts.values)
        text_token_counts = arrays.row_sums(
            np.diff(token_offsets), texts.offsets.to_numpy()
        ).tolist()
        rows = [
            {
                **key,
                "n_turns": sample.turns,
                "text": sample.text,
                "loss_spans": sample.loss_spans,
                "attachments": sample.attachments,
                "n_tokens": n_text_tokens
                + sum(attachment["n_tokens"] for attachment in sample.attachments),
            }
            for (key, sample), n_text_tokens in zip(chunk, text_token_counts)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    digests = (
        _digest_conversation(*group)
        for group in groupby(_iter_rows(batches), itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 16 * ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _digest_conversation(conv_id: int | None, samples: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict(
        n_turns=0, loss_chars=0, formatted_chars=0, n_attachments=0, n_tokens=0
    )
    for sample in samples:
        for role, content in parse_turns(sample["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in sample["loss_spans"]:
            loss_text = unescape(sample["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(sample["text"])
        totals["n_attachments"] += len(sample["attachments"])
        totals["n_tokens"] += sample["n_tokens"]
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **hashes}
