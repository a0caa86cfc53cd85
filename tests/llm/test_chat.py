"""Tests for chat formatting. All conversations are synthetic."""

import os
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from reelmart.llm.chat import (
    ChatFormat,
    digest_conversations,
    format_conversations,
    parse_turns,
    format_and_digest,
)
from reelmart.llm.content_parts import PARTS_TYPE, TurnRenderer, Text, TokenRates
from reelmart.llm.encoding import DEFAULT_VOCABULARY
from reelmart.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, create_df, collect_sorted

CONVERSATION_SCHEMA = SCHEMAS["conversations"]
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<body>",
    "<image:1>",
    "&lt;",
    "&amp;",
    "&",
    "\\",
    "\n",
    "😀",
]
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=5).map(
    "".join
)


@settings(database=None)
@given(st.lists(st.tuples(adversarial_texts, adversarial_texts)))
def test_escaping_prevents_turn_injection(turns):
    renderer = TurnRenderer(TokenRates(), "assistant")
    for role, text in turns:
        renderer.add_turn(role, [Text(text)])
    assert parse_turns(renderer.text) == turns


def test_renders_attachments_as_ordered_placeholders(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": " and "},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        {"type": "document", "uri": "d.pdf", "pages": 3},
        {"text": "<image:1>"},
    ]
    rows = [
        (1, 1, "assistant", "See", assistant_parts),
        (1, 0, "user", None, user_parts),
    ]
    sample = format_conversations(
        create_df(spark, rows, f"{CONVERSATION_SCHEMA}, parts {PARTS_TYPE}")
    ).first()

    assert sample.text == (
        "<turn>user<body><image:1> and <audio:2><document:3></turn>\n"
        "<turn>assistant<body>See<document:4>&lt;image:1&gt;</turn>\n"
    )
    assert [
        (sample.text[a.start : a.end], a.uri, a.n_tokens) for a in sample.attachments
    ] == [
        ("<image:1>", "a.png", 4 * 256),
        ("<audio:2>", "b.wav", 3 * 25),
        ("<document:3>", "c.mp4", 768),
        ("<document:4>", "d.pdf", 3 * 768),
    ]
    loss_texts = [sample.text[start:end] for start, end in sample.loss_spans]
    assert loss_texts == ["See", "&lt;image:1&gt;"]
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    text_segments = (
        "<turn>user<body>| and |</turn>\n<turn>assistant<body>See|&lt;image:1&gt;</turn>\n"
    ).split("|")
    num_text_tokens = sum(len(tokenizer.encode(segment)) for segment in text_segments)
    assert sample.n_tokens == num_text_tokens + 4 * 256 + 3 * 25 + 4 * 768


def test_round_trips_edge_case_and_long_conversations(spark, as_if_large):
    conversations = {
        1: [
            (n, "assistant", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, *ADVERSARIAL_FRAGMENTS])
        ],
        2: [
            (0, None, "b"),
            (0, "user", "a"),
            (0, "user", "b"),
            (0, "user", "b"),
            (None, "a", "z"),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(-70, 400)],
        None: [(0, "user", "lost"), (1, "assistant", "found")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = create_df(spark, rows, CONVERSATION_SCHEMA).withColumns(
        {"parts": lit(1), "section": lit("extra")}
    )
    chat_format = ChatFormat(turns_per_section=50, sample_chars=500)
    samples_df = format_conversations(turns_df, chat_format)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash)
        )
    assert_same_rows(
        [row[:5] for row in collect_sorted(digest_conversations(samples_df))], expected
    )
    assert_same_rows(
        [row[:5] for row in collect_sorted(format_and_digest(turns_df, chat_format))],
        expected,
    )

    long_conversation_df = samples_df.withColumn("task", spark_partition_id()).filter(
        "conv_id = 3"
    )
    num_partitions, max_length = long_conversation_df.selectExpr(
        "count(DISTINCT task)", "max(length(text))"
    ).first()
    assert num_partitions > 2 and max_length < 600


def test_short_conversations_are_shuffled_once(spark):
    digests_df = format_and_digest(
        create_df(
            spark, [(1, 0, "user", "a"), (None, 0, "user", "b")], CONVERSATION_SCHEMA
        )
    )
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_same_rows(
        collect_sorted(digests_df, "conv_id", "n_turns"), [(1, 1), (None, 1)]
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted(format_and_digest(create_df(spark, [], CONVERSATION_SCHEMA)))
        == []
    )
    assert (
        collect_sorted(
            digest_conversations(
                format_conversations(create_df(spark, [], CONVERSATION_SCHEMA))
            )
        )
        == []
    )
