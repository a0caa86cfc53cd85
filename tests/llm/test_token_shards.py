import os
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelmart.llm import encoding
from reelmart.llm.token_shards import (
    OrcLayout,
    checksum_tokens,
    read_token_shards,
    write_token_shards,
)
from reelmart.session import changed_settings
from reelmart.sources.filesystem import resolve_path
from tests.llm.support import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
)
from tests.support import assert_same_rows, collect_sorted

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER_JSON = (TOKENIZER_DIR / encoding.DEFAULT_VOCABULARY).read_text(
    encoding="utf-8"
)
LIBRARY = Tokenizer.from_str(BYTE_LEVEL_TOKENIZER_JSON)
ENCODER = encoding.Encoder(BYTE_LEVEL_TOKENIZER_JSON)
WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0   　"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ9éíž×漢😀.,'’\0",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(text, tokenizer=LIBRARY):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [reference_token_ids(text) for text in texts]


def test_encoding_is_correct_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 100)
    for seed in range(3):
        assert encode_texts(ENCODER, [generate_text(seed, 50)]) == [
            reference_token_ids(generate_text(seed, 50))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
    texts = ["Some  Words here", None]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(encoding.Encoder(tokenizer_json), texts) == [
        reference_token_ids(t, tokenizer) for t in texts
    ]


def text_hash(text):
    return int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
    )


def test_round_trip_across_multiple_shards(spark, as_if_large, tmp_path):
    rows = build_rows_with_edge_cases(
        [generate_text(seed, 3 * seed) for seed in range(60)]
        + [generate_text(1, 50_000)]
    )
    write_token_shards(create_documents_df(spark, rows, "ids", "shard"), str(tmp_path))
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], text_hash(row[1]))
    ):
        ids = [*reference_token_ids(text), 0]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)

    stored_df = read_token_shards(spark, str(tmp_path))
    assert_same_rows(collect_sorted(stored_df), expected)
    checksums = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for *row, ids in expected
    ]
    assert_same_rows(collect_sorted(checksum_tokens(stored_df)), checksums)
    files = sorted(tmp_path.glob("shards/*.orc"))
    ids_in_file_order = [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ]
    assert len(files) > 2 and ids_in_file_order == [row[-1] for row in expected]


def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, as_if_large, tmp_path
):
    write_token_shards(create_documents_df(spark, [(7, "same")] * 300), str(tmp_path))
    start_offsets = collect_sorted(read_token_shards(spark, str(tmp_path)), "start")
    assert (
        start_offsets == [(2 * n,) for n in range(300)]
        and len(list(tmp_path.glob("shards/*.orc"))) > 1
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    rows = [(2 * i, generate_text(i, 60)) for i in range(6000)]
    layout = OrcLayout(stripe_bytes=64 * 1024, rows_per_index_entry=1000)
    write_token_shards(create_documents_df(spark, rows), str(tmp_path), layout=layout)

    largest_shard = max(tmp_path.glob("shards/*.orc"), key=os.path.getsize)
    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_cls.createReader(
        resolve_path(spark, str(largest_shard))[1], options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    assert all(kind in footer for kind in ("DIRECT_V2", "ROW_INDEX", "BLOOM_FILTER"))

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/shards").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4100) <= 1000
    # An odd ID is absent but within a row group's min/max range, so only the Bloom filter can prune it.
    assert count_scanned_rows(4101) == 0
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        partition_ids_df = spark.read.orc(str(largest_shard)).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 1


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_shards(create_documents_df(spark, []), str(tmp_path))
    assert (
        collect_sorted(checksum_tokens(read_token_shards(spark, str(tmp_path)))) == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(create_documents_df(spark, [(1, "new")]), str(tmp_path))
