"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages
but the last return rows of `docs` with their columns unchanged, regardless of column names. Every
stage accepts an empty table, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.jaccard_join import drop_near_duplicates
from reelmart.llm.mixing import resample
from reelmart.llm.repetition import drop_repetitive_documents
from reelmart.llm.tables import read_corpus_table
from reelmart.llm.token_shards import (
    checksum_tokens,
    read_token_shards,
    write_token_shards,
)
from reelmart.sources.scratch import Scratch, new_scratch_path, spill, temporary_spills


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including null and empty ones."""
    return drop_repetitive_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as its own source."""
    return resample(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for all rows, including duplicates, to scratch storage; return checksums."""
    path = new_scratch_path(spark, "tokens")
    write_token_shards(docs, path)
    return checksum_tokens(read_token_shards(spark, path))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_to_target_weights),
    ("token_shards", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage.

    A stage's output is deleted as soon as the next one is written, so the shared scratch directory
    never holds more than two of them. The token shards are retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            with temporary_spills(spark):
                stage_output = scratch.spill(stage(spark, docs, sf_dir))
            scratch.release(docs)
            docs = stage_output
        return spill(docs)
