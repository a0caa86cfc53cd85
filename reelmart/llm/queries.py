"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
    when,
)

from reelmart.llm.decontamination import find_contamination
from reelmart.llm.jaccard_join import find_jaccard_components
from reelmart.llm.language_id import identify_languages, fit_language_profiles
from reelmart.llm.language_model import score_documents, train_language_model
from reelmart.llm.mixing import mix_sources, estimate_token_count
from reelmart.llm.parity_sketch import SimilarityConfig
from reelmart.llm.pii import find_pii, fit_pii_model, format_spans
from reelmart.llm.pii_candidates import PII_KINDS
from reelmart.llm.pii_examples import generate_synthetic_examples
from reelmart.llm.repetition import compute_repetition_metrics
from reelmart.llm.tables import is_held_out, read_corpus_table
from reelmart.llm.token_shards import (
    checksum_tokens,
    read_token_shards,
    write_token_shards,
)
from reelmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_curated_rules,
    classify_urls,
    mine_rules,
)
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import new_scratch_path, spill
from reelmart.sources.tables import create_literal_df

CURATED_URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)
# The URL path of a document's page ends with its doc_id.
URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|$)"


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards and read back each position, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return checksum_tokens(read_token_shards(spark, path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's n-gram and line repetition, and whether it passes the filter."""
    return compute_repetition_metrics(read_corpus_table(spark, data_dir, "documents"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training order that rebalances sources, with one row per sample."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts_df = spill(
        docs.select("doc_id", "source", estimate_token_count().alias("n_tokens"))
    )
    return mix_sources(token_counts_df, tokens=col("n_tokens"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_jaccard_components(docs, SimilarityConfig(words=3, percent=90))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of `certain` PII spans by kind, and all spans to redact."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = find_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    return pii_df.withColumn(
        "certain", expr("filter(spans, span -> span.certain)")
    ).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(certain, s -> s.kind = '{k}'))) AS n_{k}")
            for k in PII_KINDS
        ),
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated rules, falling back to mined rules.

    A URL's training label is the verdict of its matching curated rule. If none matches, the label
    comes from the page's document, if any: block when that document is toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    rules_df = create_literal_df(
        spark, CURATED_URL_RULES, "host string, path string, verdict string"
    )
    curated_verdicts_df = spill(apply_curated_rules(pages, rules_df))
    should_block = expr("bool_or(quality = 0 OR toxic = 1)")
    content_verdict = (
        when(should_block, BLOCK).when(~should_block, ALLOW).alias("by_content")
    )
    doc_verdicts_df = labels.groupBy("doc_id").agg(content_verdict)
    page_docs_df = curated_verdicts_df.withColumn(
        "doc_id", regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("long")
    )
    labelled_df = lookup_join(page_docs_df, spill(doc_verdicts_df), ["doc_id"], "left")
    rule_index = mine_rules(
        labelled_df.selectExpr("url", "nvl(verdict, by_content) AS verdict")
    )
    return classify_urls(pages, curated_verdicts_df, rule_index)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(3)
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
