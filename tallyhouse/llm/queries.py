"""Queries that run each corpus operator on a full table in a data folder with production settings.

Token ids, spans and lists are summarised as counts and SHA-256 digests, so that two runs or two
implementations can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import bpe, pii
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.language_model import train_language_model, with_perplexity
from tallyhouse.llm.line_dedup import remove_repeated_chunks
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.neighbours import build_vector_index, find_nearest_neighbours
from tallyhouse.llm.phrase_index import build_index
from tallyhouse.llm.quality import fit_quality_model, with_quality_score
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.tables import (
    is_quality_holdout,
    in_fold,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from tallyhouse.llm.url_filter import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from tallyhouse.model import BOOLEAN, TEXT, schema
from tallyhouse.operators.frames import create_small_dataframe
from tallyhouse.sources.scratch import materialize

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20

# Site-specific rules as (host, path, verdict).
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Hostname keywords that indicate a gambling, pill, adult, spam or advertising site.
BLOCKED_HOST_WORDS = [
    "casino",
    "poker",
    "bets",
    "pills",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
]


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source.

    ``size`` is the text's UTF-8 byte length plus 8 for the id. Null text is treated as empty, so
    its checksum is 0.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        "source",
    )
    return assign_shards(
        materialize(doc_metadata), NUM_SHARDS, identity=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), bpe.Vocabulary.read(), keep_ids=False
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, and all its spans as a string."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    annotated_docs = pii.with_pii_spans(docs, pii.fit_pii_model(docs))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return annotated_docs.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site rule, falling back to hostname keywords."""
    keyword_rules = [(f"^{word}^", True, "block") for word in BLOCKED_HOST_WORDS]
    sites = create_small_dataframe(
        spark, SITE_RULES, schema(host=TEXT, path=TEXT, verdict=TEXT)
    )
    patterns = create_small_dataframe(
        spark, keyword_rules, schema(pattern=TEXT, host_only=BOOLEAN, verdict=TEXT)
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, build_site_rules(sites).union(build_pattern_rules(patterns))
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    index = build_index(read_documents(spark, data_dir))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    is_holdout = in_fold(2, 7)
    model = train_language_model(docs.filter(~is_holdout))
    return with_perplexity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return with_quality_score(docs, model).select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return find_nearest_neighbours(
        build_vector_index(vectors), query_vectors, NUM_NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines from the documents, keeping the first occurrence."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
