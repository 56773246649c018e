"""Preprocess raw documents into token ids for language model training.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
reads the full output of the previous one, and all but the last preserve the input columns.
Empty input produces empty output. See each operator for its null and duplicate handling.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import trigger_spark_cleanup
from tallyhouse.llm.line_dedup import remove_repeated_chunks
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import fit_quality_model, filter_by_quality_score
from tallyhouse.llm.tables import (
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from tallyhouse.session import create_cluster_session
from tallyhouse.sources.filesystem import expand_glob, glob_literal
from tallyhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    return filter_by_quality_score(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, drop empty documents and recompute ``n_chars``."""
    deduped_docs = remove_repeated_chunks(docs, count_as=None).filter(col("text") != "")
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.read())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage writes Parquet to its own subfolder of ``output``, which defaults to a new folder in
    shared scratch storage. Stages that have already completed there are skipped, so an interrupted
    run can be resumed.
    """
    docs = read_documents(spark, sf_dir)
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        if success_markers := expand_glob(
            spark, f"{glob_literal(output)}/{name}/*/_SUCCESS"
        ):
            stage_path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_path = f"{output}/{name}/attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_path, compression="zstd")
            trigger_spark_cleanup(spark)
        log.info("%s is in %s", name, stage_path)
        docs = spark.read.parquet(glob_literal(stage_path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenise a corpus.")
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(create_cluster_session(), arguments.data, arguments.output)
