"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and benchmark tables. Every stage except the last returns the retained rows with the same
columns as ``docs``. Null text is treated as empty, empty input produces empty output, and extra
columns pass through regardless of their names. See the individual operators for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from quotemill.llm import decontamination, quality, queries, secret_scan, simhash
from quotemill.session import build_session
from quotemill.sources.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on the labels. Keep all rows if either class is missing."""
    return quality.drop_low_quality_documents(
        docs, quality.fit_labels(docs, queries.read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and rows with null text are unchanged."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text counts as one token."""
    return queries.packing_manifest_of(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, with each stage reading the previous stage's Parquet output.

    Output tables are named after their stages and written under a new ``output_dir``. By default
    they go to the session's shared scratch directory and last until the application ends.
    """
    base_dir = output_dir or scratch_path(spark, "pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
