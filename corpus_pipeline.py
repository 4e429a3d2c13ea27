"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact secrets, and mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. No stage requires unique or
non-null values in any column; extra columns pass through, and empty input produces empty output.

Usage: `python corpus_pipeline.py DATA_DIR OUT_DIR`.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length, when

from tickloom.folders import resolve_output_folder
from tickloom.llm import jobs
from tickloom.llm.columns import temp_column_name
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.quality import drop_low_quality_documents
from tickloom.llm.secret_scan import add_secrets, is_at_risk, redact
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import build_session
from tickloom.validation import find_missing_columns


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, using a classifier trained on `sf_dir` labels."""
    return drop_low_quality_documents(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Identical rows count as duplicates, as do all texts without words."""
    return drop_near_duplicates(docs, jobs.SIMHASH_SHINGLE_WORDS, jobs.SIMHASH_RADIUS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely real credentials, skipping common examples, and update `n_chars` if present. Keeps all rows."""
    secrets_col = temp_column_name()
    redacted = add_secrets(docs, name=secrets_col).withColumn(
        "text", redact(col("text"), col(secrets_col))
    )
    if not find_missing_columns(docs, ["n_chars"]):
        n_chars = when(exists(secrets_col, is_at_risk), length("text")).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(secrets_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, numbering copies in `epoch`. Null counts as its own source.

    An existing `epoch` column is preserved; copies are then numbered in `mix_epoch`, with the `mix_` prefix
    repeated until the column name is unique.
    """
    epoch_col, temp_col = "epoch", temp_column_name()
    while not find_missing_columns(docs, [epoch_col]):
        epoch_col = f"mix_{epoch_col}"
    input_epoch_col = next(
        (name for name in docs.columns if name.lower() == "epoch"), "epoch"
    )
    mixed = jobs.build_standard_mix(
        docs.withColumnRenamed(input_epoch_col, temp_col)
    ).documents
    return mixed.withColumnRenamed("epoch", epoch_col).withColumnRenamed(
        temp_col, input_epoch_col
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to `out_dir` or the shared folder."""
    folder = resolve_output_folder(spark, out_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (folder / name).write_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
