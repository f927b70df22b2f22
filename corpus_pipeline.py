"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory,
which contains the `documents`, `labels` and `benchmark` tables. Every stage except the last
preserves its input columns, regardless of their names.

All stages treat null or empty text as clean and retain it. Rows with a null `doc_id` are also
retained, since they cannot match a rejected id. Rows that share a `doc_id` are kept or dropped
together. Text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from showledger.llm.decontamination import find_contamination
from showledger.llm.near_dedup import find_near_duplicate_groups
from showledger.llm.queries import classify_toxicity, pack_documents, table
from showledger.llm.secret_scan import redact_secrets, train_secret_model
from showledger.llm.starter_findings import generate_synthetic_findings
from showledger.operators.joins import flag_matching_keys
from showledger.session import get_session
from showledger.sources.scratch import (
    cleanup_scratch,
    create_scratch_folder,
    checkpoint_to_scratch,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    predictions = classify_toxicity(docs, table(spark, sf_dir, "labels"))
    return _drop_rejected(docs, predictions.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest `doc_id` per group."""
    groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    return _drop_rejected(docs, groups.filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _drop_rejected(
        docs, find_contamination(docs, table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` where the text changed."""
    model = train_secret_model(generate_synthetic_findings(spark))
    source_path = col("source") if "source" in docs.columns else lit("")
    df = docs.select("text", source_path.alias("path"), struct("*").alias("row"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    return (
        redact_secrets(df, model, path="path").select(row.alias("row")).select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences and return the chunks with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each as Parquet in shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="the folder of Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the pieces")
    arguments = parser.parse_args()
    spark = get_session("corpus pipeline")
    try:
        run(spark, arguments.data).write.parquet(arguments.output)
    finally:
        cleanup_scratch(spark)


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    df = docs.select("doc_id", struct("*").alias("row"))
    flagged = flag_matching_keys(
        df, checkpoint_to_scratch(rejected.select("doc_id")), "doc_id", "rejected"
    )
    return flagged.filter("NOT rejected").select("row.*")


if __name__ == "__main__":
    main()
