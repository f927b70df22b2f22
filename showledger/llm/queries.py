"""Corpus operators with production settings, each exposed as a function of (spark, data_dir).

The directory contains the Parquet tables `documents` (`doc_id`, `text`, `source`), `labels`
(`doc_id`, `toxic`), `benchmark` (`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and
`embeddings` (`vec_id`, `embedding`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from showledger.functions.text import to_sql_literals
from showledger.llm.decontamination import find_contamination
from showledger.llm.html_extraction import extract_main_text, train_extractor
from showledger.llm.near_dedup import find_near_duplicate_groups
from showledger.llm.neighbours import build_index, nearest_neighbours
from showledger.llm.packing import pack_by_retrieval
from showledger.llm.secret_scan import scan_secrets, train_secret_model
from showledger.llm.starter_findings import generate_synthetic_findings
from showledger.llm.starter_pages import generate_synthetic_pages
from showledger.llm.substring_dedup import remove_repeated_passages
from showledger.llm.suffix_dedup import remove_repeated_bytes
from showledger.llm.tokenization import Vocabulary
from showledger.llm.toxicity import score_toxicity, train_toxicity
from showledger.llm.url_filter import filter_urls
from showledger.sources.folders import join_path

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% evaluation holdout, which is never trained on."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and `held_out` flag."""
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out())))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "log_ratio"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_by_retrieval(
        docs, Vocabulary.from_file(path), END_OF_DOCUMENT_ID, window=4096
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), 3, threshold=0.85
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, with each matched item and its overlap."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages seen in earlier documents."""
    deduplicated = remove_repeated_passages(
        table(spark, data_dir, "documents"), min_words=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    return classify_toxicity(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    model = train_secret_model(generate_synthetic_findings(spark))
    return scan_secrets(table(spark, data_dir, "documents"), model, path="source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in earlier documents."""
    deduplicated = remove_repeated_bytes(
        table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`. Pages matching no rule are allowed."""
    values_sql = ", ".join(f"({to_sql_literals(rule)})" for rule in URL_RULES)
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules (host, path, verdict)"
    )
    return filter_urls(table(spark, data_dir, "pages"), rules)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    model = train_extractor(generate_synthetic_pages(spark))
    return extract_main_text(table(spark, data_dir, "pages"), model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_documents(table(spark, data_dir, "documents")).drop("ids")
