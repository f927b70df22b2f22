"""Small test corpora and pure-Python reference helpers for computing expected operator results."""

import os
import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "shard bucket key words word i hash score token found doc value row cluster list".split()


def get_data_folder(scale: str = "sf0.01") -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("The stored tables need TEST_DATA_DIR.")
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def read_test_table(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        get_data_folder(scale) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def documents(spark, rows):
    """Build a three-partition DataFrame of (doc_id, text) plus columns with conflicting names."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def prose(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)[0]
    return words


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls, blanks, unusual whitespace, Unicode, duplicates and two long texts."""
    rng = random.Random(first_id)
    long_doc_words = prose(rng, 30_000)
    short_text = " ".join(prose(rng, 40))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        short_text,
        short_text.replace(" ", " \r\n\x0b\x0c\t"),
        short_text.replace(" ", "\xa0"),
        "É é 日本語 🙂 \x00 " * 20,
        "é É 日本語 🙂 \x00 " * 20,
        "a" * 3000,
        "a" * 120,
        "ab ab " * 400,
        "ab " * 90,
        " ".join(long_doc_words),
        " ".join(mutate_words(rng, long_doc_words, 30)),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[7],
        (None, short_text),
        (None, None),
        (-(2**62), short_text),
        (2**62, short_text),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def make_shingles(words: list[str], width: int) -> frozenset:
    num_shingles = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[i : i + width]) for i in range(num_shingles))


def get_physical_plan(df) -> str:
    """Return the physical plan, which is the final executed plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow|UDF", get_physical_plan(df)))
