"""String column expressions and SQL escaping helpers."""

import re
import string
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collate,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    when,
)


def quoted(name: str) -> str:
    """Quote a column or table name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Format a SQL string literal, also escaping braces to prevent `${name}` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: for ASCII-only text, `lower` gives the same result and is much faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def normalize_match_key(text: Column | str) -> Column:
    """Build a match key that ignores case, accents, whitespace and punctuation."""
    return collate(regexp_replace(text, r"[\s\p{Z}\p{P}]+", ""), "UNICODE_CI_AI")


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase Unicode words, returning an empty array for null."""
    return coalesce(regexp_extract_all(lower(text), lit(r"(?U)\w+"), 0), array())


def is_in(column: str, values: Collection[str]) -> Column:
    """Check whether the column equals any of the given strings."""
    return expr(
        f"{quoted(column)} IN ({to_sql_literals(values)})" if values else "false"
    )


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Map column values to labels using a small static mapping; unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in labels.items()
    )
    return expr(f"CASE {quoted(column)} {cases} END")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def row_digest(columns: Iterable[str]) -> Column:
    """Compute a 32-byte SHA-256 digest of the columns to avoid shuffling wide rows.

    Length prefixes distinguish null from empty strings and keep column boundaries unambiguous.
    """
    values = [f"string({quoted(name)})" for name in columns]
    lengths = [f"string(coalesce(octet_length({value}), -1))" for value in values]
    return expr(f"unhex(sha2(concat_ws(',', {', '.join(lengths + values)}), 256))")
