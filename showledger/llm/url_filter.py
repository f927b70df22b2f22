"""Allowing and blocking pages by their address, with SQL functions only.

Trying every rule on every address takes time in proportion to both. Instead each rule is filed
under one literal token that every address it fits must have: a label of its host or a whole
segment of its path. It is the token that the fewest addresses of the corpus have. The tokens of an
address fetch the few rules filed under them, and only those run their regular expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    struct,
    when,
)

from showledger.functions.text import lower_ascii
from showledger.operators.joins import BROADCAST_THRESHOLD_BYTES, join_table, semi_join
from showledger.sources.scratch import checkpoint_to_scratch, staged

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Every address has this token. It files the rules that have no literal one.
_WILDCARD = "*"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Judge the `url` of each `page_id` by rules of (`host`, `path`, `verdict`).

    An address's host follows its first `://` up to `/`, `?` or `#`, with A-Z in lower case. Its
    path follows up to `?` or `#`. A rule fits its host and all subdomains, if the path starts with
    the rule's. In either part of a rule, `*` stands for any characters. The longest fitting rule
    wins; among equals, blocking wins and then the greater text. The rules are broadcast if they
    measure `broadcast_bytes` or less, and else joined with a salt.

    Returns `page_id`, `host`, `path`, `rule` (its host and path, or null) and `verdict`, which is
    `default` if no rule fits.

    An address that is null or has no `://` has an empty host and path. Rows that agree in id,
    host and path give one result, also if the id is null. A rule's null path is empty, and a rule
    without a host or with another verdict than `VERDICTS` is ignored. Addresses of any length are
    read whole, other columns are ignored, and no pages give an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}.")
    url = coalesce(col("url").cast("string"), lit(""))
    addresses = pages.select(
        "page_id",
        regexp_extract(url, _HOST_PATH_PATTERN, 1).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    ).withColumn("host", lower_ascii("host"))
    asking = addresses.withColumn("token", explode(_tokenize_url()))

    index = _build_rule_index(rules, asking.select("token"))
    fetched = join_table(asking, index, "token", "left", broadcast_bytes)

    # Neither part can hold a `#`, so one tells the pattern where the host ends.
    fits = regexp_like(concat("host", lit("#"), "path"), col("pattern"))
    claim = when(fits, struct(length("rule"), "verdict", "rule"))
    judged = fetched.groupBy("page_id", "host", "path").agg(F.max(claim).alias("best"))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return judged.select("page_id", "host", "path", "best.rule", verdict)


def _tokenize_url() -> Column:
    """The labels of `host`, the segments of `path` that lie between two slashes, and `_ANY`."""
    segments = regexp_extract_all("path", lit("/[^/]*+(?=/)"), 0)
    return array_distinct(concat(split("host", r"\."), segments, array(lit(_WILDCARD))))


def _wildcard_to_regex(part: str) -> Column:
    escaped = regexp_replace(part, r"[\\^$.|?+()\[\]{}]", r"\\$0")
    return regexp_replace(escaped, r"\*+", "[^#]*")


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each `rule` with its `verdict`, its `pattern` and the `token` that it is filed under."""
    path = coalesce(col("path").cast("string"), lit("")).alias("path")
    rules = rules.select(
        lower_ascii(col("host").cast("string")).alias("host"), path, "verdict"
    )
    rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    pattern = concat(
        lit(r"(?<![^.])"),
        _wildcard_to_regex("host"),
        lit("#"),
        _wildcard_to_regex("path"),
    )
    offers = rules.select(
        concat("host", "path").alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(_tokenize_url()).alias("token"),
    )
    token = col("token")
    with staged(offers.filter((token == _WILDCARD) | ~token.contains("*"))) as offers:
        demand = semi_join(url_tokens, offers, "token").groupBy("token").count()
        rarity = struct(
            token == _WILDCARD, coalesce("count", lit(0)), -length(token), token
        )
        counted = offers.join(demand, "token", "left").groupBy(
            "rule", "verdict", "pattern"
        )
        return checkpoint_to_scratch(counted.agg(min_by(token, rarity).alias("token")))
