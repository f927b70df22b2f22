"""Finding benchmark items inside documents, with SQL functions only.

A short item inside a long document has a Jaccard similarity near zero, so signatures of one fixed
length never meet. The search is therefore by containment, with sketches tuned by size, in the
spirit of Zhu et al., "LSH Ensemble" (VLDB 2016):

1. Items are partitioned by their number of shingles, in powers of two. An item's MinHash sketch
   is its k least shingle hashes, where k exceeds what the partition's largest item may lack.
   Stock phrases, which many items share, are passed over as far as the item has other shingles.
2. A document's sketch is its least hashes, as far up as the sketches of those partitions reach
   whose items it is long enough to hold. So it grows with the document.
3. A pair is a candidate if the document's sketch lacks no more of the item's than the threshold
   allows. A contained item always passes.
4. Candidates are verified by counting the item's shingles, as text, in the document.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    row_number,
)

from showledger.operators.cleaning import with_computed_once
from showledger.operators.joins import BROADCAST_THRESHOLD_BYTES, join_table, semi_join
from showledger.sources.scratch import checkpoint_to_scratch, staged

# A candidate shares at least this many sketch values with an item that is long enough.
_MIN_SKETCH_HITS = 3
# A shingle of more items is a stock phrase, such as the instruction before each question.
_COMMON_SHINGLE_ITEMS = 4

_WORDS_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}\p{M}]+', 0)"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """The pairs of a document and an item of which it holds `threshold` of the shingles or more.

    Words are runs of letters and digits in lower case, so case, spacing and punctuation hide
    nothing. An item of fewer than `shingle_words` words is searched as one phrase. The items'
    sketches are broadcast if they measure `broadcast_bytes` or less, and else joined with a salt.

    Returns `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and their ratio `containment`.

    Rows without an id or without words match nothing. Repeated rows count once, and items with
    equal texts are each reported. Texts of any length are read whole, other columns are ignored,
    and an empty table on either side gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1."
        )
    share = Fraction(str(threshold))
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", col("text").cast("string")
    )
    items = checkpoint_to_scratch(_items(benchmark, shingle_words, share).distinct())
    sets = checkpoint_to_scratch(items.drop("item_id").dropDuplicates(["set_id"]))
    index = _item_sketches(sets)
    reach = F.min("needed").alias("needed"), F.max("hash").alias("ceiling")
    partitions = index.groupBy("width", "size_class").agg(*reach).collect()
    candidates = checkpoint_to_scratch(
        _find_candidate_pairs(
            _document_sketches(texts, partitions), index, broadcast_bytes
        )
    )
    widths = sorted({row.width for row in partitions})
    found = _verified(candidates, semi_join(texts, candidates, "doc_id"), sets, widths)
    named = join_table(found, items.select("set_id", "item_id"), "set_id")
    containment = "shared_shingles / item_shingles AS containment"
    return named.selectExpr(
        "doc_id", "item_id", "item_shingles", "shared_shingles", containment
    )


def _items(benchmark: DataFrame, shingle_words: int, share: Fraction) -> DataFrame:
    """Each item's shingles and their hashes, how many are `needed`, and its partition."""

    def needed(size: str) -> str:
        return f"(({size}) * {share.numerator}L + {share.denominator - 1}) div {share.denominator}"

    items = benchmark.filter("item_id IS NOT NULL").select(
        "item_id", col("text").cast("string")
    )
    items = with_computed_once(items, "words", expr(_WORDS_SQL)).filter(
        "size(words) > 0"
    )
    by_width = " ".join(
        f"WHEN {n} THEN {_shingle_hashes_sql(n)}" for n in range(1, shingle_words + 1)
    )
    items = items.withColumn(
        "width", least(F.size("words"), lit(shingle_words))
    ).selectExpr(
        "item_id",
        "width",
        f"array_sort(array_distinct({_shingles_sql('width')})) AS shingles",
        f"array_distinct(CASE width {by_width} END) AS hashes",
    )
    largest = "shiftleft(1L, int(size_class))"
    return items.selectExpr(
        "item_id",
        "width",
        "shingles",
        "hashes",
        "unhex(md5(array_join(shingles, '|'))) AS set_id",
        "bigint(size(shingles)) AS item_shingles",
        f"{needed('item_shingles')} AS needed",
        "ceil(log2(item_shingles)) AS size_class",
        f"{largest} - {needed(largest)} + {_MIN_SKETCH_HITS} AS sketch_size",
    )


def _item_sketches(sets: DataFrame) -> DataFrame:
    """Each `hash` of each item's sketch, and the `votes` that a document with the item must get.

    A stock phrase would pair every document that has it with all its items. So it enters a sketch
    only where the item's other shingles are no more than the threshold lets a document lack.
    """
    partition = "width", "size_class", "needed"
    spare = "item_shingles - needed AS spare"
    held = sets.selectExpr(
        "set_id", *partition, "sketch_size", spare, "explode(hashes) AS hash"
    )
    item = Window.partitionBy("set_id")
    place = row_number().over(item.orderBy(asc_nulls_first("count"), "hash"))
    votes = (count("*").over(item) - col("spare")).alias("votes")
    with staged(
        held.groupBy("hash").count().filter(col("count") > _COMMON_SHINGLE_ITEMS)
    ) as stock:
        ranked = join_table(held, stock, "hash", "left").withColumn("place", place)
        sketches = ranked.filter("place <= if(count IS NULL, sketch_size, spare + 1)")
        return checkpoint_to_scratch(
            sketches.select("set_id", *partition, "hash", votes)
        )


def _shingle_start_words_sql(width: int | str) -> str:
    return f"slice(words, 1, greatest(size(words) - {width} + 1, 0))"


def _shingles_sql(width: int | str) -> str:
    shingle = f"array_join(slice(words, i + 1, {width}), ' ')"
    return f"transform({_shingle_start_words_sql(width)}, (word, i) -> {shingle})"


def _shingle_hash_sql(width: int) -> str:
    """The hash of the shingle that begins with `word`, which is `words[i]`."""
    return f"xxhash64({', '.join(['word', *(f'words[i + {n}]' for n in range(1, width))])})"


def _shingle_hashes_sql(width: int) -> str:
    return f"transform({_shingle_start_words_sql(width)}, (word, i) -> {_shingle_hash_sql(width)})"


def _document_sketches(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """Each `hash` of each document's sketch. A repeated shingle gives its hash again."""
    sketched = []
    for width in sorted({row.width for row in partitions}):
        ceilings = " ".join(
            f"WHEN size(words) >= {row.needed + width - 1} THEN {row.ceiling}L"
            for row in sorted(partitions, key=lambda row: -row.ceiling)
            if row.width == width
        )
        sketched.append(
            f"if(i + {width} <= size(words), {_shingle_hash_sql(width)}, NULL)"
        )
        sketched.append(f"CASE {ceilings} END")
    sketched = sketched or ["bigint(NULL)"] * 2
    worded = with_computed_once(texts, "words", expr(_WORDS_SQL))
    placed = worded.select("doc_id", "words", posexplode("words").alias("i", "word"))
    stacked = f"stack({len(sketched) // 2}, {', '.join(sketched)}) AS (hash, ceiling)"
    return (
        placed.selectExpr("doc_id", stacked).filter("hash <= ceiling").drop("ceiling")
    )


def _find_candidate_pairs(
    sketches: DataFrame, index: DataFrame, broadcast_bytes: int
) -> DataFrame:
    index = index.select("set_id", "votes", "hash")
    hits = join_table(sketches, index, "hash", broadcast_bytes=broadcast_bytes)
    counted = hits.groupBy("doc_id", "set_id", "votes").agg(count("*").alias("hits"))
    return counted.filter("hits >= votes").select("doc_id", "set_id")


def _verified(
    candidates: DataFrame, suspects: DataFrame, sets: DataFrame, widths: list[int]
) -> DataFrame:
    """The candidates whose document holds enough of the item's shingles."""
    shingles = f"concat({', '.join(map(_shingles_sql, widths or [1]))})"
    worded = with_computed_once(suspects, "words", expr(_WORDS_SQL))
    held = worded.selectExpr("doc_id", f"explode({shingles}) AS shingle")
    pair = ["doc_id", "set_id", "item_shingles", "needed"]
    shingle = explode("shingles").alias("shingle")
    held = semi_join(held, sets.select(shingle), "shingle")
    wanted = join_table(candidates, sets.drop("hashes"), "set_id").select(
        *pair, shingle
    )
    shared = wanted.join(held, ["doc_id", "shingle"], "left_semi")
    counted = shared.groupBy(*pair).agg(count("*").alias("shared_shingles"))
    return counted.filter("shared_shingles >= needed")
