"""Benchmark items that leaked into documents, found by MinHash containment search.

An item is short and a document may be long, so the question is which part of the
item's word shingles the document contains, not how similar the two are.  Each
item is known by the smallest hashes of its shingles.  A shingle of the item is in the
document with a probability equal to the containment, whatever the document's
length.  Items are partitioned by size: per partition, a document only looks up
shingles with hashes as small as that partition's sketches hold, and only if it is
long enough to contain such an item.  Phrases that many items share stay out of the
sketches.  Candidates are then verified with all shingles.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import run_hashes, word_hashes
from tessera.session import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Hashes per item.  With a containment of 0.8, fewer than HIT_SHARE of 16 are found once in a million items.
SKETCH = 16
HIT_SHARE = 0.3
# A shingle that more items share is a stock phrase.  It enters a sketch only if the item has too few others,
# for else every document with the phrase would be compared with every such item.
COMMON_ITEMS = 8


def _with_words(rows: DataFrame, text: str, name: str) -> DataFrame:
    """`rows` with the hashes of the text's words; letter case and punctuation don't matter."""
    split = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return rows.withColumn(name, word_hashes(F.filter(split, lambda w: w != "")))


def _items(benchmark: DataFrame) -> DataFrame:
    """Items as (item, item_id, width, shingles, size), without those that have no words.

    An item of fewer than SHINGLE_WORDS words is one shingle of its own width.  Shingles are in
    order of their hashes, but those that many items share come last.
    """
    rows = _with_words(benchmark.select("item_id", "text"), "text", "words").where(F.size("words") > 0)
    rows = stage(
        rows.select("item_id", F.xxhash64("text").alias("item"), F.least(F.lit(SHINGLE_WORDS), F.size("words")).alias("width"),
                    F.array_distinct(run_hashes(F.col("words"), SHINGLE_WORDS)).alias("shingles")),
        "benchmark-shingles",
    )
    once = rows.dropDuplicates(["item"]).select("item", F.explode("shingles").alias("h"))
    common = once.groupBy("h").agg(F.count("*").alias("n")).where(F.col("n") > COMMON_ITEMS)
    shared = once.join(common, "h").groupBy("item").agg(F.collect_list("h").alias("shared"))
    sorted_all = F.array_sort("shingles")
    late = F.array_intersect(sorted_all, F.coalesce("shared", F.array().cast("array<bigint>")))
    ordered = rows.join(shared, "item", "left").withColumn("shingles", F.concat(F.array_except(sorted_all, late), late))
    return stage(ordered.drop("shared").withColumn("size", F.size("shingles")), "benchmark-items")


def _look_up_to(items: DataFrame, runs: Column) -> Column:
    """The largest hash worth looking up for a document with these shingles."""
    partitions = (
        items.where(F.col("width") == SHINGLE_WORDS)
        .groupBy(F.floor(F.log2("size")).alias("p"))
        .agg(F.min("size").alias("least"), F.max(F.array_max(F.slice("shingles", 1, SKETCH))).alias("top"))
        .orderBy("p")
        .collect()  # one row per power of two
    )
    limits = [F.when(F.size(runs) >= MIN_CONTAINMENT * r["least"], F.lit(r["top"])) for r in partitions]
    return F.greatest(*limits, F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))


def _short_runs(items: DataFrame, words: Column) -> Column:
    """Hashes of a document's runs that are as long as the items of fewer than SHINGLE_WORDS words."""
    widths = [r.width for r in items.where(F.col("width") < SHINGLE_WORDS).select("width").distinct().collect()]
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(none, *[F.when(F.size(words) >= w, run_hashes(words, w)).otherwise(none) for w in widths]))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item.

    Returns one row per pair of document and item that it contains to MIN_CONTAINMENT
    or more: doc_id, item_id, n_shingles (distinct five-word shingles of the item),
    n_shared (those in the document), containment and text_key (a 64-bit hash of the
    document's text, which tells apart rows that share an id).  An item of fewer than five words is
    one shingle: a document contains it if its words follow each other there.  So leave out items
    of a single common word.  Null and empty texts contain nothing.  Repeated rows give one result.
    """
    items = _items(benchmark)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    short = _short_runs(items, F.col("words"))
    shingled = _with_words(keyed, "text", "words").select(
        "doc_id", "text_key", run_hashes(F.col("words"), SHINGLE_WORDS).alias("shingles"), short.alias("short")
    )
    worth = F.filter("shingles", lambda h: h <= F.col("limit"))
    probes = shingled.withColumn("limit", _look_up_to(items, F.col("shingles"))).select(
        "doc_id", "text_key", F.explode(F.concat(F.coalesce(worth, F.array().cast("array<bigint>")), "short")).alias("h")
    )
    sketches = stage(
        items.select("item", "size", F.explode(F.slice("shingles", 1, SKETCH)).alias("h")).distinct(), "benchmark-sketches"
    )
    hits = probes.join(sketches, "h").groupBy("doc_id", "text_key", "item", "size").agg(F.count_distinct("h").alias("hits"))
    pairs = stage(
        hits.where(F.col("hits") >= HIT_SHARE * F.least(F.lit(SKETCH), F.col("size"))).select("doc_id", "text_key", "item"),
        "leak-candidates",
    )
    suspects = pairs.select(F.col("doc_id").alias("suspect_id"), F.col("text_key").alias("suspect_key")).distinct()
    same = keyed["text_key"] == F.col("suspect_key")
    texts = keyed.join(suspects, same & keyed["doc_id"].eqNullSafe(F.col("suspect_id")), "left_semi").distinct()
    held = F.array_distinct(F.concat(run_hashes(F.col("words"), SHINGLE_WORDS), short))
    full = _with_words(texts, "text", "words").select(
        F.col("doc_id").alias("full_id"), F.col("text_key").alias("full_key"), held.alias("held")
    )
    both = pairs.join(full, (F.col("text_key") == F.col("full_key")) & F.col("doc_id").eqNullSafe(F.col("full_id"))).join(items, "item")
    return (
        both.select(
            "doc_id", "item_id", F.col("size").cast("long").alias("n_shingles"),
            F.size(F.array_intersect("shingles", "held")).cast("long").alias("n_shared"), "text_key",
        )
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
        .select("doc_id", "item_id", "n_shingles", "n_shared", "containment", "text_key")
        .distinct()
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no benchmark item, with all their columns."""
    found = stage(leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct(), "leaks")
    same = (F.xxhash64(docs["text"]) == found["leak_key"]) & docs["doc_id"].eqNullSafe(found["leak_id"])
    return docs.join(found, same, "left_anti")
