"""Benchmark passages inside training documents, found with DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.llm.stage import maybe_in, row_key, stored
from odflow.sources.tables import read_input

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"   # all ASCII but digits and lower-case letters
SHINGLE = 3                # words in a shingle


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; other letters stay as they are. Null gives no words."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, WORD_BREAKS), ""), F.array().cast("array<string>"))


def _shingles(words: Column, width: int) -> Column:
    """One hash per word: of the word and its ``width - 1`` successors (fewer at the end of the text)."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))


def _windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Every run of ``window`` words of each item, or the whole item if it is shorter."""
    words = stored(items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words"))
                   .where(F.size("words") > 0), "items")
    return words.select("item", "words", F.explode(F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))).alias("at")).select(
        "item", F.slice("words", F.col("at"), window).alias("words")).withColumn("window", F.xxhash64("words"))


def _hits(texts: DataFrame, shingles: DataFrame, width: int) -> DataFrame:
    """Where the texts hold any of the given shingles: (key, at, shingle), ``at`` from 0."""
    found = texts.select("key", F.posexplode(_shingles(F.col("words"), width)).alias("at", "shingle"))
    return found.where(maybe_in(F.col("shingle"), shingles)).join(shingles, "shingle", "left_semi").distinct()


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat runs of ``window`` consecutive words of benchmark items.

    Returns one row per document and passage: ``key`` (see ``stage.row_key`` over id and text), ``item``,
    ``start`` and ``length`` in words. Items of fewer words, but not none, count as one run.

    Method: a run is an ordered set of three-word shingles. Documents keep only shingles that some item
    has; a run's rarest shingle, by its count in the documents, is joined first, its place fixes where the
    run would start, and the run must fit into the text; then every other shingle must stand at its place.
    """
    windows = stored(_windows(items, item_col, item_text_col, window), "windows")
    texts = docs.select(row_key(id_col, text_col).alias("key"), words_of(F.col(text_col)).alias("words"))
    passages = None
    for (width,) in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("w")).distinct().collect():
        runs = windows.where(F.least(F.size("words"), F.lit(SHINGLE)) == width)
        parts = stored(runs.dropDuplicates(["window"]).select(
            "window", F.size("words").alias("length"),
            F.posexplode(F.slice(_shingles(F.col("words"), width), F.lit(1), F.size("words") - (width - 1)))
            .alias("offset", "shingle")), "shingles")
        hits = stored(_hits(texts, parts.select("shingle").distinct(), width), "hits")
        counts = hits.groupBy("shingle").agg(F.count("*").alias("n"))
        rarest = parts.join(counts, "shingle").groupBy("window", "length").agg(
            F.min(F.struct("n", "shingle", "offset")).alias("first"), F.count("*").alias("found"))
        rarest = rarest.where(F.col("found") == F.col("length") - (width - 1)).select(
            "window", "length", "first.shingle", "first.offset")
        starts = hits.join(rarest, "shingle").where("at >= offset").select(
            "key", "window", "length", (F.col("at") - F.col("offset")).alias("start"))
        whole = (starts.join(parts.select("window", "offset", "shingle"), "window")
                 .withColumn("at", F.col("start") + F.col("offset")).join(hits, ["key", "at", "shingle"])
                 .groupBy("key", "window", "length", "start").agg(F.count("*").alias("n"))
                 .where(F.col("n") == F.col("length") - (width - 1)))
        found = whole.join(runs.select("item", "window").distinct(), "window").select("key", "item", "start", "length")
        passages = found if passages is None else passages.union(found)
    if passages is None:
        return texts.select("key", F.lit(None).cast(items.schema[item_col].dataType).alias("item"),
                            F.lit(0).alias("start"), F.lit(0).alias("length")).where("false")
    return passages


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document stems from benchmark items: id, ``n_words``, ``n_hit`` (words inside any
    passage of ``find_passages``) and ``items`` (the distinct ids of the items, sorted as strings).

    Null and empty texts have no words and no hits. Repeated rows give equal rows. An item without an id
    still marks words, but is not listed. Without items, nothing is hit. Other columns are ignored.
    """
    passages = stored(find_passages(docs, items, window, id_col, text_col, item_col, item_text_col), "passages")
    seen = F.max(F.col("start") + F.col("length")).over(
        Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("length")
    words = passages.select("key", "start", "length").distinct().select(
        "key", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(seen, F.lit(0)))).alias("new"))
    hit = words.groupBy("key").agg(F.sum("new").cast("long").alias("n_hit")).join(
        passages.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")), "key")
    counted = docs.select(F.col(id_col), row_key(id_col, text_col).alias("key"),
                          F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    return counted.join(hit, "key", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of ``find_passages``; columns stay as they are."""
    found = find_passages(docs, items, window, id_col, text_col).select("key").distinct()
    return docs.join(found, row_key(id_col, text_col) == found["key"], "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-word passages of the benchmark in every document, with a digest of the items they come from."""
    found = contamination(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
