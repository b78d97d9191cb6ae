"""Groups of near-copies: documents whose word-shingle sets have a high Jaccard similarity."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.llm.components import components
from odflow.llm.shingles import shingle_set
from odflow.llm.stage import maybe_in, row_key, stored
from odflow.sources.tables import read_input

LETTERS_PER_BUCKET = 1000             # the table of shingle counts grows with the corpus, so that rare ones stay apart from common ones,
BUCKETS = (1 << 16, 1 << 23)          # between these sizes
COUNTS_PER_ROW = 1 << 16
SIGNATURE_WORDS = 16      # 64-bit words of a document's bitmap signature


def _rarity(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each hash bucket are, counted over the whole corpus, as the logarithm in steps of 1/8."""
    letters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = min(max(1 << (letters // LETTERS_PER_BUCKET).bit_length(), BUCKETS[0]), BUCKETS[1])

    def count(batches):
        total = np.zeros(size, dtype=np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingle_set(text, width) % np.uint64(size)).astype(np.int64), 1)
        for at in range(0, size, COUNTS_PER_ROW):
            if total[at:at + COUNTS_PER_ROW].any():
                yield pd.DataFrame({"at": [at], "counts": [total[at:at + COUNTS_PER_ROW].tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint32).astype(np.float64) for c in rows["counts"])
        steps = np.minimum(np.round(8 * np.log2(1 + total)), 255).astype(np.uint8)
        return pd.DataFrame({"at": rows["at"].iloc[:1], "steps": [steps.tobytes()]})
    rarity = np.zeros(size, dtype=np.uint8)
    counted = texts.select("text").mapInPandas(count, "at long, counts binary").groupBy("at").applyInPandas(add, "at long, steps binary")
    for r in counted.collect():
        rarity[r["at"]:r["at"] + COUNTS_PER_ROW] = np.frombuffer(r["steps"], np.uint8)
    return rarity


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the parities of the shingles' hash buckets, in 64-bit words; their number is a power of two and
    grows with the text, so that the bitmap of a long text tells as much as that of a short one."""
    bits = max(64 * SIGNATURE_WORDS, 1 << int(len(shingles) - 1).bit_length())
    odd = np.bincount(((shingles >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(rarity, width: int, percent: int):
    """Per text: its number of shingles, their bitmap, folded to a fixed size and, for long texts, whole, and its rarest
    shingles, so many that two similar texts share at least one of them."""

    def run(batches):
        for batch in batches:
            out = []
            for key, text in zip(batch["key"], batch["text"]):
                s = shingle_set(text, width)
                n = len(s)
                if n:
                    bitmap = _parities(s)
                    folded = np.bitwise_xor.reduce(bitmap.reshape(-1, SIGNATURE_WORDS), axis=0)
                    order = np.lexsort((s, rarity.value[(s % np.uint64(len(rarity.value))).astype(np.int64)]))
                    out.append((key, n, folded, bitmap if len(bitmap) > SIGNATURE_WORDS else None,
                                s[order[:n - -(-percent * n // 100) + 1]].view(np.int64)))
            yield pd.DataFrame(out, columns=["key", "n", "signature", "bitmap", "rare"])
    return run


def _long_texts_agree(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those of long texts whose whole bitmaps differ in too many bits. That spares
    fetching their texts. Of bitmaps of different sizes, the larger is folded first."""
    whole = sketches.where(F.col("bitmap").isNotNull()).select("key", "n", "bitmap")
    side = lambda end, name: whole.select(F.col("key").alias(end), F.col("n").alias(f"n_{name}"), F.col("bitmap").alias(name))
    both = pairs.join(side("a", "x"), "a", "left").join(side("b", "y"), "b", "left")
    size = F.least(F.size("x"), F.size("y"))
    xor = lambda p, q: p.bitwiseXOR(q)
    folded = lambda c: F.when(F.size(c) == size, F.col(c)).when(F.size(c) == 2 * size, F.zip_with(F.slice(c, F.lit(1), size), F.slice(c, size + 1, size), xor))
    differ = F.aggregate(F.zip_with(folded("x"), folded("y"), xor), F.lit(0), lambda total, word: total + F.bit_count(word))
    n = F.col("n_x") + F.col("n_y")
    return both.where(F.coalesce((100 + percent) * (n - differ) >= 2 * percent * n, F.lit(True))).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact shingle sets are similar enough, by intersecting sorted arrays."""
    def run(batches):
        for batch in batches:
            last, left, keep = None, None, []
            for a, x, y in zip(batch["a"], batch["x"], batch["y"]):
                if a != last:
                    last, left = a, shingle_set(x, width)
                right = shingle_set(y, width)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]
    wanted = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "wanted")
    texts = stored(texts.where(maybe_in(F.col("key"), wanted)).join(wanted, "key", "left_semi").dropDuplicates(["key"]), "texts")
    both = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("y")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("x")), "a"))
    return both.select("a", "b", "x", "y").mapInPandas(run, "a long, b long")


def _apart(rows: DataFrame, group: str) -> DataFrame:
    """Rows whose shingle occurs in more than one group; minima and maxima are combined before any shuffle."""
    mixed = rows.groupBy("shingle").agg(F.min(group).alias("lo"), F.max(group).alias("hi")).where("lo < hi")
    return rows.join(mixed.select("shingle"), "shingle", "left_semi")


def _can_overlap(percent: int) -> Column:
    """Sizes and places allow rows x and y of one shingle to be similar enough.

    The overlap is at most what precedes and what follows the shared shingle in both.
    """
    most = F.least("x.place", "y.place") + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & ((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))))


def _bits_agree(percent: int) -> Column:
    """The bitmaps of x and y allow them to be similar enough: each bit in which they differ is a shingle
    that only one of them has."""
    differ = sum((F.bit_count(F.col("x.signature")[i].bitwiseXOR(F.col("y.signature")[i])) for i in range(SIGNATURE_WORDS)), F.lit(0))
    both = F.col("x.n") + F.col("y.n")
    return (100 + percent) * (both - differ) >= 2 * percent * both


def _ends() -> list[Column]:
    return [F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")]


def _leader_pairs(rows: DataFrame, facts: DataFrame, percent: int, mixed: bool) -> DataFrame:
    """Each text with its shingle's leader, if that is in another group and can be similar. The leader is
    the least text, which is the same for many shingles, or, if ``mixed``, one drawn anew for each shingle."""
    row = F.struct((F.xxhash64("shingle", "key") if mixed else F.lit(0)).alias("draw"), "key", "n", "place", "group")
    leaders = rows.groupBy("shingle").agg(F.min(row).alias("y"))
    pairs = rows.select("shingle", row.alias("x")).join(leaders, "shingle").where("x.group != y.group").where(
        _can_overlap(percent)).select(*_ends()).distinct()
    fact = F.struct("n", "signature")
    return pairs.join(facts.select(F.col("key").alias("a"), fact.alias("x")), "a").join(
        facts.select(F.col("key").alias("b"), fact.alias("y")), "b").where(_bits_agree(percent)).select("a", "b")


def _tile_pairs(rows: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups in tiles of one shingle and two neighbouring size bands. Similar sets
    differ in size by less than a band. A pair that shares a run of rare shingles, as copies of one passage do,
    is found at the first of the run only."""
    step = max(math.log(100 / percent), 1e-3) * (1 + 1e-9)
    row = F.struct("key", "n", "place", "signature", "group", "before")
    rows = rows.join(facts.select("key", "signature"), "key").withColumn("band", F.floor(F.log("n") / step))
    x = rows.select("shingle", "band", row.alias("x"))
    y = rows.select("shingle", F.explode(F.array("band", F.col("band") - 1)).alias("band"), row.alias("y"))
    once = F.struct("x.n", "x.key") < F.struct("y.n", "y.key")
    first = ~F.coalesce(F.col("x.before") == F.col("y.before"), F.lit(False))
    return x.join(y, ["shingle", "band"]).where((F.col("x.group") != F.col("y.group")) & once & first & _can_overlap(percent) & _bits_agree(percent)).select(
        *_ends()).distinct()


def _text_groups(docs: DataFrame, text_col: str, width: int, percent: int) -> DataFrame:
    """Every distinct text that has shingles: the hash ``key`` of the text, their number ``n`` and its ``group``."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(texts, width))
    sketches = stored(texts.mapInPandas(_sketches(rarity, width, percent), "key long, n int, signature array<long>, bitmap array<long>, rare array<long>")
                      .dropDuplicates(["key"]), "sketches")
    facts = sketches.select("key", "n", "signature")
    rare = sketches.select("key", "n", "rare", F.posexplode("rare").alias("place", "shingle")).select(
        "key", "n", "place", "shingle", F.get("rare", F.col("place") - 1).alias("before"))
    shared = stored(_apart(rare, "key"), "shared")
    links, groups = None, None
    for pairs_of in (partial(_leader_pairs, mixed=False), partial(_leader_pairs, mixed=True), _tile_pairs):
        grouped = shared.withColumn("component", F.lit(None).cast("long")) if groups is None else shared.join(
            groups.withColumnRenamed("node", "key"), "key", "left")
        apart = _apart(grouped.withColumn("group", F.coalesce("component", "key")).drop("component"), "group")
        pairs = stored(_long_texts_agree(pairs_of(apart, facts, percent), sketches, percent), "pairs")
        found = stored(_verified(pairs, texts, width, percent), "links")
        links = found if links is None else links.union(found)
        groups = components(links)
    return facts.select("key", "n").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "n", F.coalesce("component", "key").alias("group"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """The group of near-copies of each row: the id column, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of distinct ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. A group is a connected component, named by its smallest id. Words are
    split at ASCII white space and compared with ASCII case ignored; a text of fewer than ``width`` words
    has one shingle.

    Method: equal texts are one unit. Two similar texts share one of their rarest shingles. Each text is
    first compared with one or two texts per shared shingle, its leaders, which finds most groups in linear
    time. Then texts of groups still apart are joined in size-banded tiles. Both times the bit counts of hashed
    bitmaps bound the overlap from above, and what passes is verified by intersecting sorted shingle arrays.
    No link between groups is missed, and the pairs within a known group are never listed. Texts and shingles
    are told apart by 64-bit hashes.

    Null and blank texts have no shingles and form groups of their own; repeated rows share a group;
    a group without any id has a null ``component_id``. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).isNull().alias("blank"))
    named = rows.join(_text_groups(docs, text_col, width, percent), "key", "left").select(
        "id", F.when(F.col("blank"), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_shingles"), "group")
    names = named.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("name"))
    return named.join(names, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-copies: the one with the smallest id, then the smallest text hash.

    Rows without an id stay only if no row with an id is in their group. Ids need not be unique: different
    texts under one id, or without any, are different documents. Of rows with the same id and text one stays,
    also of those without shingles, which are in no group.
    """
    key = row_key(id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).isNull().alias("blank"), key.alias("_row"))
    grouped = rows.join(_text_groups(docs, text_col, width, percent), "key", "left")
    own = F.when(F.col("blank") | F.col("group").isNull(), F.col("_row"))
    first = stored(grouped.groupBy(own.alias("own"), F.when(own.isNull(), F.col("group")).alias("group")).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key", "_row")).alias("first")).select("first._row"), "first")
    kept = docs.select(key.alias("_row"), F.struct("*").alias("doc")).join(first, "_row", "left_semi")
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return kept.select("doc", place.alias("place")).where("place = 1").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all documents: four-word shingles, Jaccard similarity of at least 0.85."""
    return near_copy_groups(read_input(spark, folder, "documents"), width=4, percent=85)
