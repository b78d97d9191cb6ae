"""Mixing sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.llm.stage import row_key, stored
from odflow.operators.ranking import rank_all
from odflow.sources.tables import read_input

WEIGHTS = (1, 2, 3)       # given to the sources in turn
SLICES = 4096             # hash slices of a source, so that no task orders a whole source
_SLICE_SHIFT = 52         # a slice is the top 12 bits of the 64-bit hash


def n_words(text: Column) -> Column:
    """The number of words, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Adds ``target``: each source's share of the total size by weight, at most ``epochs`` times its own size.

    Takes the columns ``size`` and ``weight``. Sources above their cap are held there and the excess is
    shared among the others by weight, until none is above. Each round sums the table once; only two
    sums reach the driver.
    """
    cap, level = F.col("size") * F.lit(float(epochs)), 0.0
    total = sources.agg(F.sum("size")).first()[0] or 0
    while True:
        held = cap < F.lit(level) * F.col("weight")
        full, open_weight = sources.agg(F.sum(F.when(held, cap).otherwise(0.0)), F.sum(F.when(held, 0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - full) / open_weight <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = (total - full) / open_weight


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), row_key(id_col, text_col))
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), row_key(source_col).alias("source_key"),
                       n_words(F.col(text_col)).alias("size"), draw.alias("draw"))


def _copies() -> Column:
    """How often the mix takes a document: whole rounds, and once more if its draw lies before the source's cut.
    For the source's ``swap`` document, the second part is the other way round."""
    part = F.shiftright("draw", _SLICE_SHIFT)
    more = (part < F.col("cut_slice")) | ((part == F.col("cut_slice")) & (F.col("draw") <= F.col("cut_draw")))
    return (F.col("rounds") + (F.coalesce(more, F.lit(False)) != F.col("draw").eqNullSafe(F.col("swap"))).cast("int")).cast("int")


def mixing_plan(sized: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Per source: its size, weight, target, whole rounds, and where the seeded order of its documents is
    cut so that the rest of the target is met to within half a document. The one document whose change
    brings the source nearest to its target is then swapped in or out."""
    slices = stored(sized.groupBy("source", "source_key", F.shiftright("draw", _SLICE_SHIFT).alias("slice"))
                    .agg(F.sum("size").alias("words")), "slices")
    sources = slices.groupBy("source", "source_key").agg(F.sum("words").alias("size")).withColumn("no_source", F.col("source").isNull())
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), F.pmod(F.col("position") - 1, F.lit(len(WEIGHTS))) + 1)
    ranked = rank_all(sources, ["no_source", "source"]).withColumn("weight", weight)
    plan = capped_targets(stored(ranked, "sources"), epochs)
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = plan.select("source_key", "size", "weight", "target", F.floor(ratio).cast("int").alias("rounds"),
                       ((ratio - F.floor(ratio)) * F.col("size")).alias("rest"))
    before = F.sum("words").over(Window.partitionBy("source_key").orderBy("slice")) - F.col("words")
    cut = (slices.select("source_key", "slice", before.alias("before")).join(plan, "source_key").where("before < rest")
           .groupBy("source_key").agg(F.max(F.struct("slice", "before", "rest")).alias("c"))
           .select("source_key", F.col("c.slice").alias("cut_slice"), F.col("c.before").alias("before"), F.col("c.rest").alias("left")))
    cut = stored(cut, "cuts")
    here = sized.select("source_key", "size", "draw").join(cut, "source_key").where(F.shiftright("draw", _SLICE_SHIFT) == F.col("cut_slice"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source_key").orderBy("draw")) - F.col("size") / 2
    last = here.select("source_key", "draw", "left", reached.alias("reached")).where("reached <= left").groupBy("source_key").agg(F.max("draw").alias("cut_draw"))
    plan = plan.join(cut.select("source_key", "cut_slice"), "source_key", "left").join(last, "source_key", "left")
    plan = stored(plan.withColumn("swap", F.lit(None).cast("long")), "plan")
    drawn = sized.select("source_key", "draw", F.col("size").alias("n")).join(plan, "source_key").withColumn(
        "more", _copies() - F.col("rounds"))
    gap = drawn.groupBy("source_key").agg((F.first("rest") - F.sum(F.col("n") * F.col("more"))).alias("gap"))
    left = F.abs(F.col("gap") - F.when(F.col("more") > 0, -F.col("n")).otherwise(F.col("n")))
    swap = (drawn.where("rest > 0").join(gap, "source_key").where(left < F.abs("gap")).groupBy("source_key")
            .agg(F.min(F.struct(left.alias("left"), "draw")).alias("s")).select("source_key", F.col("s.draw").alias("swap")))
    return plan.drop("rest", "swap").join(swap, "source_key", "left")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, or left out.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ...; together they share the total number
    of words. No document is taken more than ``epochs`` times (rounded up to a whole number). The same
    seed and rows give the same mix. Empty and null texts have no words and follow their source's rounds.
    """
    plan = stored(mixing_plan(stored(_sized(docs, id_col, text_col, source_col, seed), "sized"), epochs), "mix")
    draw = F.xxhash64(F.lit(seed), row_key(id_col, text_col))
    taken = docs.select(F.struct("*").alias("doc"), row_key(source_col).alias("source_key"), draw.alias("draw")).join(plan.drop("size"), "source_key")
    return taken.where(_copies() > 0).select("doc", F.explode(F.sequence(F.lit(1), _copies()))).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with each source's size and target."""
    sized = stored(_sized(read_input(spark, folder, "documents"), "doc_id", "text", "source", 17), "sized")
    plan = stored(mixing_plan(sized), "mix").withColumnRenamed("size", "source_size")
    return sized.join(plan, "source_key").select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                                 (_copies() * F.col("size")).alias("taken"))
