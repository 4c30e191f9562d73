"""Mixing sources to target weights by Pareto order sampling, in built-in functions only.

Each source gets a target: its weight's share of the whole, but at most a few
times its own size. Every document is first taken as many whole times as fits
into the target. The rest of the target is filled with a sample: documents are
ranked by the odds of a random number over the odds of being included, and the
lowest ranks are taken until the words are used up.

The random number is a hash of the document id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.common import WORD, stored

# Ranks are cut into this many ranges, twice, before single documents are
# compared, so that no task orders more than a millionth of a source.
_RANGES = 1024


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``, ``weight``).

    The budget, ``share`` of all sizes, is dealt by weight; a source stops at
    ``max_repeats`` times its size, and the excess goes to the others by weight
    until none is above. Sources without words get 0.
    """
    everything = Window.partitionBy()
    full = F.col("source_size") * F.lit(max_repeats)
    # Sources fill up in the order of size over weight: one is full if dealing
    # the rest of the budget among it and all later ones overfills it.
    order = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sources.withColumn("_budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("_rest", F.col("_budget") - F.coalesce(F.sum(full).over(before), F.lit(0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("_level", F.col("_rest") / F.col("_weights"))
        .withColumn("_full", F.col("_level") * F.col("weight") >= full)
        .withColumn("_open", F.min(F.when(~F.col("_full"), F.struct(F.col("source_size") / F.col("weight"), "_level"))).over(everything))
    )
    target = F.when(F.col("_full"), full).otherwise(F.col("_open._level") * F.col("weight"))
    return ranked.withColumn("target", target.cast("double")).select(*sources.columns, "target")


def _rank(salt: int) -> Column:
    """Position of a document in the order, between 0 and 1, growing with its Pareto rank."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(salt), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    ratio = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    return F.when(F.col("chance") > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def _reach(parts: DataFrame, by: str, words: Column) -> DataFrame:
    """For each source the first row, in the order of ``by``, at which the running sum passes ``left``."""
    window = Window.partitionBy("source").orderBy(by)
    passed = parts.withColumn("_sum", F.sum(words).over(window)).where("_sum > left")
    first = F.min_by(F.struct(F.col(by).alias("at"), (F.col("left") - F.col("_sum") + words).alias("left")), by)
    return passed.groupBy("source").agg(first.alias("_hit")).select("source", "_hit.*")


def plan_mix(sized: DataFrame, targets: DataFrame, salt: int = 42) -> DataFrame:
    """One row per source that says which of its documents the mix takes.

    ``sized`` has doc_id, source and size. Columns: ``copies`` every document
    is taken, ``chance`` of one more, ``cut``, the rank up to which documents
    get it, and ``filler``, the one further document whose size fits best into
    what is then missing.
    """
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (
        targets.withColumn("copies", F.floor(times))
        .withColumn("chance", times - F.floor(times))
        .withColumn("left", F.col("chance") * F.col("source_size"))
    )
    plan = stored(plan, "mix-targets")
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).where("chance > 0").select(
        "doc_id", plan["source"], "size", "left", _rank(salt).alias("rank")
    )
    rows = stored(rows, "mix-ranks")

    part = rows
    for level in (_RANGES, _RANGES * _RANGES):
        ranges = part.groupBy("source", F.floor(F.col("rank") * level).alias("range"), "left").agg(F.sum("size").alias("size"))
        hit = _reach(ranges, "range", F.col("size"))
        hit = hit.select(F.col("source").alias("_source"), F.col("at").alias("_at"), F.col("left").alias("_left"))
        inside = part.join(hit, part["source"].eqNullSafe(hit["_source"]) & (F.floor(part["rank"] * level) == hit["_at"]))
        part = inside.withColumn("left", F.col("_left")).drop("_source", "_at", "_left")
    at_rank = part.groupBy("source", "rank", "left").agg(F.sum("size").alias("size"))
    cut = _reach(at_rank, "rank", F.col("size")).select(F.col("source").alias("_source"), F.col("at").alias("cut"), F.col("left").alias("gap"))
    cut = stored(cut, "mix-cuts")

    later = rows.join(cut, rows["source"].eqNullSafe(cut["_source"])).where("rank >= cut and size < 2 * gap")
    filler = later.groupBy("_source").agg(F.min_by("doc_id", F.struct(F.abs(F.col("size") - F.col("gap")), "rank")).alias("filler"))
    filler = filler.withColumnRenamed("_source", "_filled")
    plan = plan.join(cut, plan["source"].eqNullSafe(cut["_source"]), "left")
    plan = plan.join(filler, plan["source"].eqNullSafe(filler["_filled"]), "left")
    return stored(plan.select("source", "source_size", "target", "copies", "chance", "cut", "filler"), "mix-plan")


def apply_mix(sized: DataFrame, plan: DataFrame, salt: int = 42) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words taken, repeats counted) to ``sized``."""
    plan = plan.withColumnRenamed("source", "_source").withColumnRenamed("copies", "_whole")
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["_source"]), "left")
    more = (F.col("chance") > 0) & (F.col("cut").isNull() | (_rank(salt) < F.col("cut")) | F.col("filler").eqNullSafe(F.col("doc_id")))
    copies = F.col("_whole") + F.when(more, 1).otherwise(0)
    return (
        rows.withColumn("copies", copies.cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_source", "_whole", "chance", "cut", "filler")
    )


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``weight`` to one row per source: ``weights`` in turn, in the order of names, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3, salt: int = 42) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken of every row of ``docs`` (doc_id, source, text).

    A null text has size 0, a null source is a source of its own. Rows with the
    same doc_id share one decision. Other columns are ignored; an empty table
    gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, weights), share, max_repeats)
    return apply_mix(sized, plan_mix(sized, targets, salt), salt).drop("source")
