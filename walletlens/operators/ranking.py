"""Exact global ranks, running sums and quantiles without a one-task window.

A window ordered over a whole table runs in a single task. Instead, rows are
dealt to ranges of the full sort key, as many as the row count asks for, each
range is ranked in parallel and then shifted by the sizes of the ranges before
it. Ties on a leading sort column are split by the later ones, so one heavily
repeated score does not pile into a single range. Quantiles need no ranks but
those around them and are selected from sketched brackets.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.operators.broadcast import bounded_broadcast
from walletlens.session import cut_lineage

# Rows that one task ranks, however large the table.
_ROWS_PER_RANGE = 500_000


def rank_rows(
    df: DataFrame,
    order: list[tuple[str, bool]],
    within: list[str] | None = None,
    sums: dict[str, Column] | None = None,
    rows_per_range: int = _ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``rank`` (1-based position in ``order`` within the ``within`` groups)
    and, for each entry of ``sums``, its running total up to and including the row.

    ``order`` is a list of (column, ascending) pairs that must order the rows
    totally (end it with a unique key) and hold no nulls.
    """
    within = list(within or [])
    sums = dict(sums or {})
    # The input is read three times (count, sample, ranges).
    df = cut_lineage(df)
    ranges = max(1, -(-df.count() // rows_per_range))
    sort = [F.col(n).asc() if asc else F.col(n).desc() for n, asc in order]
    # Kept, so that the ranks and the sizes below see the same ranges.
    keyed = df.repartitionByRange(ranges, *sort).withColumn("_range", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    local_window = Window.partitionBy("_range", *within).orderBy(*sort)
    running = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_local_rank", F.row_number().over(local_window))
    for name, expr in sums.items():
        local = local.withColumn(f"_local_{name}", F.sum(expr).over(running))
    sizes = keyed.groupBy("_range", *within).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(expr).alias(f"_s_{name}") for name, expr in sums.items()]
    )
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        *within,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    # The window output is already hash-partitioned on (range, group), so this
    # join only moves the small offsets table.
    ranked = local.join(offsets, ["_range", *within], "inner").withColumn(
        "rank", (F.col("_off_n") + F.col("_local_rank")).cast("bigint")
    )
    for name in sums:
        ranked = ranked.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    drop = ["_range", "_local_rank", "_off_n"] + [f"_local_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return ranked.drop(*drop)


def group_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between order statistics.

    Returns one row per group and probability: the group columns, ``prob`` and
    ``value``. Null values are skipped. A sketch brackets each quantile; one
    partial aggregate then counts the values between the brackets and lists
    only those inside, a few in ``accuracy``, so no more than these are ranked.
    """
    rows = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    # Sketched ranks are off by at most 1 / accuracy.
    margin = 5 / accuracy
    edges = [max(0.0, p - margin) for p in sorted(probs)] + [min(1.0, p + margin) for p in sorted(probs)]
    sketch = rows.groupBy(*group_cols).agg(F.percentile_approx("_v", edges, accuracy).alias("_e"))
    brackets = [(F.col("_e")[i], F.col("_e")[len(probs) + i]) for i in range(len(probs))]
    inside, passed = F.lit(False), F.lit(0)
    for low, high in brackets:
        inside = inside | F.col("_v").between(low, high)
        passed = passed + (F.col("_v") > high).cast("int")

    same_group = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    sketch = bounded_broadcast(sketch.select("_e", *[F.col(c).alias(f"_g_{c}") for c in group_cols]), 100_000)
    counts = (
        rows.join(sketch, reduce(and_, same_group))
        .groupBy(*group_cols, passed.alias("_passed"), F.when(inside, F.col("_v")).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
    )
    group = Window.partitionBy(*group_cols)
    upto = F.sum("_c").over(group.orderBy("_from").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*group_cols, "_value", "_c", "_from", "_to", upto.alias("_upto"), F.sum("_c").over(group).alias("_n"))

    def at(rank: Column) -> Column:
        # The rank may also be the first or last one between two brackets.
        first, last = F.col("_upto") - F.col("_c") + 1, F.col("_upto")
        found = F.max(F.when(rank == first, F.col("_from")).when(rank == last, F.col("_to")).when(rank.between(first, last), F.col("_value")))
        return F.coalesce(found, F.raise_error(F.lit("a quantile lies outside its sketched bracket")).cast("double"))

    found = []
    for prob in probs:
        position = (F.col("_n") - 1) * F.lit(float(prob))
        low, high, part = at(F.floor(position) + 1), at(F.ceil(position) + 1), F.max(position - F.floor(position))
        found.append(F.struct(F.lit(float(prob)).alias("prob"), (low + part * (high - low)).alias("value")))
    return ranked.groupBy(*group_cols).agg(F.array(*found).alias("_found")).select(*group_cols, F.inline("_found"))
