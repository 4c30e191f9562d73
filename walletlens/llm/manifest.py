"""A tamper-evident list of a dataset's rows: a Merkle tree whose nodes are stored by their digest.

Rows of a tree (say, a language) are numbered in order. Ten levels of hashing at
a time make a record, found by the digest of its top: all nodes below it, down
to its up to 1,024 children. To prove rows, requests descend from the root: the
digits of a row's number choose the child in each record, and the siblings on
the way are collected. Requests that share a record are asked together, so no
record is read once per row below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.llm.common import stored

# Levels that a record spans.
_BITS = 10


def row_digest(*fields: Column) -> Column:
    """SHA-256 of fields, each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _up_to(height: Column, bits: int) -> Column:
    return F.slice(F.array(*map(F.lit, range(bits))), 1, height)


def _all_levels(children: Column, height: Column, bits: int) -> Column:
    """``children`` and the levels above: every two consecutive nodes, or a last one alone, become their hash."""

    def parents(nodes: Column) -> Column:
        turns = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
        return F.transform(turns, lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))

    return F.aggregate(_up_to(height, bits), F.array(children), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, digit: Column, bits: int) -> Column:
    """What stands left and right of the way from a record's child up to its top, level by level; a lone node has neither."""

    def beside(level: Column) -> Column:
        place = F.call_function("shiftright", digit, level)
        other = F.coalesce(F.get(F.get(levels, level), place.bitwiseXOR(F.lit(1))), F.lit(""))
        last = place % 2 == 1
        return F.struct(F.when(last, other).otherwise("").alias("left"), F.when(last, "").otherwise(other).alias("right"))

    return F.transform(_up_to(F.size(levels) - 1, bits), beside)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0) under ``order`` and the tree's size ``n``."""
    sort = ["tree", *order]
    rows = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("at", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("size").over(tree).alias("n"))
    placed = rows.withColumn("part", F.shiftright("at", 33)).join(runs, ["tree", "part"])
    return placed.withColumn("place", F.col("at") - F.col("shift")).drop("at", "part", "shift")


@dataclass
class Tree:
    """Trees of hashes: ``records`` by height (digest, levels), lowest first, and the ``tops`` (tree, digest)."""

    records: list[DataFrame]
    tops: DataFrame


def build_trees(leaves: DataFrame, bits: int = _BITS) -> Tree:
    """Hash up ``leaves`` (tree, place, n, digest), ``n`` of which are in the tree."""
    largest = leaves.agg(F.max("n")).first()[0] or 1
    nodes, records = leaves.select("tree", "place", "n", "digest"), []
    while not records or largest > 1:
        height = F.when(F.col("n") > 1 << bits, bits).when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
        group = nodes.groupBy("tree", F.shiftright("place", bits).alias("place"), "n").agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        made = group.withColumn("levels", _all_levels(F.col("nodes")["digest"], height, bits))
        top = F.get(F.element_at("levels", -1), F.lit(0)).alias("digest")
        record = stored(made.select("tree", "place", F.ceil(F.col("n") / (1 << bits)).alias("n"), "levels", top), "hash-records")
        records.append(record.select("digest", "levels").dropDuplicates(["digest"]))
        nodes = record.select("tree", "place", "n", "digest")
        largest = -(-largest // (1 << bits))
    return Tree(records, nodes.select("tree", "digest"))


def _descend(tree: Tree, start: DataFrame, requests: DataFrame, bits: int) -> DataFrame:
    """Follow ``requests`` (tree, place, row) from the tops in ``start`` down to the leaves.

    ``start`` has tree, digest, above (the siblings further up) and columns to
    hand down. Returns ``row``, the leaf's digest, above and those columns.
    """
    asked, wanted = [], requests
    for _ in tree.records:
        digit = (F.col("place") % (1 << bits)).cast("int").alias("digit")
        parent = F.shiftright("place", bits).alias("place")
        row = F.col("row") if not asked else F.lit(None).alias("row")
        asked.append(wanted.groupBy("tree", parent).agg(F.collect_list(F.struct(digit, row)).alias("asked")))
        wanted = asked[-1]
    found = start.withColumn("place", F.lit(0).cast("long"))
    more = [c for c in start.columns if c not in ("tree", "digest", "above")]
    for records, wanted in zip(reversed(tree.records), reversed(asked), strict=True):

        def step(request: Column) -> Column:
            child = F.get(F.get("levels", F.lit(0)), request["digit"])
            return F.struct(request["digit"].alias("digit"), request["row"].alias("row"), child.alias("digest"), _siblings(F.col("levels"), request["digit"], bits).alias("way"))

        rows = found.join(wanted, ["tree", "place"]).join(records, "digest")
        rows = rows.select("tree", "place", "above", *more, F.explode(F.transform("asked", step)).alias("to"))
        place = (F.col("place") * (1 << bits) + F.col("to.digit")).alias("place")
        found = rows.select("tree", place, "to.digest", "to.row", F.concat("to.way", "above").alias("above"), *more)
    return found.drop("tree", "place")


def prove_rows(rows: DataFrame, bits: int = _BITS) -> DataFrame:
    """Merkle proofs of all ``rows`` (group, key, digest, claim) and whether the claims agree with them.

    Rows of a ``group`` form a tree by ascending ``key``, nulls first; the tops
    of all groups, by name, null first, form the tree of the whole. ``claim`` is
    the digest of the row as somebody else holds it, null if it is the same.

    Columns: group, key, digest, subroot (top of the group), root, proof (the
    siblings from the leaf to the root), folded_root (the root that follows from
    the claim and the proof) and verified (whether it is the root). Rows that
    repeat count each; rows with equal keys stand in the order of their digests.
    An empty table has no root and gives no rows.
    """
    # Names begin with a letter, so that the null group has one too and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    # Written first, since choosing the ranges of a sort reads its input twice.
    rows = stored(rows.select(tree.alias("tree"), "group", "key", "digest", "claim"), "row-digests")
    leaves = _numbered(rows, ["key", "digest"])
    groups = build_trees(leaves, bits)
    heads = _numbered(groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    whole = build_trees(heads, bits)

    none = F.array().cast("array<struct<left:string,right:string>>")
    start = whole.tops.select("tree", "digest", F.col("digest").alias("root"), none.alias("above"))
    tops = _descend(whole, start, heads.select("tree", "place", F.struct("name").alias("row")), bits)
    start = tops.select(F.col("row.name").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "above")
    asked = leaves.select("tree", "place", F.struct("group", "key", "claim").alias("row"))
    found = _descend(groups, start, asked, bits)

    claim = F.coalesce("row.claim", "digest")
    folded = F.aggregate("above", claim, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    siblings = F.filter(F.transform("above", lambda beside: F.concat(beside["left"], beside["right"])), lambda s: s != "")
    proved = found.select("row.group", "row.key", "digest", "subroot", "root", siblings.alias("proof"), folded.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
