"""Merkle proofs against a plain recomputation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from walletlens.llm import manifest

SCHEMA = "group string, key long, digest string, claim string, place int, tree string, n string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves):
    """The top of a run of leaves and each leaf's siblings, (left, right) by level."""
    ways, level, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, below in enumerate(members):
            other = i ^ 1
            beside = ("", "") if other >= len(level) else (level[other], "") if i % 2 else ("", level[other])
            for leaf in below:
                ways[leaf].append(beside)
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return level[0], ways


@pytest.mark.parametrize("bits", [2, 10])
def test_proofs_match_recomputation(spark, bits):
    sizes = {None: 1, "": 2, "de": 37, "en": 9, "fr": 16, "é": 5}
    rows = [(g, (i * 7) % n - 2, digest(str(g), str((i * 7) % n))) for g, n in sizes.items() for i in range(n)]
    rows = [(g, k, d, digest("changed") if k % 3 == 0 else None, 0, "x", "y") for g, k, d in rows]
    got = {(r["group"], r["key"]): r for r in manifest.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), bits).collect()}
    trees = defaultdict(list)
    for group, key, leaf, claim, *_ in sorted(rows, key=lambda r: r[1]):
        trees[group].append((key, leaf, claim))
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: plain_proofs([leaf for _, leaf, _ in trees[g]]) for g in names}
    root, upper = plain_proofs([tops[g][0] for g in names])
    assert len(got) == len(rows)
    for at, group in enumerate(names):
        subroot, ways = tops[group]
        for (key, leaf, claim), way in zip(trees[group], ways, strict=True):
            row, node = got[group, key], claim or leaf
            for left, right in way + upper[at]:
                node = digest(left, node, right)
            assert (row["digest"], row["subroot"], row["root"], row["folded_root"]) == (leaf, subroot, root, node)
            assert row["proof"] == [a + b for a, b in way + upper[at] if a + b]
            assert row["verified"] == (node == root) == (claim is None)


def test_repeated_rows_missing_keys_and_empty_table(spark):
    rows = [("a", None, digest("1"), None, 0, "x", "y"), ("a", 5, digest("2"), None, 0, "x", "y"), *[("a", 5, digest("3"), None, 0, "x", "y")] * 40]
    found = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA), bits=2)
    # Rows with the same key stand in the order of their digests.
    assert found.count() == 42 and found.where("verified").count() == 42
    root, _ = plain_proofs([digest("1"), *[digest("3")] * 40, digest("2")])
    assert {r["root"] for r in found.collect()} == {root}
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, "é:", None, "")], "a long, b string, c string, d string").select(manifest.row_digest(*map(F.col, "abcd"))).first()[0]
    assert row == digest("2:12", "3:é:", "-", "0:")
