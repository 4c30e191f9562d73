"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

A fingerprint has 8 bytes. Two that differ in at most 3 bits differ in at most
3 bytes, so at least 5 bytes agree in value and position. The index lists
fingerprints by four of their bytes, for the 14 sets of four positions of which
one avoids any three differing ones. Inside a list the positional bytes that a
pair shares are counted, pairs with too few are dropped, and the rest is
verified bit by bit. Lists hold each distinct fingerprint once, and what leaves
a list is a tree over its linked members, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.common import salted_lookup, stored
from walletlens.llm.components import connected_components

# Sets of four byte positions whose exclusive-or is 0: every three positions
# lie in exactly one of them, and the other four positions are a set too.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
# Lists longer than this look up each fingerprint's near values instead of comparing pairs.
_LONG_LIST = 50_000


def fingerprint(text: str | None, width: int) -> int:
    """Signed 64-bit SimHash of the ``width``-word shingles of a text.

    A text with fewer words is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, width) for t in batch["text"]), np.int64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(scan, "doc_id long, fingerprint long")


def _tree(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest linked member of each of ``size`` members, given links a-b."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    differ = a ^ b
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    near = np.flatnonzero(shared >= 8 - max_bits)
    return near[np.bitwise_count(differ[near]) <= max_bits]


def _links(group: np.ndarray, value: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group, the first row of each row's linked members."""
    size = len(value)
    ends = np.searchsorted(group, group, side="right")
    root, left, right, held = np.arange(size), [], [], 0

    def settle() -> None:
        nonlocal root, left, right, held
        root = _tree(np.concatenate([np.arange(size), *left]), np.concatenate([root, *right]), size)
        left, right, held = [], [], 0

    def add(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal held
        left.append(a)
        right.append(b)
        held += len(a)
        if held > 1 << 20:
            settle()

    long = (ends - np.searchsorted(group, group)) > _LONG_LIST
    rows, step = np.flatnonzero(~long), 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[_near(value[rows], value[rows + step], max_bits)]
        add(near, near + step)
        step += 1
    for first in np.unique(np.searchsorted(group, group[long])):
        own = value[first : ends[first]]
        order = np.argsort(own)
        varied = np.flatnonzero([np.any((own ^ own[0]) >> np.uint64(bit) & np.uint64(1)) for bit in range(64)])
        for n in range(1, max_bits + 1):
            for bits in combinations(varied, n):
                other = own ^ np.uint64(sum(1 << int(x) for x in bits))
                place = np.minimum(np.searchsorted(own, other, sorter=order), len(own) - 1)
                hit = np.flatnonzero(own[order[place]] == other)
                add(first + hit, first + order[place[hit]])
    settle()
    return root


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all rows of ``prints`` (node, fingerprint) at most ``max_bits`` apart.

    Fingerprints must be distinct. ``max_bits`` is 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    keys = []
    for i, places in enumerate(POSITION_SETS):
        mask = sum(0xFF << (8 * p) for p in places)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")))
    lists = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.*", "node", "fingerprint")
    of_list = Window.partitionBy("set", "bytes")
    lists = lists.withColumn("members", F.count("*").over(of_list)).where("members > 1").drop("members")
    lists = lists.sortWithinPartitions("set", "bytes", "node")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows["set"].to_numpy(), rows["bytes"].to_numpy()
        group = np.cumsum(np.r_[0, (np.diff(key[0]) != 0) | (key[1][1:] != key[1][:-1])])
        root = _links(group, rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        tied = np.flatnonzero(root != np.arange(len(root)))
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node[tied], "b": node[root[tied]]})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            # The last list may go on in the next batch.
            last = batch.iloc[-1]
            open_ = (batch["set"].to_numpy() == last["set"]) & (batch["bytes"].to_numpy() == last["bytes"])
            if open_.all() and (not kept or (kept[0]["set"].iloc[0] == last["set"] and kept[0]["bytes"].iloc[0] == last["bytes"])):
                kept.append(batch)
                continue
            yield link(pd.concat([*kept, batch[~open_]]))
            kept = [batch[open_]]
        if kept:
            yield link(pd.concat(kept))

    return lists.mapInPandas(scan, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable over links, the document's own
    if it has none. Null, empty and blank texts all have fingerprint 0 and are
    linked like any others. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, width), "fingerprints")
    groups = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "distinct-fingerprints")
    found = connected_components(near_links(groups.select("node", "fingerprint"), max_bits))
    groups = groups.join(found, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    shared = groups.where("copies > 1 or component_id != node").select("fingerprint", "component_id")
    joined = salted_lookup(rows, stored(shared, "shared-fingerprints"), "fingerprint", F.col("doc_id"))
    return joined.select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
