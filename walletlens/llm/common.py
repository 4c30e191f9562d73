"""Shared helpers: intermediate tables, skew-proof lookups, fast word hashing."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.session import require_checkpoint_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name inside the cluster's shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a frame that reads it.

    Later steps reuse the rows, survive lost executors, and Spark knows the
    table's size when it chooses joins.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_lookup(rows: DataFrame, groups: DataFrame, key: str, spread_by: Column, salts: int = 16) -> DataFrame:
    """Left join of ``rows`` with one row per ``key`` from ``groups``.

    Every group row is repeated once per salt, and each row looks at one salt,
    so that a key holding a large share of ``rows`` spreads over ``salts`` tasks.
    """
    groups = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    return rows.join(groups, [key, "_salt"], "left").drop("_salt")


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hash_sums(data: bytes | np.ndarray) -> np.ndarray:
    """Running sums from which ``hash_between`` tells the hash of any part of ``data``."""
    values = np.frombuffer(data, np.uint8)
    up, _ = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the parts at ``starts``; equal parts have equal hashes."""
    _, down = _power_table(len(sums))
    return mix64((sums[starts + lengths] - sums[starts]) * down[starts])


def word_hashes(texts: Sequence[bytes], breaks: np.ndarray = SPACE, stems: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, in order, and the text each word is in.

    ``breaks`` says for each byte value whether it parts words. For each length
    in ``stems``, the first so many bytes of every longer word follow behind.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    parts = breaks[data]
    parts[-1] = True
    edge = np.flatnonzero(np.diff(parts, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    lengths = ends - starts
    for n in stems:
        starts = np.concatenate([starts, starts[: len(lengths)][lengths > n]])
        ends = np.concatenate([ends, starts[len(ends) :] + n])
    hashes = hash_between(hash_sums(data), starts, ends - starts)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(bounds, starts, side="right")


def text_chunks(texts: Sequence[str | None], lower: bool = True, chunk_bytes: int = 1 << 20):
    """Yield ``(first index, encoded texts)`` in runs of about ``chunk_bytes``; null is empty.

    Lower-casing touches A-Z only.
    """
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        run.append(data.lower() if lower else data)
        size += len(data)
        if size >= chunk_bytes:
            yield first, run
            run, size, first = [], 0, i + 1
    if run:
        yield first, run
