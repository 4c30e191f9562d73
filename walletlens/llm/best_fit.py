"""Packing documents into as few training sequences as possible without cutting them.

Only lengths decide which pieces share a sequence, and there are no more
lengths than a window has tokens. So the counts of all lengths, however large
the corpus, are planned at once: for the longest pieces first, one, two or
three lengths that fill the gap exactly are looked up in an index of length
sums and used as often as their counts allow; what finds no exact complement is
packed best fit. Every piece then finds its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlens.llm.common import stored
from walletlens.llm.words import spaced_word_ids, spaced_words, turns

_PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long, ids binary, part long, turn long"


class Lengths:
    """How many pieces of each length are left, with an index of the sums of two available lengths."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64)
        self.pairs = np.convolve(self.left > 0, self.left > 0)[: len(counts)].astype(np.int64) if counts.any() else counts * 0

    def use(self, lengths: Counter, times: int) -> None:
        for length, count in lengths.items():
            self.left[length] -= count * times
            if not self.left[length]:
                # Its sums with every other length, and with itself, leave the index.
                others = np.flatnonzero(self.left[: len(self.left) - length])
                self.pairs[others + length] -= 2
                if 2 * length < len(self.left):
                    self.pairs[2 * length] -= 1

    def _two(self, total: int, taken: Counter) -> tuple[int, ...] | None:
        """Two available lengths with this sum besides those taken, the most frequent ones."""
        free = self.left[1:total].copy()
        for length, count in taken.items():
            if length < total:
                free[length - 1] -= count
        both = np.minimum(free, free[::-1])
        if total % 2 == 0:
            both[total // 2 - 1] //= 2
        best = int(np.argmax(both)) if len(both) else 0
        return (best + 1, total - best - 1) if len(both) and both[best] > 0 else None

    def complement(self, gap: int, taken: Counter) -> tuple[int, ...] | None:
        """One, two or three available lengths besides those taken that add up to ``gap``."""
        if self.left[gap] > taken[gap]:
            return (gap,)
        if self.pairs[gap] and (found := self._two(gap, taken)):
            return found
        third = np.flatnonzero((self.left[1:gap] > 0) & (self.pairs[gap - 1 : 0 : -1] > 0)) + 1
        for length in third[np.argsort(-self.left[third], kind="stable")].tolist():
            if self.left[length] > taken[length] and (found := self._two(gap - length, taken + Counter([length]))):
                return (length, *found)
        return None


def plan_windows(counts: np.ndarray, window: int) -> list[tuple[int, Counter]]:
    """Windows as (how many, lengths in each) that use up ``counts``, the number of pieces of each length."""
    lengths, plan = Lengths(counts), []

    def close(content: Counter) -> None:
        times = min(int(lengths.left[length]) // count for length, count in content.items())
        lengths.use(content, times)
        plan.append((times, content))

    for exact in (True, False):
        for longest in range(window, 0, -1):
            while lengths.left[longest]:
                content, gap = Counter([longest]), window - longest
                while gap:
                    found = lengths.complement(gap, content)
                    if not found and not exact:
                        fits = np.flatnonzero(lengths.left[1 : gap + 1] > [content[i] for i in range(1, gap + 1)])
                        found = (int(fits[-1]) + 1,) if len(fits) else None
                    if not found:
                        break
                    content.update(found)
                    gap -= sum(found)
                if gap and exact:
                    break
                close(content)
    return plan


def cut_documents(docs: DataFrame, vocabulary: str, window: int, end_id: int, with_ids: bool) -> DataFrame:
    """Pieces of every row of ``docs``, each with the task that made it and its number there among pieces of its length."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = spaced_word_ids(vocabulary)
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for turn in turns(texts):
                ids, sizes = encode([spaced_words(t) for t in texts[turn]])
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                rows, at = [], 0
                for doc, size in zip(batch["doc_id"].iloc[turn], (sizes + 1).tolist(), strict=True):
                    for piece, start in enumerate(range(0, size, window)):
                        data = ids[at + start : at + min(size, start + window)].tobytes()
                        length = len(data) // 4
                        rows.append((doc, piece, start, length, zlib.crc32(data), data if with_ids else None, part, seen[length]))
                        seen[length] += 1
                    at += size
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(scan, _PIECES)


def _places(plan: list[tuple[int, Counter]]) -> pd.DataFrame:
    """For each run of equally long pieces: length, number of its first piece, first sequence, pieces in each, offset."""
    rows, used, sequence = [], Counter(), 0
    for times, content in plan:
        offset = 0
        for length, count in sorted(content.items(), reverse=True):
            rows.append((length, used[length], sequence, count, offset))
            used[length] += times * count
            offset += length * count
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "count", "offset"]).sort_values(["length", "first"])


def pack_whole(docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Places of every row of ``docs`` (doc_id, text) in as few sequences of at most ``window`` ids as possible.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file whose words end
    at white space. Each text's ends with ``end_id``; a null or empty text has
    nothing else. Only longer texts are cut, every ``window`` ids. Columns:
    doc_id, piece (from 0), start (the document's ids before it), length, ids
    (binary, little-endian unsigned 32-bit; left out unless ``with_ids``),
    ids_crc32 (their checksum), sequence_id and offset. Rows without an id and
    repeated rows are packed as documents of their own; other columns are ignored.
    """
    pieces = stored(cut_documents(docs, vocabulary, window, end_id, with_ids), "cut-documents")
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_windows(counts, window))
    length, first, sequence, count, offset = (places[c].to_numpy(np.int64) for c in places.columns)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (length << 48) + first
        for batch in batches:
            number = batch.pop("turn").to_numpy() + batch.pop("before").to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, side="right") - 1
            turn = number - first[at]
            yield batch.assign(sequence_id=sequence[at] + turn // count[at], offset=offset[at] + turn % count[at] * length[at])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = {c.split()[0]: c for c in _PIECES.split(", ")}
    numbered = pieces.join(before, ["length", "part"]).select(*columns, "turn", "before")
    placed = numbered.mapInPandas(place, ", ".join([*map(kinds.get, columns), "sequence_id long", "offset long"]))
    return placed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
