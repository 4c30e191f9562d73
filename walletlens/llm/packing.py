"""Packing documents into training sequences with their lexical neighbours.

Whole windows of long documents are sequences of their own. What is left of
each document goes to shards, in the order of its rarest token ids across the
corpus, so that related pieces share a shard however large the corpus is. A shard keeps an inverted index with BM25 weights
over token ids; each seed document asks it for unused neighbours, which fill
the seed's window greedily. The last one is cut to fit, and its rest stays in
the shard, so only the last window of a shard is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.common import stored
from walletlens.llm.tokens import Encoder

PIECES = "doc_id long, start long, ids binary, doc_tokens long"
_QUERY_TERMS = 24
_SATURATION, _LENGTH_SHARE = 1.2, 0.75
# Documents indexed together.
_SHARD = 4096


def tokenize(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """Pieces of at most ``window`` ids of every row of ``docs`` (doc_id, text), each text ending with ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit integers; a null text counts as empty.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            # About a million characters at a time, to keep the work arrays small.
            turns = np.cumsum([len(t) for t in texts]) // (1 << 20)
            cuts = [*np.flatnonzero(np.diff(turns, prepend=-1)), len(texts)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                rows = []
                for doc, ids in zip(batch["doc_id"].iloc[a:b], encoder.encode(texts[a:b]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc, i, ids[i : i + window].tobytes(), len(ids)) for i in range(0, len(ids), window)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(scan, PIECES)


def deal_by_rare_ids(pieces: DataFrame) -> DataFrame:
    """``pieces`` in sorted ranges of the two rarest token ids that each shares with any other piece.

    Pieces count as sharing an id wherever they stand in the corpus. Ranges
    end with the document's id, so a frequent id is split among tasks.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                more = np.bincount(np.concatenate([np.unique(np.frombuffer(ids, "<u4")) for ids in batch["ids"]]), minlength=len(total))
                more[: len(total)] += total
                total = more
        yield pd.DataFrame({"id": np.flatnonzero(total), "pieces": total[total > 0]})

    # At most one row for each entry of the vocabulary.
    counts = pieces.select("ids").mapInPandas(count, "id long, pieces long").groupBy("id").agg(F.sum("pieces").alias("pieces")).toPandas()
    holders = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    holders[counts["id"].to_numpy(np.int64)] = counts["pieces"]

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rarest = np.full((len(batch), 2), -1)
            for row, ids in enumerate(batch["ids"]):
                shared = np.unique(np.frombuffer(ids, "<u4"))
                shared = shared[holders[shared] > 1]
                found = shared[np.argsort(holders[shared], kind="stable")[:2]]
                rarest[row, : len(found)] = found
            yield batch.assign(rarest=rarest[:, 0], second=rarest[:, 1])

    order = ["rarest", "second", "doc_id", "start"]
    dealt = pieces.mapInPandas(lead, PIECES + ", rarest long, second long").repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).select(*pieces.columns)


class Index:
    """Inverted index of a shard: for each token id the pieces that hold it and their BM25 weights."""

    def __init__(self, pieces: list[np.ndarray]) -> None:
        self.size = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, self.size)
        owner = np.repeat(np.arange(self.size), sizes)
        key, times = np.unique(np.concatenate(pieces).astype(np.int64) * self.size + owner, return_counts=True)
        self.term, self.owner = key // self.size, key % self.size
        self.first = np.flatnonzero(np.diff(self.term, prepend=-1))
        self.count = np.diff(np.append(self.first, len(key)))
        rarity = np.log1p((self.size - self.count + 0.5) / (self.count + 0.5))
        long = 1 - _LENGTH_SHARE + _LENGTH_SHARE * sizes[self.owner] / sizes.mean()
        self.weight = np.repeat(rarity, self.count) * times * (_SATURATION + 1) / (times + _SATURATION * long)
        # Each piece's most telling terms are its query.
        order = np.lexsort([-np.where(np.repeat(self.count, self.count) > 1, self.weight, 0), self.owner])
        place = np.repeat(np.arange(len(self.first)), self.count)[order]
        begin = np.searchsorted(self.owner[order], np.arange(self.size + 1))
        self.query = [place[a : min(b, a + _QUERY_TERMS)] for a, b in zip(begin, begin[1:], strict=False)]

    def neighbours(self, seed: int) -> np.ndarray:
        """Pieces that share a query term with the seed, best first."""
        terms = self.query[seed]
        counts = self.count[terms]
        at = np.repeat(self.first[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        score = np.bincount(self.owner[at], self.weight[at], self.size)
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(pieces: list[np.ndarray], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, start, length); all but the last are full."""
    index = Index(pieces)
    left = np.fromiter(map(len, pieces), np.int64, len(pieces))
    used = np.zeros(len(pieces), np.int64)
    seeds = np.argsort(-left, kind="stable")
    out, turn = [], 0
    while True:
        while turn < len(seeds) and not left[seeds[turn]]:
            turn += 1
        if turn == len(seeds):
            return out
        room, content = window, []

        def take(piece: int) -> None:
            nonlocal room
            size = min(room, int(left[piece]))
            content.append((piece, int(used[piece]), size))
            used[piece] += size
            left[piece] -= size
            room -= size

        take(int(seeds[turn]))
        near = index.neighbours(int(seeds[turn])) if room else []
        for piece in near:
            if not room:
                break
            if left[piece]:
                take(int(piece))
        ahead = turn
        while room and ahead < len(seeds):
            if left[seeds[ahead]]:
                take(int(seeds[ahead]))
            ahead += 1
        out.append(content)


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text) with their place in a training sequence.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. Columns:
    doc_id, start (the document's ids before the piece), ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. Every
    sequence but the last of a shard holds exactly ``window`` ids. A null text
    is empty and has only its end id. Other columns are ignored.
    """
    pieces = stored(tokenize(docs, vocabulary, window, end_id), "token-pieces")
    whole = F.length("ids") == 4 * window
    alone = pieces.where(whole).withColumn("sequence_id", F.monotonically_increasing_id() * 2).withColumn("offset", F.lit(0).cast("long"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def windows(last: bool) -> Iterator[pd.DataFrame]:
            nonlocal rows, number
            tokens = [np.frombuffer(r[2], "<u4") for r in rows]
            found, kept, out = fill_windows(tokens, window) if rows else [], [], []
            for content in found:
                if not last and sum(size for _, _, size in content) < window:
                    kept = [(rows[p][0], rows[p][1] + s, tokens[p][s : s + n].tobytes(), rows[p][3]) for p, s, n in content]
                    continue
                offset = 0
                for p, s, n in content:
                    out.append((rows[p][0], rows[p][1] + s, tokens[p][s : s + n].tobytes(), rows[p][3], 2 * number + 1, offset))
                    offset += n
                number += 1
            rows = kept
            yield pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, len(batch), _SHARD):
                rows += list(batch.iloc[at : at + _SHARD].itertuples(index=False, name=None))
                if len(rows) >= _SHARD:
                    yield from windows(last=False)
        yield from windows(last=True)

    rest = deal_by_rare_ids(pieces.where(~whole))
    return alone.unionByName(rest.mapInPandas(pack, PIECES + ", sequence_id long, offset long"))
