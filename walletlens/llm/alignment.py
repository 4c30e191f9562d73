"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

Every task cuts its texts with both tokenizers and links tokens whose bytes
overlap. The (pair, document) records are sorted, parted by the leading digits
of the first token's id and written to the shared folder as compressed runs.
For each range of ids, the runs' pair counts are merged by a heap, first token
by first token, so that a token's highest count is known as soon as its pairs
have been counted. The counts then go back to the run they came from, where
they are added up per document. A pair that stands in every document is one
entry of a run, so frequent tokens make no task larger than others.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.common import stored
from walletlens.llm.tokens import Encoder
from walletlens.llm.words import blank_led_words, pieces, turns

# Links and documents of a run; together they bound a task's memory.
_RUN_LINKS, _RUN_DOCS = 4_000_000, 1 << 18
# Runs merged by one task.
_FAN_IN = 2000
# First ids that share a range.
_RANGE = 128
_TURN_CHARS = 1 << 20

_DOC = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string"
_RUN = "run long, ids int, pairs binary, n_docs binary, docs binary, times binary"


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _filled(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of runs or of documents with the columns of both."""
    texts = dict.fromkeys(["pairs", "n_docs", "docs", "times", "doc_id", "groups"], object)
    return rows.reindex(columns=_columns(f"{_RUN}, place long, {_DOC}")).astype(texts)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _cells(count: int, mark: str) -> np.ndarray:
    """Each id as decimal text with ``mark`` behind it, in eight bytes padded with zeros."""
    return np.array([f"{i}{mark}" for i in range(count)], "S8").view(np.uint64)


class Aligner:
    """Cuts texts with both tokenizers and links the tokens."""

    def __init__(self, first: str, second: bytes) -> None:
        spec = json.loads(first)
        names = {i: name for name, i in spec["model"]["vocab"].items()}
        self.first, self.second = Encoder(first), pieces(second)
        # In these files one character stands for one byte.
        self.first_bytes = np.array([len(names.get(i, "")) for i in range(max(names) + 1)])
        self.second_bytes = np.array([len(b) for b in self.second.bytes])
        self.base = len(self.second_bytes)
        self.cells = [_cells(len(self.first_bytes), ","), _cells(len(self.first_bytes), "|")]
        self.cells += [_cells(self.base, ","), _cells(self.base, ";")]

    def links(self, texts: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, list[bytes]]:
        """Counts per text, then of all links the pair (first id times ``base`` plus second id) and the text, then the groups."""
        ids, sizes = self.second.ids([blank_led_words(t) if t else [] for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        faithful = np.bincount(owner[ids == self.second.unfaithful], minlength=len(texts)) == 0
        b = ids[faithful[owner]]
        n_b = np.where(faithful, sizes, 0)
        found = self.first.encode([" " + t if t and ok else "" for t, ok in zip(texts, faithful, strict=True)])
        n_a = np.fromiter(map(len, found), np.int64, len(found))
        a = np.concatenate([*found, np.zeros(0, np.uint32)]).astype(np.int64)

        a_ends, b_ends = np.cumsum(self.first_bytes[a]), np.cumsum(self.second_bytes[b])
        size = int(a_ends[-1]) if len(a_ends) else 0
        at_a, at_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        at_a[a_ends], at_b[b_ends] = True, True
        # Between two neighbouring token ends of either side lies exactly one overlap.
        ends = np.flatnonzero(at_a | at_b)
        a_of, b_of = np.cumsum(at_a[ends]) - at_a[ends], np.cumsum(at_b[ends]) - at_b[ends]
        both = at_a & at_b

        text_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        upto = lambda positions: np.diff(np.searchsorted(positions, text_ends, side="right"), prepend=0)
        n_links = upto(ends)
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": upto(np.flatnonzero(both)), "n_links": n_links}
        pairs = a[a_of] * self.base + b[b_of]
        return counts, pairs, np.repeat(np.arange(len(texts)), n_links), self._groups(a, b, both[a_ends], both[b_ends], n_a + n_b)

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Texts like ``a1,a2|b1;a3|b2,b3``: ids of both sides, group by group."""
        a_first = np.concatenate([[0], np.flatnonzero(a_last) + 1])
        b_first = np.concatenate([[0], np.flatnonzero(b_last) + 1])
        cells = np.zeros(len(a) + len(b), np.uint64)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        cells[np.arange(len(a)) + b_first[a_group]] = np.where(a_last, self.cells[1][a], self.cells[0][a])
        cells[np.arange(len(b)) + a_first[b_group + 1]] = np.where(b_last, self.cells[3][b], self.cells[2][b])
        ends = np.cumsum(sizes)
        return [cells[e - n : e].tobytes().translate(None, b"\0")[:-1] for e, n in zip(ends, sizes, strict=True)]


def _write_run(run: int, keys: np.ndarray, base: int) -> pd.DataFrame:
    """The sorted (pair, document) records of a run, one row for each range of first ids."""
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(np.append(first, len(keys)))
    pair, doc = keys[first] // _RUN_DOCS, keys[first] % _RUN_DOCS
    start = np.flatnonzero(np.diff(pair, prepend=-1))
    n_docs, pair = np.diff(np.append(start, len(pair))), pair[start]
    ids = pair // base // _RANGE
    cut = np.flatnonzero(np.diff(ids, prepend=-1))
    rows = []
    for i, j in zip(cut, np.append(cut, len(ids))[1:], strict=True):
        of = slice(start[i], start[j] if j < len(start) else len(doc))
        rows.append((run, int(ids[i]), _packed(pair[i:j]), _packed(n_docs[i:j]), _packed(doc[of]), _packed(times[of])))
    return pd.DataFrame(rows, columns=["run", "ids", "pairs", "n_docs", "docs", "times"])


def _merged(runs: list[tuple[bytes, bytes]], base: int) -> list[np.ndarray]:
    """For every pair of every run, twice its count over all runs, plus one if no pair of the first id has a higher one."""
    pairs = [_unpacked(p) for p, _ in runs]
    counts = [_unpacked(n) for _, n in runs]
    bounds = [np.append(np.flatnonzero(np.diff(p // base, prepend=-1)), len(p)).tolist() for p in pairs]
    out = [np.zeros(len(p), np.int64) for p in pairs]
    # Runs wait in a heap by the first id that they come to next.
    heap = [(int(p[0] // base), run, 0) for run, p in enumerate(pairs)]
    heapq.heapify(heap)
    while heap:
        token, parts = heap[0][0], []
        while heap and heap[0][0] == token:
            _, run, turn = heap[0]
            parts.append((run, bounds[run][turn], bounds[run][turn + 1]))
            if turn + 2 < len(bounds[run]):
                heapq.heapreplace(heap, (int(pairs[run][parts[-1][2]] // base), run, turn + 1))
            else:
                heapq.heappop(heap)
        _, place = np.unique(np.concatenate([pairs[run][i:j] for run, i, j in parts]), return_inverse=True)
        total = np.bincount(place, np.concatenate([counts[run][i:j] for run, i, j in parts])).astype(np.int64)
        answer = (2 * total + (total == total.max()))[place]
        for run, i, j in parts:
            out[run][i:j], answer = answer[: j - i], answer[j - i :]
    return out


def _counted(runs: DataFrame, n_runs: int, base: int) -> DataFrame:
    """What ``_merged`` tells of the pairs of every row of ``runs`` (run, ids, pairs, n_docs), as (run, ids, counts).

    One task merges at most about ``_FAN_IN`` runs. If there are more, blocks of
    runs become one run each, which is counted with its like.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = _merged(list(zip(rows["pairs"], rows["n_docs"], strict=True)), base)
        return rows[["run", "ids"]].assign(counts=[_packed(c) for c in found])

    if n_runs <= _FAN_IN:
        return runs.groupBy("ids").applyInPandas(count, "run long, ids int, counts binary")

    def join_runs(rows: pd.DataFrame) -> pd.DataFrame:
        found = _merged(list(zip(rows["pairs"], rows["n_docs"], strict=True)), base)
        pairs, one = np.unique(np.concatenate([_unpacked(p) for p in rows["pairs"]]), return_index=True)
        total = np.concatenate(found)[one] >> 1
        return rows[["block", "ids"]].head(1).rename(columns={"block": "run"}).assign(pairs=_packed(pairs), n_docs=_packed(total))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = zip(rows["pairs"], rows["known"], rows["counts"], strict=True)
            found = [_packed(_unpacked(c)[np.searchsorted(_unpacked(k), _unpacked(p))]) for p, k, c in parts]
            yield rows[["run", "ids"]].assign(counts=found)

    n_blocks = -(-n_runs // _FAN_IN)
    parted = runs.withColumn("block", F.pmod(F.xxhash64("run"), F.lit(n_blocks)))
    joined = stored(parted.groupBy("ids", "block").applyInPandas(join_runs, "run long, ids int, pairs binary, n_docs binary"), "joined-runs")
    counts = _counted(joined, n_blocks, base).withColumnRenamed("run", "block")
    known = joined.select(F.col("run").alias("block"), "ids", F.col("pairs").alias("known")).join(counts, ["block", "ids"])
    return parted.join(known, ["block", "ids"]).mapInPandas(look_up, "run long, ids int, counts binary")


def align_tokens(docs: DataFrame, first: str, second: bytes, hash_groups: bool = False) -> DataFrame:
    """Token links of every row of ``docs`` (doc_id, text) and how common they are in the corpus.

    ``first`` is the content of a byte-level ``tokenizers`` JSON file, ``second``
    of a ``sentencepiece`` model; names of special tokens count as plain text.
    Both cut a blank followed by the text. Columns: doc_id; n_a and n_b, the
    tokens of either side; n_groups, the stretches between bytes where both end
    a token; n_links, the pairs of tokens that overlap; groups, the ids as
    ``a1,a2|b1;a3|b2,b3`` (or, to save room, the SHA-256 of that text);
    n_best, the links whose pair is in as many documents as any pair of the
    same first id; count_sum, the documents holding the pair, added over links.

    A text that is null, empty or not spelled out by the second side's pieces
    has zeros and empty groups. Rows without an id and repeated rows count as
    documents of their own. Other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(first, second)
        run = TaskContext.get().partitionId() << 32
        held: list[np.ndarray] = []
        links = place = 0
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for turn in turns(texts, _TURN_CHARS):
                if links > _RUN_LINKS or place + turn.stop - turn.start > _RUN_DOCS:
                    yield _filled(_write_run(run, np.concatenate(held), aligner.base))
                    run, held, links, place = run + 1, [], 0, 0
                counts, pairs, owner, groups = aligner.links(texts[turn])
                held.append(pairs * _RUN_DOCS + owner + place)
                links, place = links + len(pairs), place + turn.stop - turn.start
                text = [hashlib.sha256(g).hexdigest() if g and hash_groups else g.decode() for g in groups]
                rows = pd.DataFrame({"doc_id": batch["doc_id"].iloc[turn].to_numpy(), **counts, "groups": text})
                yield _filled(rows.assign(run=run, place=np.arange(place - len(rows), place)))
        if held:
            yield _filled(_write_run(run, np.concatenate(held), aligner.base))

    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    rows = stored(texts.mapInPandas(scan, f"{_RUN}, place long, {_DOC}"), "token-links")
    runs = rows.where("ids is not null").select("run", "ids", "pairs", "n_docs")
    n_runs = rows.agg(F.count_distinct("run")).first()[0]
    counts = _counted(runs, n_runs, len(pieces(second).bytes))

    def finish(held: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        found = held[held["ids"].isna()].sort_values("place")
        best, total = np.zeros(len(found)), np.zeros(len(found))
        runs = held[held["ids"].notna()].merge(counts, on="ids")
        for n_docs, of, times, answer in zip(runs["n_docs"], runs["docs"], runs["times"], runs["counts"], strict=True):
            answer, of, times = np.repeat(_unpacked(answer), _unpacked(n_docs)), _unpacked(of), _unpacked(times)
            best += np.bincount(of, times * (answer & 1), len(found))
            total += np.bincount(of, times * (answer >> 1), len(found))
        sums = {"n_best": best, "count_sum": total} | {c: found[c] for c in ("n_a", "n_b", "n_groups", "n_links")}
        return found.assign(**{name: values.astype(np.int64) for name, values in sums.items()})[out]

    out = [*_columns(_DOC), "n_best", "count_sum"]
    result = rows.drop("pairs").groupBy("run").cogroup(counts.groupBy("run")).applyInPandas(finish, f"{_DOC}, n_best long, count_sum long")
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
