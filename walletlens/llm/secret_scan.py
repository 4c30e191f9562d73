"""Secrets in text, by fixed patterns and by a conditional random field.

The patterns find assignments to telling names, access keys and long
hexadecimal runs. A linear-chain conditional random field, trained on what the
patterns find in a sample, tags further tokens as beginning, inside or outside
of a secret from their shape, their neighbours and features of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.common import text_chunks, word_hashes

#: Kinds of findings in their order at equal starts.
KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(
    rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_NAMES = (b"passw", b"secret", b"token", b"api")

SPANS = "array<struct<kind:string,start:int,end:int>>"
_OUT, _BEGIN, _INSIDE = 0, 1, 2
_NEVER = -1e9

_BYTES = np.arange(256)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_TOKEN = _LOWER | _UPPER | _DIGIT | np.isin(_BYTES, list(b"+/_-"))
_HEXBYTE = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 102))
_LENGTHS = (12, 16, 20, 32, 40, 64)
_WORDS = 512
# Sizes of the feature groups: shape, word before, word after, signs before, whole text.
_GROUPS = (7 * 5 * 4 * 2, _WORDS, _WORDS, 8, 16)
_FIRST = np.cumsum((0, *_GROUPS[:-1]))


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind number, end) in bytes of everything the fixed patterns find, in order."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


@dataclass
class Tokens:
    """Tokens of several texts that may belong to a secret.

    Tokens under 8 characters and plain words (no digit, capitals at most in
    front) never do, so only the others are kept; ``chain`` numbers runs of
    them that no other token interrupts.
    """

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    chain: np.ndarray
    features: np.ndarray


def find_tokens(texts: list[bytes]) -> Tokens:
    """Offsets count from the start of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = _TOKEN[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[0::2], edge[1::2]
    long = np.flatnonzero(ends - starts >= 8)
    count = lambda mask, a, b: (lambda sums: sums[b] - sums[a])(np.concatenate([[0], np.cumsum(mask[data], dtype=np.int32)]))
    digits_all = count(_DIGIT, starts[long], ends[long])
    upper_all = count(_UPPER, starts[long] + 1, ends[long])
    keep = (digits_all > 0) | (upper_all > 0)
    long, digits = long[keep], digits_all[keep]
    s, e = starts[long], ends[long]
    size = e - s
    upper, lower, hexed = count(_UPPER, s, e), count(_LOWER, s, e), count(_HEXBYTE, s, e)

    bounds = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(bounds, s, side="right")
    share = np.select([digits == 0, digits * 5 < size, digits * 5 < size * 3, digits < size], [0, 1, 2, 3], 4)
    shape = np.searchsorted(_LENGTHS, size, side="right") * 5 + share
    shape = (shape * 4 + (upper > 0) * 2 + (lower > 0)) * 2 + (hexed == size)

    token_owner = lambda i: np.searchsorted(bounds, starts[i], side="right")
    before, after = np.maximum(long - 1, 0), np.minimum(long + 1, max(0, len(starts) - 1))
    def word(i: np.ndarray) -> np.ndarray:
        """A bucket for the token's lower-case text; 0 for the token itself and those of other texts."""
        value = np.zeros(len(i), np.int64)
        for k in range(12):
            at = np.minimum(starts[i] + k, len(data) - 1)
            value = np.where(starts[i] + k < ends[i], value * 31 + (data[at] | 32), value)
        return np.where((i != long) & (token_owner(i) == owner), 1 + value % (_WORDS - 1), 0)

    signs = np.zeros(len(long), np.int64)
    for k in range(1, 5):
        at = np.maximum(s - k, 0)
        free = at >= ends[before]
        for bit, chars in ((1, b"=:"), (2, b"\"'`"), (4, b"@&?%#")):
            signs |= np.where(free & np.isin(data[at], list(chars)), bit, 0)
    names = np.array([any(n in t for n in (b"key", b"token", b"secret", b"passw")) for t in texts], np.int64)
    density = np.bincount(owner, minlength=len(texts)) * 2000 // np.maximum(1, np.diff(bounds, prepend=0))
    whole = names * 8 + np.minimum(7, density)
    features = np.stack([shape, word(before), word(after), signs, whole[owner]], axis=1) + _FIRST
    breaks = (np.diff(long) != 1) | (np.diff(owner) != 0)
    chain = np.cumsum(np.concatenate([[0], breaks]))[: len(long)]
    offset = np.concatenate([[0], bounds])[owner]
    return Tokens(s - offset, e - offset, owner, chain, features)


@dataclass
class SecretTagger:
    """Weights of each feature for each tag, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, tokens: Tokens) -> np.ndarray:
        """The most likely tags (Viterbi); a chain begins and ends outside of secrets."""
        scores = self.weights[tokens.features].sum(1)
        tags = np.zeros(len(scores), np.int64)
        first = np.flatnonzero(np.diff(tokens.chain, prepend=-1))
        sizes = np.diff(np.append(first, len(scores)))
        for size in np.unique(sizes):
            rows = first[sizes == size]
            best, came = self.steps[_OUT] + scores[rows], []
            for k in range(1, size):
                way = best[:, :, None] + self.steps
                came.append(way.argmax(1))
                best = way.max(1) + scores[rows + k]
            tag = (best + self.steps[:, _OUT]).argmax(1)
            for k in range(size - 1, -1, -1):
                tags[rows + k] = tag
                if k:
                    tag = came[k - 1][np.arange(len(rows)), tag]
        return tags


def fit(features: np.ndarray, tags: np.ndarray, chain: np.ndarray, passes: int = 150, decay: float = 1e-3, longest: int = 32) -> SecretTagger:
    """Maximum-likelihood fit of the random field by forward-backward sums; chains are cut after ``longest`` tokens."""
    weights, steps = np.zeros((sum(_GROUPS), 3)), np.zeros((3, 3))
    steps[_OUT, _INSIDE] = _NEVER
    if not len(tags):
        weights[:, _OUT] = 1.0
        return SecretTagger(weights, steps)
    first = np.flatnonzero(np.diff(chain, prepend=-1))
    place = np.arange(len(tags)) - first[np.searchsorted(first, np.arange(len(tags)), side="right") - 1]
    first = np.flatnonzero(place % longest == 0)
    sizes = np.diff(np.append(first, len(tags)))
    moments = [np.zeros((2, *x.shape)) for x in (weights, steps)]
    for step in range(1, passes + 1):
        scores = weights[features].sum(1)
        slope, turn = np.zeros_like(scores), np.zeros((3, 3))
        for size in np.unique(sizes):
            at = first[sizes == size][:, None] + np.arange(size)
            own, tag = scores[at], tags[at]
            ahead, back = np.zeros_like(own), np.zeros_like(own)
            ahead[:, 0] = steps[_OUT] + own[:, 0]
            for k in range(1, size):
                ahead[:, k] = np.logaddexp.reduce(ahead[:, k - 1, :, None] + steps, axis=1) + own[:, k]
            back[:, -1] = steps[:, _OUT]
            for k in range(size - 2, -1, -1):
                back[:, k] = np.logaddexp.reduce(steps + (own[:, k + 1] + back[:, k + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1] + back[:, -1], axis=1)
            chance = np.exp(ahead + back - total[:, None, None])
            slope[at] = chance - np.eye(3)[tag]
            turn[_OUT] += slope[at[:, 0]].sum(0)
            turn[:, _OUT] += slope[at[:, -1]].sum(0)
            for k in range(1, size):
                pair = ahead[:, k - 1, :, None] + steps + (own[:, k] + back[:, k])[:, None, :] - total[:, None, None]
                turn += np.exp(pair).sum(0)
                np.add.at(turn, (tag[:, k - 1], tag[:, k]), -1)
        grad = np.stack([np.bincount(features.ravel(), np.repeat(slope[:, t], features.shape[1]), len(weights)) for t in range(3)], axis=1)
        for value, g, m in ((weights, grad / len(tags) + decay * weights, moments[0]), (steps, turn / len(tags), moments[1])):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g**2
            value -= 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        steps[_OUT, _INSIDE] = _NEVER
    return SecretTagger(weights, steps)


def _pattern_tags(texts: list[bytes], tokens: Tokens) -> np.ndarray:
    tags = np.zeros(len(tokens.start), np.int64)
    first = np.searchsorted(tokens.owner, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        if first[i] == first[i + 1]:
            continue
        own = slice(first[i], first[i + 1])
        for start, _, end in pattern_spans(text):
            inside = first[i] + np.flatnonzero((tokens.start[own] >= start) & (tokens.end[own] <= end))
            new = inside[tags[inside] == _OUT]
            tags[new] = _INSIDE
            fresh = np.r_[True, (np.diff(new) != 1) | (np.diff(tokens.chain[new]) != 0)][: len(new)]
            tags[new[fresh]] = _BEGIN
    return tags


def train(docs: DataFrame, max_texts: int = 10_000) -> SecretTagger:
    """Fit to what the patterns find in at most ``max_texts`` rows of ``docs`` (doc_id, text), chosen by a hash of their id."""
    ids = docs.select("doc_id").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(max_texts)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, run in text_chunks(batch["text"], lower=False):
                tokens = find_tokens(run)
                columns = {f"f{i}": tokens.features[:, i] for i in range(len(_GROUPS))}
                key = run[0][:1 << 16] + str(len(run)).encode()
                part = int(word_hashes([key.replace(b" ", b"")])[0][:1].sum() >> np.uint64(1))
                yield pd.DataFrame({"part": part, "chain": tokens.chain, "tag": _pattern_tags(run, tokens), **columns})

    names = [f"f{i}" for i in range(len(_GROUPS))]
    schema = "part long, chain long, tag long, " + ", ".join(f"{n} long" for n in names)
    # At most max_texts ids are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text").mapInPandas(scan, schema).toPandas()
    breaks = (rows["part"].diff() != 0) | (rows["chain"].diff() != 0)
    return fit(rows[names].to_numpy(np.int64), rows["tag"].to_numpy(np.int64), breaks.cumsum().to_numpy(np.int64))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """doc_id and ``spans`` of every row of ``docs`` (doc_id, text).

    Spans have a kind, start and end (code points, end exclusive), ordered by
    start and then kind. Tagged spans that touch a pattern's are left out. Null
    and empty texts have none. Other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans: list[list[dict]] = []
            for _, run in text_chunks(batch["text"], lower=False):
                tokens = find_tokens(run)
                tagged = _tagged_spans(tokens, tagger.decode(tokens))
                spans += [_merged(text, tagged.get(i, [])) for i, text in enumerate(run)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(scan, f"doc_id long, spans {SPANS}")


def _tagged_spans(tokens: Tokens, tags: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    out: dict[int, list[tuple[int, int]]] = {}
    for i in np.flatnonzero(tags):
        own = out.setdefault(int(tokens.owner[i]), [])
        if tags[i] == _INSIDE and own:
            own[-1] = own[-1][0], int(tokens.end[i])
        else:
            own.append((int(tokens.start[i]), int(tokens.end[i])))
    return out


def _merged(text: bytes, tagged: list[tuple[int, int]]) -> list[dict]:
    found = pattern_spans(text)
    found += [(a, 3, b) for a, b in tagged if all(b <= start or a >= end for start, _, end in found)]
    place = lambda at: at if text.isascii() else len(text[:at].decode("utf-8", "replace"))
    return [{"kind": KINDS[kind], "start": place(start), "end": place(end)} for start, kind, end in sorted(found)]


def redact(docs: DataFrame, tagger: SecretTagger, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with every secret replaced by ``mark``.

    Texts without secrets stay as they are; overlapping spans give one mark.
    """

    def clean(texts: pd.Series) -> pd.Series:
        out = texts.copy()
        position = 0
        for _, run in text_chunks(texts, lower=False):
            tokens = find_tokens(run)
            tagged = _tagged_spans(tokens, tagger.decode(tokens))
            for i, text in enumerate(run):
                spans = sorted([(a, b) for a, _, b in pattern_spans(text)] + tagged.get(i, []))
                parts, at = [], 0
                for start, end in spans:
                    if start >= at:
                        parts += [text[at:start], mark.encode()]
                    at = max(at, end)
                if spans:
                    out.iloc[position + i] = b"".join([*parts, text[at:]]).decode("utf-8", "replace")
            position += len(run)
        return out

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
