"""Byte-level BPE token ids for many texts at once.

The tokenizer never joins text across the gaps between words, so each distinct
stretch between gaps is encoded once and looked up by hash afterwards.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from walletlens.llm.common import SPACE, hash_between, hash_sums

# How byte-level BPE vocabularies of this kind cut a text before merging.
_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII; texts that hold any are encoded as a whole.
_WIDE_SPACE = re.compile("[\x85\xa0  -     　]")
_MOST_STRETCHES = 1 << 20
_SLOT_BITS = 20


class Encoder:
    """Encodes with the vocabulary of a ``tokenizers`` JSON file; special tokens' names count as plain text."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        special = {token["content"] for token in spec["added_tokens"]}
        # The file writes printable bytes as themselves and the others, in order, as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=_CUT, mergeable_ranks=ranks, special_tokens={})
        self._newline = ranks[b"\n"]
        self._forget()

    def _forget(self) -> None:
        # Known stretches: where their ids lie in the pool, and how many.
        self._pool, self._at, self._size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A stretch is found in the slot its hash points to, or else, that slot being taken, in a sorted list.
        self._slot_key, self._slot_row = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.int32)
        self._late_key, self._late_row = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each known stretch, -1 for new ones."""
        slot = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        row = np.where(self._slot_key[slot] == keys, self._slot_row[slot], -1)
        rest = np.flatnonzero(row < 0)
        if len(rest) and len(self._late_key):
            place = np.minimum(np.searchsorted(self._late_key, keys[rest]), len(self._late_key) - 1)
            row[rest] = np.where(self._late_key[place] == keys[rest], self._late_row[place], -1)
        return row

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        wide = {i for i, text in enumerate(texts) if not text.isascii() and _WIDE_SPACE.search(text)}
        data = b"".join((b"" if i in wide else text.encode("utf-8", "replace")) + b"\xff" for i, text in enumerate(texts))
        ids, ends = self._plain(np.frombuffer(data, np.uint8), data)
        out = np.split(ids, ends[:-1]) if texts else []
        for i in wide:
            out[i] = np.array(self._bpe.encode_ordinary(texts[i]), np.uint32)
        return out

    def _plain(self, values: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that each end with byte 255, and where each text's ids end."""
        stop = values == 255
        space = SPACE[values]
        word = ~(space | stop)
        edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
        first, last = edge[0::2], edge[1::2]
        # A word takes one blank before it along.
        taken = (first > 0) & (values[first - 1] == 32)
        gap_edge = np.flatnonzero(np.diff(space, prepend=False, append=False))
        gap, gap_end = gap_edge[0::2], gap_edge[1::2]
        before_word = word[np.minimum(gap_end, len(word) - 1)] if len(word) else np.zeros(0, bool)
        # Of the white space before a word, the last character stands apart.
        body_end = gap_end - before_word
        body = body_end > gap
        alone = before_word & (values[gap_end - 1] != 32)
        starts = np.concatenate([first - taken, gap[body], gap_end[alone] - 1])
        ends = np.concatenate([last, body_end[body], gap_end[alone]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]

        keys = hash_between(hash_sums(values), starts, ends - starts)
        place = self._find(keys)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            fresh, one = np.unique(keys[missing], return_index=True)
            if len(self._at) and len(self._at) + len(fresh) > _MOST_STRETCHES:
                self._forget()
                return self._plain(values, data)
            self._learn(fresh, [data[starts[i] : ends[i]] for i in missing[one]])
            place[missing] = self._find(keys[missing])
        sizes = self._size[place]
        total = np.cumsum(sizes)
        source = np.repeat(self._at[place] - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)
        upto = np.searchsorted(starts, np.flatnonzero(stop), side="left")
        return self._pool[source], np.concatenate([[0], total])[upto]

    def _learn(self, keys: np.ndarray, stretches: list[bytes]) -> None:
        """Encode new stretches, those without line ends in one go with line ends between them."""
        gap = np.fromiter((SPACE[s[-1]] for s in stretches), bool, len(stretches))
        text = b"\n".join(s for s, g in zip(stretches, gap, strict=True) if not g).decode("utf-8", "replace")
        ids = np.array(self._bpe.encode_ordinary(text), np.uint32)
        ends = np.append(np.flatnonzero(ids == self._newline), len(ids)) if not gap.all() else np.zeros(0, np.int64)
        gaps = [self._bpe.encode_ordinary(stretches[i].decode()) for i in np.flatnonzero(gap)]
        sizes = np.zeros(len(stretches), np.int64)
        sizes[~gap], sizes[gap] = np.diff(ends, prepend=-1) - 1, [len(g) for g in gaps]
        # The pool gets the words' ids first and then those of the gaps.
        at = np.zeros(len(stretches), np.int64)
        order = np.argsort(gap, kind="stable")
        at[order] = len(self._pool) + np.cumsum(sizes[order]) - sizes[order]
        self._pool = np.concatenate([self._pool, ids[ids != self._newline], np.array(sum(gaps, []), np.uint32)])
        rows = np.arange(len(self._at), len(self._at) + len(keys), dtype=np.int32)
        self._at, self._size = np.concatenate([self._at, at]), np.concatenate([self._size, sizes])
        slot = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        free = (self._slot_key[slot] == 0) & np.r_[True, slot[1:] != slot[:-1]]
        self._slot_key[slot[free]], self._slot_row[slot[free]] = keys[free], rows[free]
        place = np.searchsorted(self._late_key, keys[~free])
        self._late_key, self._late_row = np.insert(self._late_key, place, keys[~free]), np.insert(self._late_row, place, rows[~free])
