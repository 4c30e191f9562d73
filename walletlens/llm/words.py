"""Token ids of word-wise tokenizers: every distinct word is encoded once and looked up afterwards."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Words that a task remembers before it starts anew.
_MOST_WORDS = 500_000
_BLANK = "▁"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes are written as themselves, the others, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def turns(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``chars`` characters each."""
    turn = np.cumsum([len(t) if isinstance(t, str) else 0 for t in texts]) // chars
    cuts = [*np.flatnonzero(np.diff(turn, prepend=-1)), len(texts)]
    yield from map(slice, cuts, cuts[1:])


class WordIds:
    """Remembers the ids of words; ``encode`` gives those of new ones in one array, and how many each word has."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._row: dict[bytes, int] = {}
        self._pool, self._at, self._size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, sizes = self._encode(words)
        self._row.update(zip(words, range(len(self._at), len(self._at) + len(words)), strict=True))
        self._at = np.concatenate([self._at, len(self._pool) + np.cumsum(sizes) - sizes])
        self._size = np.concatenate([self._size, sizes])
        self._pool = np.concatenate([self._pool, ids.astype(np.uint32)])

    def __call__(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, each a list of words, in one array, and how many ids each text has."""
        words = list(chain.from_iterable(texts))
        rows = np.fromiter(map(self._row.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0).tolist()
        if missing:
            late = [words[i] for i in missing]
            new = list(set(late))
            if self._row and len(self._row) + len(new) > _MOST_WORDS:
                self._forget()
                return self(texts)
            self._learn(new)
            rows[missing] = np.fromiter(map(self._row.__getitem__, late), np.int64, len(late))
        sizes = self._size[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._pool[np.repeat(self._at[rows] - ends + sizes, sizes) + np.arange(total)]
        last = np.cumsum([len(text) for text in texts], dtype=np.int64)
        return ids, np.diff(np.concatenate([[0], ends])[last], prepend=0)


@lru_cache(maxsize=1)
def spaced_word_ids(vocabulary: str) -> WordIds:
    """Ids under a ``tokenizers`` JSON file that marks the ends of words and drops white space.

    Names of special tokens count as plain text. In the vocabulary that
    ``tiktoken`` gets, a zero byte stands for the end of a word.
    """
    spec = json.loads(vocabulary)
    end = spec["model"]["end_of_word_suffix"]
    cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    special = {token["content"] for token in spec["added_tokens"]}
    byte = byte_letters()
    spell = lambda name: bytes(byte[c] for c in name.removesuffix(end)) + b"\0" * name.endswith(end)
    ranks = {spell(name): i for name, i in spec["model"]["vocab"].items() if name not in special}
    closing = np.zeros(max(ranks.values()) + 1, bool)
    closing[[i for name, i in ranks.items() if name.endswith(b"\0")]] = True
    bpe = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b"\n".join(words).decode("utf-8", "replace")
        # Character by character, a capital sigma has but one small form.
        small = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split("\n")
        # The few words with zero bytes of their own are put in afterwards.
        odd = [i for i, word in enumerate(small) if "\0" in word] if "\0" in text else []
        odd = {i: plain.encode(words[i].decode("utf-8", "replace"), add_special_tokens=False).ids for i in odd}
        parts = [[word] if word.isalpha() else [] if i in odd else cut.findall(word) for i, word in enumerate(small)]
        joined = "\0".join(chain.from_iterable(parts))
        ids = np.array(bpe.encode_ordinary(joined + "\0") if joined else [], np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(closing[ids]) + 1])
        ends = ends[np.cumsum([len(p) for p in parts])]
        sizes = np.diff(ends, prepend=0)
        if odd:
            sizes[list(odd)] = more = [len(found) for found in odd.values()]
            ids = np.insert(ids, np.repeat(ends[list(odd)], more), list(chain.from_iterable(odd.values())))
        return ids, sizes

    return WordIds(encode)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space; a null text has none."""
    return text.encode("utf-8", "replace").split() if isinstance(text, str) else []


class Pieces:
    """A ``sentencepiece`` model whose pieces start, but never go on, with a blank."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(len(processor))]
        if any(_BLANK in name.lstrip(_BLANK) for name in names):
            raise ValueError("pieces of this model reach over blanks between words")
        single = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else b"" for i, name in enumerate(names)]
        self.bytes = [one or name.replace(_BLANK, " ").encode() for one, name in zip(single, names, strict=True)]
        # Stands for a word that the pieces do not spell out as it is written.
        self.unfaithful = len(names)
        blank = processor.piece_to_id(_BLANK)

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            # The model puts one blank before each word itself, but not before an empty one.
            found = processor.encode([word.decode("utf-8", "replace") for word in words], num_threads=1)
            found = [ids if word else [blank] for ids, word in zip(found, words, strict=True)]
            spelled = [b"".join(map(self.bytes.__getitem__, ids)) for ids in found]
            found = [ids if s == b" " + word else [self.unfaithful] for ids, s, word in zip(found, spelled, words, strict=True)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

        self.ids = WordIds(encode)


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


_BLANKS_AND_WORD = re.compile(rb" +[^ ]*")


def blank_led_words(text: str) -> list[bytes]:
    """Words of a blank and ``text``, each without one of the blanks that lead it."""
    data = text.encode("utf-8", "replace")
    if b"  " not in data and data[:1] != b" " and data[-1:] != b" ":
        return data.split(b" ")
    return [word[1:] for word in _BLANKS_AND_WORD.findall(b" " + data)]
