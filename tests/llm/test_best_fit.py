"""Packing of whole documents against a plain tokenizer and the least number of sequences."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from walletlens.llm import best_fit
from walletlens.llm.words import spaced_word_ids, spaced_words

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
TEXTS = [
    "The quick brown Fox", None, "", " \n", "isn't it? ΣΑΣ İx", "<|endoftext|> stays text", "a\x00b \x00 c\x00\x00 d", "x\x85y\xa0z \x1cw\x1d",
    "é ́e 1234 東京🦊", "word " * 30, "y" * 3000, "fox " * 100, "fox " * 100, "one two three", "é" * 20,
]


def test_word_ids_equal_the_tokenizer():
    tokenizer = Tokenizer.from_str(VOCABULARY)
    tokenizer.encode_special_tokens = True
    ids, sizes = spaced_word_ids(VOCABULARY)([spaced_words(t) for t in TEXTS])
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == expected


@given(st.lists(st.integers(1, 40), max_size=60))
@settings(max_examples=150, deadline=None)
def test_plans_use_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=41) if lengths else np.zeros(41, np.int64)
    used = Counter()
    for times, content in best_fit.plan_windows(counts, 40):
        assert times > 0 and sum(length * n for length, n in content.items()) <= 40
        for length, n in content.items():
            used[length] += times * n
    assert used == Counter(lengths)


def test_exact_complements_leave_no_gap():
    # Made so that one, two and three lengths fill the gaps of 30, 25 and 21.
    counts = np.bincount([30, 10] * 4 + [25, 8, 7] * 5 + [21, 9, 6, 4] * 3, minlength=41)
    assert sum(times for times, _ in best_fit.plan_windows(counts, 40)) == 12


@pytest.mark.parametrize("window", [64, 2048])
def test_pieces_hold_all_ids_and_windows_have_no_holes(documents, window):
    rows = best_fit.pack_whole(documents(TEXTS).repartition(4), VOCABULARY, window, end_id=0).collect()
    tokenizer = Tokenizer.from_str(VOCABULARY)
    tokenizer.encode_special_tokens = True
    texts, windows = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert (r["start"], r["length"], r["ids_crc32"]) == (len(texts[r["doc_id"]]), len(ids), zlib.crc32(r["ids"]))
        assert r["start"] % window == 0
        texts[r["doc_id"]] += ids
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    assert texts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for content in windows.values():
        content.sort()
        assert [o for o, _ in content] == [sum(n for _, n in content[:i]) for i in range(len(content))]
        assert sum(n for _, n in content) <= window
    assert len(windows) == -(-sum(map(len, texts.values())) // window)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "one two", 1), (7, "three", 2), (7, "three", 3)], "doc_id long, text string, part int")
    found = best_fit.pack_whole(rows, VOCABULARY, with_ids=False)
    assert sorted((str(r["doc_id"]), r["length"]) for r in found.collect()) == [("7", 2), ("7", 2), ("None", 3)]
    assert best_fit.pack_whole(rows.limit(0), VOCABULARY).count() == 0
