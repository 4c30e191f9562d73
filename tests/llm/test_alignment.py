"""Token links against brute force, on small texts made for the test."""

import hashlib
import os
from collections import defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from walletlens.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FIRST, SECOND = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes()
TEXTS = [
    "The quick brown fox", "the  unbelievable\n\tfox ", " leading", None, "", " ", "   ", "naïve Übergröße 東京 🦊 x",
    "a ▁ mark that the pieces cannot spell", "<|endoftext|> and <s> are plain text", "The quick brown fox", "fox " * 3000,
    "y" * 5000, "no break and\x00nul", "tokenization of retokenized tokens", "Tokenization OF the THE fox's tail, isn't it?",
]


def brute_force(texts):
    tokenizer, processor = Tokenizer.from_str(FIRST), SentencePieceProcessor(model_proto=SECOND)
    tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    linked, holding = [], defaultdict(set)
    for doc, text in enumerate(texts):
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = processor.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in a]
        names = [processor.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            linked.append(([], [], [], ""))
            continue
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links, j = [], 0
        for i, end in enumerate(a_ends):
            while True:
                links.append((a[i], b[j]))
                if b_ends[j] > end or (b_ends[j] == end and (j := j + 1)):
                    break
                j += 1
        groups, at = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            inside = lambda ids, e: ",".join(str(x) for x, y in zip(ids, e) if at < y <= cut)
            groups.append(f"{inside(a, a_ends)}|{inside(b, b_ends)}")
            at = cut
        linked.append((a, b, links, ";".join(groups)))
        for pair in links:
            holding[pair].add(doc)
    highest = defaultdict(int)
    for (a, _), docs in holding.items():
        highest[a] = max(highest[a], len(docs))
    out = {}
    for doc, (a, b, links, groups) in enumerate(linked):
        counts = [(len(holding[pair]), highest[pair[0]]) for pair in links]
        n_groups = len(groups.split(";")) if groups else 0
        out[doc] = (len(a), len(b), n_groups, len(links), sum(n == most for n, most in counts), sum(n for n, _ in counts), groups)
    return out


@pytest.mark.parametrize(("run_links", "fan_in"), [(4_000_000, 2000), (1, 2)])
def test_links_match_brute_force(documents, monkeypatch, run_links, fan_in):
    monkeypatch.setattr(alignment, "_FAN_IN", fan_in)
    monkeypatch.setattr(alignment, "_TURN_CHARS", 1000 if fan_in == 2 else 1 << 20)
    monkeypatch.setattr(alignment, "_RUN_LINKS", run_links)
    texts = TEXTS[:11] + ["fox " * 300] + TEXTS[12:]
    rows = alignment.align_tokens(documents(texts).repartition(5), FIRST, SECOND).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == brute_force(texts)


def test_hashed_groups_missing_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "The fox", 1), (7, "The fox", 2), (7, "The fox", 3), (8, None, 4)], "doc_id long, text string, run int")
    plain = alignment.align_tokens(rows, FIRST, SECOND).collect()
    hashed = alignment.align_tokens(rows, FIRST, SECOND, hash_groups=True).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    assert sorted((str(r["doc_id"]), digest(r["groups"])) for r in plain) == sorted((str(r["doc_id"]), r["groups"]) for r in hashed)
    assert sorted((str(r["doc_id"]), r["count_sum"]) for r in plain) == [("7", 9), ("7", 9), ("8", 0), ("None", 9)]
    assert alignment.align_tokens(rows.limit(0), FIRST, SECOND).count() == 0
