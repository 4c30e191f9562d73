"""Operators on documents against brute force, on small texts made for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from walletlens.llm import mixing, packing, quality, secret_scan, simhash, toxicity
from walletlens.llm.tokens import Encoder

RNG = random.Random(3)
WORDS = ["river", "stone", "cloud", "green", "walk", "Über", "naïve", "tree,", "light.", "old", "sea", "bird", "x" * 40, "7", "über", "dawn"]


def prose(n):
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", "s", "ing", "\n"]) for _ in range(n))


PASSAGE = prose(60)
TEXTS = [prose(RNG.randint(1, 150)) for _ in range(60)]
TEXTS += [None, "", " \n\t ", "one", TEXTS[3], TEXTS[3], TEXTS[4] + " end", "ab " * 400, PASSAGE + prose(30), prose(20) + PASSAGE, prose(40_000)]


def test_near_duplicates_match_brute_force(documents):
    rows = simhash.near_duplicates(documents(TEXTS)).orderBy("doc_id").collect()
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [r["fingerprint"] % (1 << 64) for r in rows] == prints
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(prints))]
    assert [r["component_id"] for r in rows] == group


@pytest.mark.parametrize("long_list", [50_000, 10])
def test_links_of_close_fingerprints(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "_LONG_LIST", long_list)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    values = np.unique([b ^ np.uint64(sum(1 << int(x) for x in rng.integers(0, 64, 4))) for b in base for _ in range(30)])
    root = simhash._links(np.zeros(len(values), np.int64), values, 3)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    expected = np.arange(len(values))
    for _ in values:
        expected = np.where(near, expected[None, :], len(values)).min(1)
    assert (root == expected).all()


def test_quality_counts_match_brute_force(documents):
    rows = quality.text_counts(documents(TEXTS)).collect()
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if times[w] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))


def test_quality_verdict_drops_unlike_texts(documents):
    good = [" ".join(RNG.sample(WORDS, 12)) for _ in range(40)]
    bad = [" ".join(f"zz{RNG.randint(0, 999)}q" for _ in range(30)) for _ in range(10)]
    docs = documents(good + bad + [None, "few words"])
    kept = {r["doc_id"] for r in quality.judge_quality(docs, docs.where("doc_id < 30")).where("kept").collect()}
    assert kept == set(range(40))


@pytest.mark.parametrize("hashed", [True, False])
@pytest.mark.parametrize("broadcast_ids", [2_000_000, 10])
def test_every_trusted_text_counts(spark, monkeypatch, broadcast_ids, hashed):
    monkeypatch.setattr(quality, "_BROADCAST_IDS", broadcast_ids)
    docs = spark.range(50_200).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    # If all texts are trusted, both corpora are the same.
    assert quality.judge_quality(docs, docs, hashed=hashed).where("score is null or abs(score) > 1e-9").isEmpty()


def test_words_of_a_large_vocabulary_stay_apart(spark):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    scores = quality.judge_quality(docs, docs.where("doc_id % 2 = 0"), hashed=False)
    assert scores.where("(score > 0) != (doc_id % 2 = 0)").isEmpty()


@pytest.mark.parametrize("broadcast_buckets", [1 << 26, 0])
def test_scores_match_brute_force(documents, monkeypatch, broadcast_buckets):
    monkeypatch.setattr(quality, "_BROADCAST_BUCKETS", broadcast_buckets)
    texts = TEXTS[:40] + [None, "", "one", TEXTS[2], "word " * 9]
    docs = documents(texts)
    grams = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams.append(words + list(zip(words, words[1:], strict=False)))
    raw, good = Counter(sum(grams, [])), Counter(sum(grams[:20], []))
    share = good.total() / raw.total()
    ratio = {g: np.log((good[g] + 1) / (raw[g] * share + 1)) for g in raw}
    expected = [np.mean([ratio[g] for g in found]) if found else None for found in grams]
    # Few n-grams in many buckets, so that none shares one.
    monkeypatch.setattr(quality, "_BUCKETS_PER_ROOT", 1 << 16)
    for hashed in (True, False):
        rows = quality.judge_quality(docs, docs.where("doc_id < 20"), hashed=hashed).orderBy("doc_id").collect()
        assert [r["score"] for r in rows] == [e if e is None else pytest.approx(e, abs=1e-6) for e in expected]


def test_bucket_count_grows_with_the_corpus():
    assert [quality.bucket_count(n) for n in (0, 25_000_000, 2_500_000_000)] == [1024, 1 << 20, 1 << 23]


def test_mix_meets_targets(documents):
    sources = [[None, "a", "b", "c"][min(3, i % 7)] for i in range(len(TEXTS))]
    docs = documents(TEXTS, sources)
    rows = mixing.mix_documents(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_documents(docs).collect())
    total, taken, target = 0, Counter(), {}
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len((TEXTS[r["doc_id"]] or "").split()) and r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        total += r["size"]
        target[source] = r["target"], r["source_size"]
    assert sum(t for t, _ in target.values()) == pytest.approx(total) or all(t == 3 * s for t, s in target.values())
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - t) <= largest and t <= 3 * size + 1e-6 for s, (t, size) in target.items())


def test_encoder_equals_the_tokenizer():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(str(path)), Encoder(path.read_text())
    tokenizer.encode_special_tokens = True
    parts = ["a", "The", " ", "  ", "\n", "\t", " \n", "é", "'s", "12", "<|endoftext|>", "\xa0", "\r\n", "🙂", "\x1c"]
    texts = ["".join(RNG.choices(parts, k=RNG.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert tokenizer.encode(text, add_special_tokens=False).ids == ids.tolist()


def test_packing_keeps_every_token_once(documents):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    rows = packing.pack_documents(documents(TEXTS), vocabulary, window=256).collect()
    encoded = Encoder(vocabulary).encode([t or "" for t in TEXTS])
    for doc, ids in enumerate(encoded):
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == np.append(ids, 1).astype("<u4").tobytes()
    used = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += len(r["ids"]) // 4
    assert max(used.values()) == 256 and sum(n < 256 for n in used.values()) <= 8


def test_related_pieces_are_packed_side_by_side(spark):
    # Every piece holds common ids and the one of its topic.
    rows = [(i, 0, np.array([*range(10), 100 + i % 40], "<u4").tobytes(), 11) for i in range(800)]
    dealt = packing.deal_by_rare_ids(spark.createDataFrame(rows, packing.PIECES))
    found = dealt.select(F.spark_partition_id().alias("part"), (F.col("doc_id") % 40).alias("topic")).collect()
    assert len(found) == 800
    parts = len({r["part"] for r in found})
    assert len({(r["part"], r["topic"]) for r in found}) < 40 + parts
    assert sum(a != b for a, b in zip(found, found[1:], strict=False)) < 40 + parts


def test_toxicity_on_held_out_texts(spark, documents):
    # Harmless stand-ins for toxic words.
    texts = [prose(30) + (" grumble flurbed" if i % 5 == 0 else "") for i in range(400)] + [None, ""]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(0, 400, 2)], "doc_id long, toxic int, quality int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 300)
    found = {r["doc_id"] for r in toxicity.score_toxicity(docs, model).where("predicted = 1").collect()}
    assert found == set(range(0, 400, 5))
    empty = toxicity.train(docs.limit(0), labels.limit(0), F.col("doc_id") < 300)
    assert toxicity.score_toxicity(docs, empty).where("predicted = 1").count() == 0


def test_secrets(documents):
    # Made-up credentials.
    digest = hashlib.sha256(b"x").hexdigest()
    texts = [f'é token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {prose(20)}' for i in range(50)]
    texts += [f"see AKIA{'Q7' * 8} and {digest}", "password: short", "Secret='long-enough-one'", None, "", prose(50)]
    docs = documents(texts)
    tagger = secret_scan.train(docs)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.find_secrets(docs, tagger).collect()}
    assert spans[0][:2] == [("assign", 2, 2 + 9 + 40), ("hex", 11, 51)]
    assert [k for k, _, _ in spans[50]] == ["access", "hex"] and spans[50][0][1:] == (4, 24)
    assert spans[51] == spans[53] == spans[54] == spans[55] == [] and spans[52] == [("assign", 0, 23)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, tagger).collect()}
    assert masked[55] == texts[55] and masked[53] is None and masked[52] == "[SECRET]'" and digest not in masked[50]
