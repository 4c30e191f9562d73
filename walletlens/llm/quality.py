"""Quality rules, in built-in functions only.

Plain counts reject very short and repetitive texts. The others are judged by
how much their words and word pairs look like a trusted corpus: both corpora
are multinomials over hashed n-grams, and a text's score is the log-likelihood
ratio between them per n-gram. The number of hash buckets grows with the square
root of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.common import WORD, stored

_BLANKS = "\t\n\x0b\x0c\r"
_WINDOW = 5
# Up to so many trusted ids go to every executor (some 100 MB); more are joined by a shuffle of the texts.
_BROADCAST_IDS = 2_000_000
# Buckets for each square root of a word of the corpus: a million for 25 million words.
_BUCKETS_PER_ROOT = 205
# At most so many n-grams are common.
_COMMON = 1 << 16
# Neighbouring buckets travel together, four bytes each; up to 2^26 of them (256 MB) go to every executor.
_CHUNK, _BROADCAST_BUCKETS = 1024, 1 << 26


def _words(text: Column) -> Column:
    """Words between ASCII white space. Plain replacing and splitting is several times faster than a pattern."""
    for blank in _BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array().cast("array<string>"))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every row of ``docs`` (doc_id, text); null is a text without words.

    ``n_repeat_words`` counts the words inside five-word windows that occur at
    least twice in the text, the first one included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        _words(F.col("text")).alias("words"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    later = lambda name, by=1: F.slice(name, F.lit(by + 1), F.greatest(F.size(name), F.lit(1)))
    joined = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    # Hashes of one, two, four and then five words in a row.
    rows = rows.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("two", joined("one", later("one")))
    rows = rows.withColumn("four", joined("two", later("two", 2)))
    grams = F.slice(joined("four", later("one", 4)), F.lit(1), F.greatest(F.size("words") - (_WINDOW - 1), F.lit(0)))
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > _WINDOW, grams).alias("grams"),
    )
    # Only texts with a repeated window go on: sort the windows, keep the places
    # of equal neighbours, and add up what those windows cover.
    placed = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    rows = rows.withColumn("grams", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), placed))
    pairs = F.zip_with("grams", later("grams"), lambda a, b: F.when(a["g"] == b["g"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    rows = rows.withColumn("places", F.when(F.col("grams").isNotNull(), places)).drop("grams")
    covered = F.zip_with("places", later("places"), lambda a, b: F.least(F.coalesce(b - a, F.lit(_WINDOW)), F.lit(_WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("places")


def bucket_count(n_words: int) -> int:
    """Hash buckets for a corpus of ``n_words`` words, a power of two."""
    return max(_CHUNK, 1 << round(math.log2(_BUCKETS_PER_ROOT * math.sqrt(max(1, n_words)))))


def _ngrams(docs: DataFrame, buckets: int | None, *keep: str) -> DataFrame:
    """``gram`` of every word and every pair of neighbouring words, with the columns in ``keep``.

    It is a 64-bit hash or, with ``buckets``, the number of the hash's bucket.
    """
    words = docs.select(*keep, _words(F.lower("text")).alias("word"))
    following = F.slice("word", F.lit(2), F.greatest(F.size("word"), F.lit(1))).alias("next")
    pairs = words.select(*keep, "word", following).select(*keep, F.explode(F.arrays_zip("word", "next")).alias("at"))
    pair = F.when(F.col("at.next").isNotNull(), F.xxhash64("at.word", "at.next"))
    grams = pairs.select(*keep, F.explode(F.array(F.xxhash64("at.word"), pair)).alias("gram")).where("gram is not null")
    return grams.select(*keep, F.col("gram").bitwiseAND(F.lit(buckets - 1)).alias("gram")) if buckets else grams


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int | None = None, smoothing: float = 1.0) -> DataFrame:
    """``gram``, ``ratio`` and ``common`` of every distinct n-gram of ``docs``, or of every bucket that has one.

    ``ratio`` is the log of its probability in the trusted texts over that in
    all ``docs``; ``common`` n-grams make up at least 1/65,536 of the corpus each.

    Every text counts, and so does every document that ``trusted_ids`` names.
    Without trusted texts every ratio is 0.
    """
    marks = stored(trusted_ids.select("doc_id", F.lit(1).alias("trusted")).distinct(), "trusted-ids")
    marked = docs.join(F.broadcast(marks) if marks.count() <= _BROADCAST_IDS else marks, "doc_id", "left")
    counts = _ngrams(marked, buckets, "trusted").groupBy("gram").agg(F.count("*").alias("raw"), F.count("trusted").alias("good"))
    counts = stored(counts, "ngram-counts")
    sums = counts.agg(F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good")).first()
    # Counts are compared at the size of the trusted corpus, so that smoothing weighs on both alike.
    expected = F.col("raw") * F.lit((sums["all_good"] or 0) / max(1, sums["all_raw"] or 0))
    ratio = F.log((F.col("good") + smoothing) / (expected + smoothing))
    common = F.col("raw") * _COMMON >= F.lit(sums["all_raw"] or 0)
    return counts.select("gram", ratio.alias("ratio"), common.alias("common"))


def mean_ratio(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """doc_id and ``score``, the mean ratio of its n-grams, for each document with a word.

    ``ratios`` covers all n-grams of ``docs``. The common ones, a bounded number,
    are looked up where the texts are; only the others travel.
    """
    grams = _ngrams(docs, None, "doc_id")
    common = F.broadcast(ratios.where("common").select("gram", "ratio"))
    near = grams.join(common, "gram").groupBy("doc_id").agg(F.sum("ratio").alias("total"), F.count("*").alias("n"))
    rare = grams.join(common, "gram", "left_anti").join(ratios.where("not common").select("gram", "ratio"), "gram")
    far = rare.groupBy("doc_id").agg(F.sum("ratio").alias("total"), F.count("*").alias("n"))
    return near.unionByName(far).groupBy("doc_id").agg((F.sum("total") / F.sum("n")).alias("score"))


def mean_bucket_ratio(docs: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """What ``mean_ratio`` gives, from the ratios of hash buckets, which go to where the texts are."""
    chunk = F.floor(F.col("gram") / _CHUNK).alias("chunk")
    row = F.struct("gram", F.col("ratio").cast("float").alias("ratio"))
    # Empty buckets hold their places in a chunk.
    every = ratios.select("gram", "ratio").unionByName(docs.sparkSession.range(buckets).select(F.col("id").alias("gram"), F.lit(None).cast("double").alias("ratio")))
    ratios = every.groupBy("gram").agg(F.max("ratio").alias("ratio"))
    table = stored(ratios.groupBy(chunk).agg(F.sort_array(F.collect_list(row))["ratio"].alias("ratios")), "bucket-ratios")
    grams = _ngrams(docs, buckets, "doc_id").select("doc_id", chunk, (F.col("gram") % _CHUNK).cast("int").alias("place"))
    found = grams.join(F.broadcast(table) if buckets <= _BROADCAST_BUCKETS else table, "chunk")
    return found.select("doc_id", F.get("ratios", "place").alias("ratio")).groupBy("doc_id").agg(F.avg("ratio").alias("score"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = -0.25, hashed: bool = True) -> DataFrame:
    """The counts, ``base_failed``, ``score`` and ``kept`` of every row of ``docs`` (doc_id, text).

    ``trusted_ids`` (doc_id) names the trusted documents; the other corpus is
    all of ``docs``. A text fails the base rules with fewer than 10 words or
    with more than a fifth of its words in repeated windows; any other is kept
    if its score reaches ``threshold``. Without trusted documents the base
    rules alone decide, and so they do for rows without an id. Rows that share
    an id share the score of all their texts.

    N-grams that share a hash bucket share a ratio. Without ``hashed`` each has
    its own, at the price of a shuffle of all rare n-grams.
    """
    docs = docs.select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = stored(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    if hashed:
        buckets = bucket_count(counts.agg(F.sum("n_words")).first()[0] or 0)
        scores = mean_bucket_ratio(docs, likelihood_ratios(docs, trusted_ids, buckets), buckets)
    else:
        scores = mean_ratio(docs, stored(likelihood_ratios(docs, trusted_ids), "ngram-ratios"))
    rows = counts.join(scores, "doc_id", "left")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= threshold))
