"""The operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm import (
    alignment,
    best_fit,
    html_text,
    manifest,
    mixing,
    neighbours,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from walletlens.llm.common import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records with digests and revisits."""
    archive = shared_folder(spark, "warc")
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive, payloads=False).drop("url", "payload")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def held_out() -> Column:
    """The quarter of document ids whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out())
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and keep-or-drop verdict of every document; the trusted ones are those labelled good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality.judge_quality(_table(spark, folder, "documents"), trusted)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and where they lie."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    found = html_text.extract_text(pages, html_text.train(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file())
    length = (F.length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common those overlaps are."""
    second = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = alignment.align_tokens(_table(spark, folder, "documents"), vocabulary_file(), second, hash_groups=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, cut only if longer than a window, in as few sequences of 2,048 tokens as possible."""
    return best_fit.pack_whole(_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"), with_ids=False)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which every seventh document's length was changed."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = [F.col("n_chars") + 1 if i == 3 else field for i, field in enumerate(fields)]
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    claim = F.when(changed, manifest.row_digest(*altered))
    docs = _table(spark, folder, "documents")
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), manifest.row_digest(*fields).alias("digest"), claim.alias("claim"))
    proof = F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256")
    return manifest.prove_rows(rows).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", proof, "folded_root", "verified"
    )
