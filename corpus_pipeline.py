"""From raw documents to packed training sequences.

Stages run in order; each works on everything the one before it kept, which is
written as Parquet and read again in between:

1. toxicity: documents that score as toxic go;
2. near_duplicates: of each group of near-duplicates one row stays, the one with the smallest id;
3. secrets: passwords, keys and tokens in the texts are masked;
4. mixing: documents are repeated or left out so that sources meet their weights;
5. packing: documents are cut and packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm import mixing, packing, secret_scan, simhash, toxicity
from walletlens.llm.common import stored
from walletlens.llm.queries import held_out, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not call toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of every group of near-duplicates: the smallest id, or a row without an id if none has one."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets replaced by a mark and lengths brought up to date."""
    masked = secret_scan.redact(docs, secret_scan.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    # Ids can be missing or stand for several texts, so rows are told apart by their content.
    rows = docs.withColumn("_key", F.xxhash64("doc_id", F.isnull("source"), "source", "text"))
    mixed = mixing.mix_documents(rows.withColumn("doc_id", F.col("_key"))).where("copies > 0")
    taken = rows.join(mixed.select(F.col("doc_id").alias("_key"), "copies").distinct(), "_key")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
