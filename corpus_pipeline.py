"""Turn a raw document table into packed training sequences.

Each stage takes the documents that the one before it kept and hands on a table
of the same columns; the last one returns the token sequences and which piece of
which document lies where in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import mixing, packing, pii, simhash, toxicity
from cumulus.llm.queries import DOMAIN_SHARES, domain_labels, rank_file
from cumulus.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.training_sample(docs, labels))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id are one document and stay together; rows without an id stay.
    """
    found = simhash.near_duplicates(docs, shingle=3, radius=3)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    text = pii.redacted(F.col("text"), pii.learn_patterns(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out over-represented domains; documents of a rate of 1 or more all stay, once."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    mix = mixing.fit(mixing.described(docs).checkpoint(), domain_labels(labels), DOMAIN_SHARES, whole="high")
    features = F.struct(*(f.alias(name) for name, f in mixing.text_features(F.coalesce("text", F.lit(""))).items()))
    return docs.where(mixing.share_drawn("doc_id") < mix.rate(mix.posteriors(features)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.joined(packing.packed(packing.tokenized_pieces(docs, rank_file()), docs.count()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
