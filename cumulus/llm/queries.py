"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import (concatenation, fingerprints, language, lm_score, mixing, packing, pii, quality, simhash,
                         toxicity, vectors, whitening)
from cumulus.session import shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def rank_file() -> str:
    """Byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: prose judged of ``high`` or ``low`` quality."""
    return labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.when(F.col("quality") == 1, "high").otherwise("low").alias("domain"))


#: Shares of the mix; low-quality prose keeps a small part for variety.
DOMAIN_SHARES = {"high": 0.9, "low": 0.1}


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = _table(spark, data_dir, "documents")
    pieces = packing.tokenized_pieces(docs, rank_file()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(pieces, docs.count())


def concatenate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are joined up and cut every 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = concatenation.concatenated(_table(spark, data_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and the sentences to blame.

    One document in five is held out: its label is never learned from.
    """
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(toxicity.training_sample(docs, labels.where(_fold("doc_id", 5) != 0)))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.sentences")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of every document and an edited copy, with their containment."""
    return fingerprints.fingerprint_report(_table(spark, data_dir, "documents"))


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities of every document and the rate at which the target mix takes it."""
    shared_root(spark)
    documents = mixing.described(_table(spark, data_dir, "documents")).checkpoint()
    mix = mixing.fit(documents, domain_labels(_table(spark, data_dir, "labels")), DOMAIN_SHARES, whole="high")
    known = documents.select("doc_id", "tokens", mix.posteriors(F.col("features")).alias("p"))
    return known.select("doc_id", "tokens", *(F.col("p")[k].alias(f"p_{d}") for k, d in enumerate(mix.domains)),
                        mix.rate(F.col("p")).alias("rate"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in four is held out from the profiles."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(_fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"),
                        language.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings at a cosine of 0.95."""
    return vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents whose SimHash differs in at most 3 bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a checksum of the personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    patterns = pii.learn_patterns(docs)
    found = docs.select("doc_id", pii.personal_data(F.col("text"), patterns).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "identifier")
    return found.select(
        "doc_id", *map(count, pii.KINDS[:4]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of every document is, judged by all other documents."""
    return lm_score.scores(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality.quality(F.col("text"), quality.fit(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, in steps of 1/64, one row for each.

    ``deviation`` is null where it doesn't fit in 64 bits.
    """
    points = _table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("pos", "part")
    found = whitening.whitened(points).select("vec_id", "n", "deviation", "identity_error", parts)
    return found.select("vec_id", (F.col("pos") + 1).alias("component"), "n",
                        F.expr("try_cast(deviation AS long)").alias("deviation"), "part.whitened", "part.explained",
                        "identity_error")
