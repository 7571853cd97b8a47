"""Ready-made jobs of the training-data operators over a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import (
    byte_bpe,
    disclosure,
    hard_negatives,
    lattice_model,
    minhash,
    neighbour_graph,
    packing,
    periodic_runs,
    projection_forest,
    quality,
    token_files,
    toxicity,
    url_rules,
)
from lakesync.sources.tables import read_source


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, as digests that other tokenizers' output can be compared with."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    done = byte_bpe.decode(byte_bpe.encode(read_source(spark, tables_dir, "documents"), ranks), ranks)
    return done.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids as compressed token files and read them back: place, length and checksum of each."""
    path = token_files.write(read_source(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens: place, length and checksum of each piece."""
    pieces = packing.pack(read_source(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least three quarters of their five-word shingles."""
    return minhash.near_duplicates(read_source(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return projection_forest.nearest(read_source(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings of a label whose cosine is at least 0.98."""
    return neighbour_graph.near_duplicate_vectors(read_source(spark, tables_dir, "embeddings"))


# Host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_source(spark, tables_dir, "pages"), rules)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model learnt from six sevenths of them."""
    train = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scored = lattice_model.score(read_source(spark, tables_dir, "documents"), train, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def held_out() -> Column:
    """Whether a document's label is held out from both classifiers, as one in five is."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels that are not held out."""
    labels = read_source(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(read_source(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    labels = read_source(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(read_source(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: how much of each kind, and the places of it and of the words that disclose it."""
    found = disclosure.sanitise(read_source(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("entities", lambda e: e.kind == kind)).cast("long").alias(f"n_{kind}") for kind in disclosure.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("entities")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse(docs).withColumn("longest", periodic_runs.longest_run())
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
