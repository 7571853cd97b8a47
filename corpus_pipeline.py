"""From raw documents to packed training sequences, in stages that are each written before the next one reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import minhash, packing, quality, toxicity
from lakesync.llm.jobs import tokenizer_file
from lakesync.llm.storage import saved
from lakesync.sources.tables import read_source


# Rows that cannot be told by their document's id are numbered from here on.
FREE_KEYS = 1 << 62


# Marks the column that tells rows apart, whatever its name, also after writing and reading.
KEY_MARK = {"corpus_row_key": True}


def _unused(columns: list[str], name: str) -> str:
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own for each row, which later stages carry on, and the key's name.

    The key is the document's id, or a free number where that is null or an earlier row has it.
    """
    for field in docs.schema.fields:
        if field.metadata == KEY_MARK:
            return docs, field.name
    key = _unused(docs.columns, "row_key")
    placed = saved(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    repeated = saved(placed.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min(key).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("id", "first"), "repeated")
    joined = placed.join(repeated, placed["doc_id"] == repeated["id"], "left")
    nameless = placed["doc_id"].isNull() | F.coalesce(repeated["first"] != placed[key], F.lit(False))
    number = F.when(nameless, placed[key] + FREE_KEYS).otherwise(placed["doc_id"].cast("long"))
    return joined.select(*[placed[f"`{c}`"] for c in docs.columns], number.alias(key, metadata=KEY_MARK)), key


def _without(docs: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """The documents whose row is not among the rejected, which have the row's key as their id."""
    return docs.join(rejected.select(F.col("doc_id").alias(key)), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    docs, key = _keyed(docs)
    labels = read_source(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return _without(docs, key, toxicity.score(docs, labels, id_col=key).where("score >= 0.5"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are most likely of poor quality go."""
    docs, key = _keyed(docs)
    labels = read_source(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _without(docs, key, quality.score(docs, labels, id_col=key).where("score < 0.3"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest key stays."""
    docs, key = _keyed(docs)
    return _without(docs, key, minhash.near_duplicates(docs, id_col=key).where(~F.col("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their ids and their place in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
