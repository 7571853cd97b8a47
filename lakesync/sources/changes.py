"""Change topics: reading records as a stream, decoding them, setting bad ones aside.

A topic is a folder of record files (Parquet) that producers append to; a
Kafka topic can be read the same way with ``format("kafka")`` where its
connector is installed.  Each record is a whole row serialized as one JSON
object; decoding applies the table's registered schema.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.plans.files import list_names, read_text, write_text

# Shape of landed topic records: position, arrival time, topic, key, payload.
FEED_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, topic string, "
               "record_key string, payload string")

# Time pattern of times inside change-record payloads.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Topic files in a micro-batch, so that a long backlog is not merged at once.
FILES_PER_BATCH = 500

CORRUPT = "_corrupt_record"
RECORD = "__record"
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for both a folder and a single landed file.

    The last component becomes a one-item glob (``dir/{name}``), which
    matches exactly that name, file or folder.
    """
    if re.search(r"[*?\[\]{}]", path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def change_stream(spark: SparkSession, topic_path: str, schema: str | T.StructType = FEED_SCHEMA,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream; without a checkpoint it starts at the earliest record.

    A backlog is taken in micro-batches of ``FILES_PER_BATCH`` files, unless another number is given.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(stream_path(topic_path))


def is_one_object(payload: str) -> Column:
    """Whether the text is a single JSON value that is an object, with nothing after it."""
    text = F.col(payload)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_object_keys(text).isNotNull(), F.lit(False))


def decode(df: DataFrame, schema: T.StructType, key: str, payload: str = "payload",
           time_format: str | None = PAYLOAD_TIME_FORMAT) -> DataFrame:
    """Parse each payload under ``schema`` and mark whether the record is valid.

    A record is valid when its payload is a JSON object whose fields convert
    to the schema's types and whose key is not null.  Missing fields are
    null, unknown fields ignored, names matched exactly.  Adds ``__record``
    (the parsed struct), ``__valid`` and ``__reason``.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    if time_format:
        options.update({"timestampFormat": time_format, "timestampNTZFormat": time_format})
    parsed = df.withColumn(RECORD, F.from_json(F.col(payload), with_corrupt, options))
    reason = (F.when(F.col(payload).isNull(), F.lit(NULL_PAYLOAD))
              .when(~is_one_object(payload) | F.col(f"{RECORD}.{CORRUPT}").isNotNull() | F.col(f"{RECORD}.{key}").isNull(), F.lit(MALFORMED)))
    return parsed.withColumn("__reason", reason).withColumn("__valid", F.col("__reason").isNull())


def valid_rows(decoded: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded valid records as typed rows, with the ``keep`` columns first."""
    return decoded.where(F.col("__valid")).select(*keep, *[F.col(f"{RECORD}.`{f.name}`").alias(f.name)
                                                            for f in schema.fields])


def invalid_rows(decoded: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
                 payload: str = "payload") -> DataFrame:
    """Records that could not be decoded, with the payload as received and a reason."""
    return decoded.where(~F.col("__valid")).select(*keep, payload, F.col("__reason").alias("reason"))


def to_records(df: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Whole-row records: ``key`` as text and ``value`` as one JSON object of every column.

    Run times through time text first: JSON keeps the text, so microseconds
    survive.  Decimals keep their digits; nulls are left out of the object.
    """
    return df.select(*keep, F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("value"))


def append_records(records: DataFrame, topic_path: str) -> None:
    """Append records to the topic folder."""
    records.write.mode("append").parquet(topic_path)


def read_records(spark: SparkSession, topic_path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(topic_path)


def publish_page(records: DataFrame, topic_path: str, above: int) -> None:
    """Publish the records above a source offset as one page, in place of any page published from that offset before.

    The page is written to a folder of its own, and readers find it once a small file names that folder.  So they see a page
    whole or not at all, and publishing it again after a broken run repeats nothing.
    """
    folder = f"{topic_path}/pages/{uuid.uuid4().hex}"
    records.write.parquet(folder)
    write_text(records.sparkSession, f"{topic_path}/published/{above:020d}.json", json.dumps({"folder": folder}))


def read_pages(spark: SparkSession, topic_path: str, schema: str) -> DataFrame:
    """The records of all published pages with ``page``, counted from 1 in the order of their offsets."""
    names = [n for n in list_names(spark, f"{topic_path}/published") if n.endswith(".json")]
    folders = [json.loads(read_text(spark, f"{topic_path}/published/{n}"))["folder"] for n in names]
    if not folders:
        return spark.createDataFrame([], schema).withColumn("page", F.lit(0))
    numbers = spark.createDataFrame([(f.rsplit("/", 1)[-1], i) for i, f in enumerate(folders, 1)], "__folder string, page int")
    rows = spark.read.schema(schema).parquet(*folders)
    return rows.withColumn("__folder", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)).join(numbers, "__folder").drop("__folder")


def parse_records(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Parse record values written by ``to_records`` back into typed rows."""
    return df.withColumn(RECORD, F.from_json(F.col(value), schema)).select(
        *[c for c in df.columns if c != value], *[F.col(f"{RECORD}.`{f.name}`").alias(f.name) for f in schema.fields])


class SchemaRegistry:
    """Registered record schemas per subject: one small JSON file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self, subject: str) -> list[int]:
        names = list_names(self.spark, f"{self.path}/{subject}")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def register(self, subject: str, schema: T.StructType) -> T.StructType:
        """Store ``schema`` as the subject's next version and return the latest."""
        versions = self._versions(subject)
        if versions and self.latest(subject) == schema:
            return schema
        version = (versions[-1] if versions else 0) + 1
        write_text(self.spark, f"{self.path}/{subject}/{version:08d}.json", schema.json())
        return self.latest(subject)

    def latest(self, subject: str) -> T.StructType:
        versions = self._versions(subject)
        if not versions:
            raise KeyError(f"no schema registered for {subject}")
        text = read_text(self.spark, f"{self.path}/{subject}/{versions[-1]:08d}.json")
        return T.StructType.fromJson(json.loads(text))


def wire_type_name(data_type: T.DataType) -> str:
    """Type name on the wire: Spark's simple name; any timestamp is ``timestamp`` (milliseconds)."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return data_type.simpleString()


def describe_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per field: 1-based position, name, wire type name and nullability."""
    rows = [(i + 1, f.name, wire_type_name(f.dataType), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, data_type string, nullable boolean")
