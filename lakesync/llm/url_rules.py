"""Allowing and blocking URLs by host and path rules with a sort-merge range join.

A key is a host with its labels reversed, a slash, and the path.  All URLs that
a rule fits on one host have keys that begin with the rule's key, so they form
an interval.  Each URL has such a key for its host and for every parent domain.
Keys and rules are sorted together, and one sweep keeps the stack of rules that
the current key lies in; its top is the longest.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys sampled for each range that the keys are divided into.
SAMPLED_KEYS = 50

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow",
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule and verdict of every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its host and
    all subdomains if the URL's path begins with the rule's.  The longest rule wins; of equally long
    ones, that with the longer host; of repeated ones, ``block``.  Where none fits, ``rule`` is null
    and ``default`` holds.  A null URL has an empty host and path.  Rows are kept one to one.
    """
    urls = pages.select(pages[id_col].alias("page_id"), host(pages[url_col]).alias("host"), path(pages[url_col]).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    labels = F.reverse(F.split("host", r"\."))
    keys = urls.withColumn("labels", labels).select(
        "page_id", "host", "path", "row", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth"), "labels") \
        .select(_key(F.slice("labels", 1, F.col("depth")), F.col("path")).alias("key"), "page_id", "host", "path", "row")
    rules = rules.select(_key(F.reverse(F.split(F.translate("host", CAPITALS, SMALL), r"\.")), F.col("path")).alias("key"),
                         F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict") \
        .groupBy("key", "rule", "host_length").agg(F.max("verdict").alias("verdict"))

    n_ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = keys.select("key", F.xxhash64("key", "row").alias("h")).orderBy("h").limit(SAMPLED_KEYS * n_ranges).collect()
    sampled = sorted(r.key.encode() for r in sampled)
    # A key that fills several ranges is a border several times, and its rows are dealt among those ranges.
    borders = sampled[SAMPLED_KEYS::SAMPLED_KEYS]

    def place_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for key, row in zip(batch.column("key").to_pylist(), batch.column("row").to_pylist()):
                first, last = bisect_left(borders, key.encode()), bisect_right(borders, key.encode())
                slots.append(first + row % (last - first + 1))
            yield batch.append_column("slot", pa.array(slots, pa.int32()))

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k.encode() for k in batch.column("key").to_pylist()]
            slots = [list(range(bisect_left(borders, k), bisect_right(borders, k + b"\xff") + 1)) for k in keys]
            yield batch.append_column("slots", pa.array(slots, pa.list_(pa.int32())))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict]] = []
        for batch in batches:
            best = []
            for key, is_url, found in zip(*(batch.column(c).to_pylist() for c in ("key", "is_url", "best"))):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    stack.append((key, found))
                best.append(stack[-1][1] if stack else None)
            best = pa.array(best, batch.schema.field("best").type)
            yield batch.set_column(batch.schema.get_field_index("best"), "best", best).filter(batch.column("is_url"))

    best = F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")
    url_rows = keys.mapInArrow(place_urls, "key string, page_id long, host string, path string, row long, slot int") \
        .withColumn("is_url", F.lit(True))
    rule_rows = rules.mapInArrow(place_rules, "key string, rule string, host_length int, verdict string, slots array<int>") \
        .select("key", best.alias("best"), F.explode("slots").alias("slot")).withColumn("is_url", F.lit(False))
    rows = url_rows.unionByName(rule_rows, allowMissingColumns=True)
    swept = rows.repartitionById(len(borders) + 1, "slot").sortWithinPartitions("key", "is_url").mapInArrow(sweep, rows.schema)
    return swept.groupBy("row", "page_id", "host", "path").agg(F.max("best").alias("best")).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
