"""What each merge changed in a lake table.

A merge saves every key that it changed with the row that was stored before.
Together with the current table this answers which rows changed after some
merge, and what they looked like before, without reading the partitions that
did not change.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.plans.files import list_names, read_text, write_text

# Columns of the saved changes beside the key: whether a change replaced or added the row, and the row before.
REPLACED = "replaced"
BEFORE = "before"


@dataclass(frozen=True)
class Merge:
    """One merge since the latest full load: its number from 1, the partitions it rewrote and where its changes are.

    Taking merges back is recorded as one more merge; ``restored`` is the merge after which the table looked the same.
    """

    number: int
    commit_id: str
    partitions: tuple
    changes: str | None
    restored: int | None = None


@dataclass(frozen=True)
class ChangeFeed:
    spark: SparkSession
    root: str

    def merges(self, after: int = 0) -> list[Merge]:
        names = [n for n in list_names(self.spark, self.root) if n.endswith(".json") and int(n.split(".")[0]) > after]
        found = [json.loads(read_text(self.spark, f"{self.root}/{name}")) for name in names]
        return [Merge(m["number"], m["commit_id"], tuple(m["partitions"]), m["changes"], m.get("restored")) for m in found]

    def latest(self) -> int:
        """The number of the latest merge, 0 after a full load."""
        return max((int(n.split(".")[0]) for n in list_names(self.spark, self.root) if n.endswith(".json")), default=0)

    def add(self, commit_id: str, partitions: list, changes: str | None, restored: int | None = None) -> None:
        """Record a merge; one that is redone after a crash keeps its number."""
        last = self.merges(self.latest() - 1)
        if last and last[-1].commit_id == commit_id:
            return
        number = self.latest() + 1
        write_text(self.spark, f"{self.root}/{number:08d}.json", json.dumps(
            {"number": number, "commit_id": commit_id, "partitions": partitions, "changes": changes, "restored": restored}))

    def save_offset(self, offset: int | None) -> None:
        """Keep the source offset up to which the latest merge brought the table."""
        write_text(self.spark, f"{self.root}/offsets/{self.latest():08d}", json.dumps(offset))

    def offset(self, merge: int) -> int | None:
        """The source offset that the table had reached after a merge; None when nothing was polled until then."""
        reached = [n for n in list_names(self.spark, f"{self.root}/offsets") if n.isdigit() and int(n) <= merge]
        return json.loads(read_text(self.spark, f"{self.root}/offsets/{reached[-1]}")) if reached else None

    def changed_keys(self, key: str, after: int = 0) -> DataFrame | None:
        """Each key that later merges added or replaced, with its stored row before the first of them (null for a new key)."""
        saved = [m for m in self.merges(after) if m.changes]
        if not saved:
            return None
        schema = self.spark.read.parquet(saved[-1].changes).schema  # the latest has every column added since
        first = {m.changes: m.number for m in reversed(saved)}  # a batch that was taken back and merged again has one folder
        rows = self.spark.read.schema(schema).parquet(*first)
        numbers = F.create_map(*[x for path, number in first.items() for x in (F.lit(path.rsplit("/", 1)[-1]), F.lit(number))])
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return (rows.select(key, REPLACED, BEFORE, numbers[folder].alias("merge")).groupBy(key)
                .agg(F.min_by(BEFORE, "merge").alias(BEFORE), F.bool_or(REPLACED).alias(REPLACED)).where(REPLACED).drop(REPLACED))
