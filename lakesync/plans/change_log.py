"""The change log of a merge-on-read table.

Every batch is written to a folder of its own and counts once a small entry
names it.  A compaction merges the batches that have an entry when it starts
and then lists them as merged.  Writers only add entries and compactions only
add to the list, so both can run at the same time: a batch that is still being
written keeps its place in the log until a later compaction takes it.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.plans.files import list_names, read_text, write_text


@dataclass(frozen=True)
class ChangeLog:
    """The log below ``root``; batch names sort by the time at which their writing began."""

    spark: SparkSession
    root: str

    def append(self, rows: DataFrame) -> str:
        """Write a batch; it counts from the moment its entry exists."""
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        rows.write.parquet(self.folder(name))
        write_text(self.spark, f"{self.root}/entries/{name}.json", json.dumps({"batch": name}))
        return name

    def folder(self, name: str) -> str:
        return f"{self.root}/batches/{name}"

    def open_batches(self) -> list[str]:
        """Batches that no compaction has merged yet, in the order of their writing."""
        names = {n.removesuffix(".json") for n in list_names(self.spark, f"{self.root}/entries") if n.endswith(".json")}
        return sorted(names - set(self._state()["merged"]))

    def _state(self) -> dict:
        text = read_text(self.spark, f"{self.root}/merged.json")
        return json.loads(text) if text else {"merged": [], "running": None}

    def _save(self, state: dict) -> None:
        write_text(self.spark, f"{self.root}/merged.json", json.dumps(state))

    def unfinished(self) -> bool:
        """Whether a compaction broke off."""
        return self._state()["running"] is not None

    def begin_compaction(self) -> tuple[str, list[str]] | None:
        """The compaction to do, as a name and its batches: the one that broke off, or a new one of all open batches."""
        state = self._state()
        if state["running"] is None:
            batches = self.open_batches()
            if not batches:
                return None
            state["running"] = {"name": f"compact-{uuid.uuid4().hex}", "batches": batches}
            self._save(state)
        return state["running"]["name"], state["running"]["batches"]

    def end_compaction(self) -> None:
        state = self._state()
        self._save({"merged": state["merged"] + state["running"]["batches"], "running": None})


def batch_order() -> Column:
    """When a logged row's batch was written, from the name of the file that holds it."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"/batches/(\d+)-", 1).cast("bigint")
