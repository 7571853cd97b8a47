"""Keyed lake tables on plain Parquet, published in the Spark catalog.

A lake table is a Parquet folder partitioned by one column and registered as
an external catalog table; the catalog's partitions, each with its folder,
are what readers see.
Each stored row carries metadata columns (prefix ``_lake_``) next to its data:

* ``_lake_batch_id``   - the batch that wrote the row (0 for the full load),
* ``_lake_record_key`` - the record key as text,
* ``_lake_partition``  - the partition the row is stored in,
* ``_lake_pinned``     - whether the key came from a full load, so it stays in
  its stored partition when a change carries another partition value,
* ``_lake_seq``        - the change record's position (topic partition and
  offset, or change id) that breaks ties between equal versions; null for
  rows of a full load.

Keeping the position makes the merge independent of batch boundaries: the
winner among a key's stored rows and changes is the same whether the changes
arrive in one batch or many, and replaying a batch changes nothing.

Copy-on-write upsert (``upsert``):

1. reduce the batch to one row per key (highest version, then position);
2. find the stored partitions and versions of those keys with a narrow scan
   of five columns;
3. decide each key's winner and partition on that narrow data and collect
   the *values* of the partitions in which a row changes (bounded by the
   partition count); a change that loses, or that is stored already, changes none;
4. save the changed keys with their old rows for readers of the change feed;
5. read only the affected partitions, drop the changed keys' old rows, add
   the winners, and write the result to a staging folder of this batch;
6. point those partitions of the catalog table at their staged folders
   (new partitions are added) and drop partitions the merge emptied; the
   rewritten rows are written once, and the swap is metadata only.

A commit log records when a batch is staged and when it is applied, so a
batch whose swap crashed is redone from its staging copy on restart.  The
catalog (a metastore on a cluster) is the source of truth for which folder
holds each partition and which full load the table stems from; the change
log, the commit log and the change feed belong to that load.
One writer per table is assumed; readers do not get snapshot isolation while
an overwrite runs.

A ``MERGE_ON_READ`` table takes the same upserts as appends to a change log,
which cost no rewrite.  ``read_table`` folds the log in, and ``compact`` merges
it into the base files from time to time, also while a batch is being written.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.times import timestamps_to_string
from lakesync.operators.columns import BATCH_ID, META_PREFIX, PARTITION, RECORD_KEY, derive_partition
from lakesync.plans.change_feed import BEFORE, REPLACED, ChangeFeed
from lakesync.plans.change_log import ChangeLog, batch_order
from lakesync.plans.files import (
    DEFAULT_PARTITION, dynamic_partition_overwrite, list_names, partition_dirs, read_text, write_text)
from lakesync.plans.state import StateStore
from lakesync.session import Workspace
from lakesync.spec import IGNORE_LATE, KEEP, MERGE_ON_READ, TableSpec

PINNED = "_lake_pinned"
SEQ = "_lake_seq"
META_COLUMNS = (BATCH_ID, RECORD_KEY, PARTITION, PINNED, SEQ)
META_TYPES = {BATCH_ID: "bigint", RECORD_KEY: "string", PARTITION: "string", PINNED: "boolean",
              SEQ: "array<bigint>"}
INCOMING = "__incoming"
ARRIVED = "__arrived"

# Catalog property that names the full load a table stems from.
LOAD = "lakesync.load"

# Upper bound of rows per written file, so no file grows with a hot partition.
MAX_RECORDS_PER_FILE = 5_000_000


class NullKeyError(ValueError):
    """A row without a record key was offered for writing."""


class SchemaChangeError(ValueError):
    """A change changes the type of an existing column."""


@dataclass(frozen=True)
class LakeTable:
    """Where a keyed table lives: data folder, catalog name and admin folder."""

    spec: TableSpec
    path: str
    name: str
    admin: str

    def staging(self, commit_id: str) -> str:
        return f"{self.admin}/staging/batch={commit_id}"

    def commits(self, commit_id: str) -> str:
        return f"{self.admin}/commits/batch={commit_id}"

    def changes(self, commit_id: str) -> str:
        return f"{self.admin}/changes/batch={commit_id}"

    def change_log(self, spark: SparkSession) -> ChangeLog:
        """The log of the latest full load; a new load starts with an empty one."""
        return ChangeLog(spark, f"{self.admin}/change_log/{_latest_load(spark, self)['id']}")

    def change_feed(self, spark: SparkSession) -> ChangeFeed:
        return ChangeFeed(spark, f"{self.admin}/merges/{_latest_load(spark, self)['id']}")

    def quarantine(self) -> str:
        return f"{self.admin}/quarantine"

    def schema_path(self) -> str:
        return f"{self.admin}/schema.json"

    def state(self, spark: SparkSession) -> StateStore:
        return StateStore(spark, f"{self.admin}/state")

    def new_checkpoint(self) -> str:
        return f"{self.admin}/checkpoints/{uuid.uuid4().hex}"

    def load(self) -> str:
        """Record of the latest full load, to publish it should the catalog have no table: its id and the folder it wrote."""
        return f"{self.admin}/load.json"

    def dropped(self, load_id: str | None) -> str:
        return f"{self.admin}/dropped_partitions/{load_id}.json"


def lake_table(ws: Workspace, spec: TableSpec, name: str | None = None) -> LakeTable:
    table = name or spec.name
    return LakeTable(spec=spec, path=ws.path("lake", table), name=ws.table_name(table),
                     admin=ws.path("lake_admin", table))


# ---------------------------------------------------------------- shapes


def to_lake_shape(df: DataFrame, spec: TableSpec, drop: Sequence[str] = ()) -> DataFrame:
    """Source rows as stored: times as time text, partition column appended."""
    rows = timestamps_to_string(df.drop(*drop))
    return derive_partition(rows, spec.partition_sql())


def _seq(spec: TableSpec, df: DataFrame) -> Column:
    if spec.sequence and all(s in df.columns for s in spec.sequence):
        return F.array(*[F.col(s).cast("long") for s in spec.sequence])
    return F.lit(None).cast("array<bigint>")


def with_meta(rows: DataFrame, spec: TableSpec, batch_id: int, pinned: bool, seq: Column | None = None) -> DataFrame:
    """Append the metadata columns to rows in lake shape (partition column present)."""
    part = spec.partition_col
    return rows.withColumns({
        BATCH_ID: F.lit(batch_id).cast("long"),
        RECORD_KEY: F.col(spec.key).cast("string"),
        PARTITION: F.col(part).cast("string"),
        PINNED: F.lit(pinned),
        SEQ: seq if seq is not None else F.lit(None).cast("array<bigint>"),
    })


def stored_order(columns: Sequence[str], part: str) -> list[str]:
    """Storage column order: data columns, metadata, partition column last."""
    data = [c for c in columns if c not in META_COLUMNS and c != part]
    return data + list(META_COLUMNS) + [part]


def read_order(columns: Sequence[str], part: str) -> list[str]:
    """Reading order: the loaded data columns, the partition column, then columns added later."""
    first_meta = min((i for i, c in enumerate(columns) if c.startswith(META_PREFIX)), default=len(columns))
    before = [c for c in columns[:first_meta] if c != part]
    after = [c for c in columns[first_meta:] if not c.startswith(META_PREFIX) and c != part]
    return before + [part] + after


def without_meta(df: DataFrame, part: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in read_order(df.columns, part)])


def read_table(spark: SparkSession, table: LakeTable) -> DataFrame:
    """The table's current rows, without metadata columns; a merge-on-read table's change log is folded in."""
    if table.spec.table_type == MERGE_ON_READ:
        return merge_on_read(spark, table)
    return without_meta(spark.table(table.name), table.spec.partition_col)


# ---------------------------------------------------------------- schema


def save_schema(spark: SparkSession, table: LakeTable) -> None:
    """Store the table's schema next to it, so a reader never infers a narrower one."""
    write_text(spark, table.schema_path(), spark.table(table.name).schema.json())


def saved_schema(spark: SparkSession, table: LakeTable) -> T.StructType:
    return T.StructType.fromJson(json.loads(read_text(spark, table.schema_path())))


def snapshot_view(spark: SparkSession, table: LakeTable, view: str) -> DataFrame:
    """Register the table's current rows as a temporary view, under its saved schema.

    The catalog holds the saved schema (widened by every added column) and
    each partition's current folder.  A table the catalog does not know yet is
    published from its folder and saved schema first.
    """
    rows = read_table(spark, table) if spark.catalog.tableExists(table.name) else publish(spark, table)
    rows.createOrReplaceTempView(view)
    return spark.table(view)


def evolve_schema(spark: SparkSession, table: LakeTable, incoming: T.StructType) -> list[str]:
    """Add new nullable columns of ``incoming`` to the table; reject type changes."""
    current = {f.name.lower(): f for f in spark.table(table.name).schema.fields}
    added = []
    for f in incoming.fields:
        have = current.get(f.name.lower())
        if have is None:
            added.append(f)
        elif have.dataType != f.dataType:
            raise SchemaChangeError(f"column {f.name} changes type from {have.dataType.simpleString()} "
                                    f"to {f.dataType.simpleString()}")
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table.name} ADD COLUMNS ({cols})")
        save_schema(spark, table)
    return [f.name for f in added]


# ---------------------------------------------------------------- writes


def _check_keys(rows: DataFrame, key: str, ordering: str | None = None):
    """Fail on a null key; return the largest ordering value, found in the same pass."""
    aggs = [F.count_if(F.col(key).isNull()).alias("null_keys")]
    aggs.append(F.max(ordering).alias("top") if ordering else F.lit(None).alias("top"))
    stats = rows.agg(*aggs).first()
    if stats["null_keys"]:
        raise NullKeyError(f"rows without {key} cannot be written")
    return stats["top"]


def bulk_load(spark: SparkSession, table: LakeTable, rows: DataFrame, batch_id: int = 0,
              dedupe: bool = False) -> DataFrame:
    return bulk_load_with_watermark(spark, table, rows, batch_id, dedupe)[0]


def bulk_load_with_watermark(spark: SparkSession, table: LakeTable, rows: DataFrame, batch_id: int = 0,
                             dedupe: bool = False):
    """Replace the table with ``rows`` (lake shape, partition column present).

    Duplicate keys are kept unless ``dedupe``.  A null key fails before
    anything is written, so the previous content stays; that check and the
    watermark read only two columns.  Rows are rebalanced by partition value
    (adaptive execution splits a hot partition, even a single hot key, into
    tasks of the advisory size) and sorted by key inside each file, so key
    lookups can skip row groups by their statistics.
    Returns the rows read back and the largest ordering value of the input.
    """
    spec = table.spec
    part = spec.partition_col
    top = _check_keys(rows, spec.key, spec.ordering)
    if dedupe:
        from lakesync.operators.windows import precombine

        rows = precombine(rows, spec.key, spec.ordering)
    stored = with_meta(rows, spec, batch_id, pinned=True)
    stored = stored.select(*stored_order(stored.columns, part))
    load_id = uuid.uuid4().hex
    folder = f"{table.path}/load-{load_id}"
    (stored.hint("rebalance", part).sortWithinPartitions(part, spec.key)
     .write.partitionBy(part).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(folder))
    # Only now does the published table change; a load that fails before leaves it as it was.  The new
    # table names its load, and with it its own empty change log.
    write_text(spark, table.load(), json.dumps({"id": load_id, "folder": folder}))
    write_text(spark, table.schema_path(), stored.schema.json())
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    _create(spark, table, stored.schema, load_id, folder)
    spark.sql(f"ALTER TABLE {table.name} RECOVER PARTITIONS")
    save_schema(spark, table)
    return read_table(spark, table), top


def _latest_load(spark: SparkSession, table: LakeTable) -> dict:
    """The load that the published table stems from, or else the one to publish."""
    if spark.catalog.tableExists(table.name):
        found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()}
        if LOAD in found:
            return {"id": found[LOAD], "folder": f"{table.path}/load-{found[LOAD]}"}
    text = read_text(spark, table.load())
    return json.loads(text) if text else {"id": None, "folder": table.path}


def _create(spark: SparkSession, table: LakeTable, schema: T.StructType, load_id: str, folder: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table.name} ({cols}) USING parquet "
              f"PARTITIONED BY (`{table.spec.partition_col}`) LOCATION '{_sql_text(folder)}' "
              f"TBLPROPERTIES ('{LOAD}' = '{load_id}')")


def overwrite_partitions(spark: SparkSession, table: LakeTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Write rows so that only the partitions present in them are replaced."""
    spec = table.spec
    stored = with_meta(rows, spec, batch_id, pinned=True, seq=_seq(spec, rows))
    target = spark.table(table.name)
    stored = _conform(stored, target.schema)
    with dynamic_partition_overwrite(spark):
        stored.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).insertInto(table.name, overwrite=True)
    return read_table(spark, table)


def append_files(rows: DataFrame, table: LakeTable, batch_id: int) -> None:
    """Append rows to the table as they are, without matching keys.

    Rows of listed partitions go to wherever the catalog keeps those now.  Other partitions get a
    folder of their own, because an old one may still hold rows that a merge has moved away.
    """
    spark, spec = rows.sparkSession, table.spec
    part = spec.partition_col
    stored = _conform(with_meta(rows, spec, batch_id, pinned=True, seq=_seq(spec, rows)), spark.table(table.name).schema)
    listed = F.coalesce(in_partitions(part, list(catalog_partitions(spark, table))), F.lit(False))
    stored.where(listed).write.insertInto(table.name)
    folder = f"{table.admin}/appended/{uuid.uuid4().hex}"
    stored.where(~listed).write.partitionBy(part).parquet(folder)
    added = partition_dirs(spark, folder, part)
    for value, location in added.items():
        spark.sql(f"ALTER TABLE {table.name} ADD PARTITION ({_partition_clause(part, value)}) "
                  f"LOCATION '{_sql_text(location)}'")
    _save_dropped(spark, table, _dropped_partitions(spark, table) - set(added))
    spark.catalog.refreshTable(table.name)


def publish(spark: SparkSession, table: LakeTable) -> DataFrame:
    """Make the folder's rows, new partitions included, queryable by catalog name."""
    if not spark.catalog.tableExists(table.name):
        load = _latest_load(spark, table)
        _create(spark, table, saved_schema(spark, table), load["id"], load["folder"])
    # Register folders the catalog does not list yet.  Listed partitions keep
    # their folders (a merge may have moved them to staged ones), and
    # partitions a merge emptied stay dropped.
    part = table.spec.partition_col
    known = catalog_partitions(spark, table) | _dropped_partitions(spark, table)
    for value, location in partition_dirs(spark, _latest_load(spark, table)["folder"], part).items():
        if value not in known:
            spark.sql(f"ALTER TABLE {table.name} ADD IF NOT EXISTS PARTITION ({_partition_clause(part, value)}) "
                      f"LOCATION '{_sql_text(location)}'")
    spark.catalog.refreshTable(table.name)
    return read_table(spark, table)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent ones as nulls."""
    have = set(df.columns)
    return df.select(*[(F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


# ---------------------------------------------------------------- merge rule


def shape_changes(changes: DataFrame, spec: TableSpec, schema: T.StructType, batch_id: int) -> DataFrame:
    """Change rows (lake shape, sequence columns present) in the stored layout, marked incoming.

    Their partition value is their own; the merge decides where they go.
    """
    rows = changes if spec.partition_col in changes.columns else derive_partition(changes, spec.partition_sql())
    rows = with_meta(rows, spec, batch_id, pinned=False, seq=_seq(spec, changes))
    return _conform(rows, schema).withColumn(INCOMING, F.lit(1))


def resolve_latest(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key among stored rows (``__incoming`` 0) and changes (1).

    The winner has the highest version (null lowest), then the highest
    position; a change beats a stored row on a full tie.  With
    ``late="overwrite"`` any change beats any stored row.  The winner keeps
    the partition of the key's highest-version pinned stored row; a key that
    was never loaded, or the ``"move"`` policy, uses the winner's own value.
    """
    key, ordering, part = spec.key, spec.ordering, spec.partition_col
    by_version = [F.col(ordering).desc_nulls_last(), F.col(SEQ).desc_nulls_last()]
    order = (by_version + [F.col(INCOMING).desc()] if spec.late == IGNORE_LATE
             else [F.col(INCOMING).desc()] + by_version)
    w_rank = Window.partitionBy(key).orderBy(*order)
    w_all = Window.partitionBy(key)
    is_home = (F.col(INCOMING) == 0) & F.col(PINNED)
    home = F.max(F.when(is_home, F.struct(F.col(ordering), F.col(SEQ), F.col(part).alias("p")))).over(w_all)
    has_home = F.max(is_home.cast("int")).over(w_all) == 1
    ranked = candidates.withColumns({"__rank": F.row_number().over(w_rank), "__home": home,
                                     "__has_home": has_home})
    winners = ranked.where(F.col("__rank") == 1)
    keep_home = F.col("__has_home") if spec.on_partition_change == KEEP else F.lit(False)
    final_part = F.when(keep_home, F.col("__home.p")).otherwise(F.col(part))
    return (winners.withColumn(part, final_part)
            .withColumns({PARTITION: F.col(part), PINNED: F.col("__has_home")})
            .drop("__rank", "__home", "__has_home"))


# ---------------------------------------------------------------- upsert


@dataclass(frozen=True)
class UpsertResult:
    batch_id: int
    changed_keys: int
    partitions: tuple
    emptied: tuple
    redone: bool = False


def _commit_state(spark: SparkSession, table: LakeTable, commit_id: str):
    """("committed" | "staged" | None, affected partitions) of a batch since the latest full load."""
    load_id = _latest_load(spark, table)["id"]
    for state in ("committed", "staged"):
        text = read_text(spark, f"{table.commits(commit_id)}/{state}.json")
        if text is not None and json.loads(text)["load_id"] == load_id:
            return state, list(json.loads(text)["partitions"])
    return None, []


def _record(spark: SparkSession, table: LakeTable, commit_id: str, state: str, partitions: list) -> None:
    record = {"commit_id": commit_id, "state": state, "partitions": partitions, "load_id": _latest_load(spark, table)["id"]}
    write_text(spark, f"{table.commits(commit_id)}/{state}.json", json.dumps(record))


def in_partitions(part: str, values: list) -> Column:
    listed = [v for v in values if v is not None]
    cond = F.col(part).isin(listed) if listed else F.lit(False)
    return cond | F.col(part).isNull() if any(v is None for v in values) else cond


def upsert(spark: SparkSession, table: LakeTable, changes: DataFrame, batch_id: int,
           commit_id: str | None = None, evolve: bool = False) -> UpsertResult:
    """Upsert one change batch (lake shape plus sequence columns), as the table's type says.

    A merge-on-read table appends the batch to its change log.  Otherwise whole
    rows are replaced, nulls included, and partitions without affected keys
    keep their files.  ``commit_id`` names the batch in the commit log.
    Applying a named batch again is a no-op once it is committed, until the
    next full load; one that was staged but not applied is redone from its
    staging copy.  Without a name every call is a batch of its own; the merge
    rule makes repeating it harmless.
    """
    commit_id = uuid.uuid4().hex if commit_id is None else commit_id
    state, partitions = _commit_state(spark, table, commit_id)
    if state == "committed":
        return UpsertResult(batch_id, 0, tuple(partitions), (), redone=False)
    if state == "staged":
        emptied = apply_partitions(spark, table, commit_id, partitions)
        return UpsertResult(batch_id, -1, tuple(partitions), tuple(emptied), redone=True)

    added = []
    if evolve:
        data_fields = T.StructType([f for f in changes.schema.fields if f.name not in table.spec.sequence])
        added = evolve_schema(spark, table, data_fields)
    if table.spec.table_type == MERGE_ON_READ:
        changed = append_to_log(spark, table, changes, batch_id)
        _record(spark, table, commit_id, "committed", [])
        return UpsertResult(batch_id, changed, (), ())
    shaped = shape_changes(changes, table.spec, spark.table(table.name).schema, batch_id)
    return _merge(spark, table, shaped, batch_id, commit_id, widened=bool(added))


def _merge(spark: SparkSession, table: LakeTable, shaped: DataFrame, batch_id: int, commit_id: str,
           sort: bool = False, widened: bool = False) -> UpsertResult:
    """Copy-on-write merge of shaped changes into the base files.

    With ``sort`` all rows of the affected partitions are dealt out anew and sorted by key, as a full load does.
    ``widened`` tells that the table just got new columns, so changes stored before may bring values for them.
    """
    spec = table.spec
    key, ordering, part = spec.key, spec.ordering, spec.partition_col
    stored_all = spark.table(table.name)
    schema = stored_all.schema
    incoming = resolve_incoming(shaped, spec).persist()
    stored = effect = None
    try:
        stats = incoming.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("null_keys")).first()
        if stats["null_keys"]:
            raise NullKeyError(f"changes without {key} cannot be merged")

        # One probe of the table finds, for every touched key, where its copies are and which is the best
        # one.  Copies are counted before the shuffle, so a key stored a million times costs one row per task.
        narrow = stored_all.select(key, ordering, SEQ, PINNED, part).join(incoming.select(key), key, "left_semi")
        stored = narrow.groupBy(key, part).agg(F.count(F.lit(1)).alias("copies"),
                                               F.max(F.struct(ordering, SEQ, PINNED)).alias("best")).persist()
        candidates = best_stored(stored.select(key, "best.*", part), spec).withColumn(INCOMING, F.lit(0))
        decided = resolve_latest(candidates.unionByName(incoming.select(*candidates.columns)), spec)
        effect = _effects(stored, candidates, decided, spec, widened).persist()
        affected = partition_values(effect.where("affected").select(part))
        if not affected:
            _record(spark, table, commit_id, "committed", [])
            table.change_feed(spark).add(commit_id, [], None)
            return UpsertResult(batch_id, int(stats["n"]), (), ())

        # The changed keys' rows before the merge serve both the merge and readers of the change feed.
        keys = effect.where("changed").groupBy(key).agg(F.bool_or(REPLACED).alias(REPLACED))
        held = partition_values(effect.where("changed and copies > 0").select(part))
        before = best_stored(stored_all.where(in_partitions(part, held)).join(keys.select(key), key, "left_semi"), spec)
        before = before.select(key, F.struct(*[F.col(f"`{c}`") for c in schema.names]).alias(BEFORE))
        keys.join(before, key, "left").write.mode("overwrite").parquet(table.changes(commit_id))
        changed = spark.read.parquet(table.changes(commit_id))

        old_kept = stored_all.where(in_partitions(part, affected)).join(changed.select(key), key, "left_anti")
        old = changed.where(F.col(BEFORE).isNotNull()).select(f"{BEFORE}.*").withColumn(INCOMING, F.lit(0))
        new = incoming.join(changed.select(key), key, "left_semi").select(*old.columns)
        # A winner that stays in a partition without changes is there already.
        winners = resolve_latest(old.unionByName(new), spec).drop(INCOMING).where(in_partitions(part, affected))
        stage_partitions(spark, table, old_kept, winners, affected, commit_id, sort)
    finally:
        for df in (incoming, stored, effect):
            if df is not None:
                df.unpersist()
    emptied = apply_partitions(spark, table, commit_id, affected)
    return UpsertResult(batch_id, int(stats["n"]), tuple(affected), tuple(emptied))


def _effects(stored: DataFrame, best: DataFrame, decided: DataFrame, spec: TableSpec, widened: bool) -> DataFrame:
    """Every partition that stores a touched key or gets it, with what the merge does to the key there.

    ``replaced``: a change wins.  One at the same version and position as the stored row is that row already
    and does not count.  ``changed``: something happens to the key in any partition.  ``affected``: in this one.
    """
    key, part = spec.key, spec.partition_col
    version = F.struct(spec.ordering, SEQ)
    known = best.select(key, version.alias("__stored"), F.col(SEQ).isNotNull().alias("__placed"))
    winner = decided.join(known, key, "left").select(
        key, F.col(part).alias("__target"),
        ((F.col(INCOMING) == 1) & (F.lit(widened) | ~(F.coalesce("__placed", F.lit(False)) & F.col("__stored").eqNullSafe(version)))).alias(REPLACED))
    places = stored.select(key, part, "copies").unionByName(
        winner.where(REPLACED).select(key, F.col("__target").alias(part), F.lit(0).cast("bigint").alias("copies")))
    places = places.groupBy(key, part).agg(F.sum("copies").alias("copies")).join(winner, key)
    affected = F.col(REPLACED) | (F.col("copies") > 1) | ~F.col(part).eqNullSafe(F.col("__target"))
    return places.select(key, part, "copies", REPLACED, affected.alias("affected"),
                         F.bool_or(affected).over(Window.partitionBy(key)).alias("changed"))


def partition_values(rows: DataFrame) -> list:
    """The distinct partition values of one column; their number is bounded by the table's partitions."""
    return sorted((r[0] for r in rows.distinct().collect()), key=lambda v: (v is None, v))


def stage_partitions(spark: SparkSession, table: LakeTable, kept: DataFrame, changed: DataFrame, affected: list, commit_id: str,
           sort: bool = False) -> None:
    """Write the new content of the affected partitions to the batch's staging folder."""
    part = table.spec.partition_col
    if sort:
        rows = kept.unionByName(changed).hint("rebalance", part).sortWithinPartitions(part, table.spec.key)
    else:
        rows = kept.unionByName(changed.hint("rebalance", part))
    (rows.select(*spark.table(table.name).schema.names).write.mode("overwrite").partitionBy(part)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(table.staging(commit_id)))
    _record(spark, table, commit_id, "staged", affected)


def _by_version(spec: TableSpec) -> list[Column]:
    return [F.col(spec.ordering).desc_nulls_last(), F.col(SEQ).desc_nulls_last()]


def best_stored(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's best stored row: highest version, then highest position.

    All stored rows of a key share its pinned flag, so the best row's
    partition is also the key's home partition.
    """
    from lakesync.operators.windows import latest_per_group

    return latest_per_group(stored, [spec.key], [*_by_version(spec), F.col(spec.partition_col).desc_nulls_last()])


def resolve_incoming(shaped: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce shaped changes to one per key: highest version, then highest position.

    Where every change wins however old it is, the latest batch of a change log comes first.
    """
    from lakesync.operators.windows import latest_per_group

    if ARRIVED not in shaped.columns:
        return latest_per_group(shaped, [spec.key], _by_version(spec))
    latest = [] if spec.late == IGNORE_LATE else [F.col(ARRIVED).desc()]
    return latest_per_group(shaped, [spec.key], latest + _by_version(spec)).drop(ARRIVED)


def catalog_partitions(spark: SparkSession, table: LakeTable) -> set:
    """The partition values the catalog lists for the table."""
    part = table.spec.partition_col
    values = set()
    for row in spark.sql(f"SHOW PARTITIONS {table.name}").collect():
        raw = row[0].split("=", 1)[1]
        values.add(None if raw == DEFAULT_PARTITION else unquote(raw))
    return values


def _partition_clause(part: str, value) -> str:
    return f"`{part}` = NULL" if value is None else f"`{part}` = '{_sql_text(value)}'"


def apply_partitions(spark: SparkSession, table: LakeTable, commit_id: str, affected: list) -> list:
    """Point each affected partition at its staged folder; drop partitions the merge emptied.

    The swap only changes catalog metadata, so the rewritten rows are written
    once, and repeating it after a crash gives the same table.  Partition
    folders it replaces stay on storage, unreferenced.
    """
    staged = partition_dirs(spark, table.staging(commit_id), table.spec.partition_col)
    emptied = [p for p in affected if p not in staged]
    _point_partitions(spark, table, staged, emptied)
    table.change_feed(spark).add(commit_id, affected, table.changes(commit_id))
    _record(spark, table, commit_id, "committed", affected)
    return emptied


def _point_partitions(spark: SparkSession, table: LakeTable, folders: dict, emptied: list) -> None:
    """List partitions in the catalog with the given folders, and drop the emptied ones."""
    part = table.spec.partition_col
    existing = catalog_partitions(spark, table)
    for value, location in folders.items():
        clause = _partition_clause(part, value)
        if value in existing:
            spark.sql(f"ALTER TABLE {table.name} PARTITION ({clause}) SET LOCATION '{_sql_text(location)}'")
        else:
            spark.sql(f"ALTER TABLE {table.name} ADD IF NOT EXISTS PARTITION ({clause}) "
                      f"LOCATION '{_sql_text(location)}'")
    for value in emptied:
        spark.sql(f"ALTER TABLE {table.name} DROP IF EXISTS PARTITION ({_partition_clause(part, value)})")
    dropped = (_dropped_partitions(spark, table) | set(emptied)) - set(folders)
    _save_dropped(spark, table, dropped)
    spark.catalog.refreshTable(table.name)


def _dropped_partitions(spark: SparkSession, table: LakeTable) -> set:
    """Partitions a merge emptied; their old folders must not come back on publishing."""
    text = read_text(spark, table.dropped(_latest_load(spark, table)["id"]))
    return set(json.loads(text)) if text else set()


def _save_dropped(spark: SparkSession, table: LakeTable, dropped: set) -> None:
    write_text(spark, table.dropped(_latest_load(spark, table)["id"]), json.dumps(sorted(dropped, key=lambda v: (v is None, v))))


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


# ---------------------------------------------------------------- merge on read


def _logged(spark: SparkSession, table: LakeTable, batches: list[str]) -> DataFrame:
    """The shaped changes of those batches of the change log."""
    log = table.change_log(spark)
    rows = spark.read.schema(spark.table(table.name).schema).parquet(*[log.folder(b) for b in batches])
    return rows.withColumns({INCOMING: F.lit(1), ARRIVED: batch_order()})


def append_to_log(spark: SparkSession, table: LakeTable, changes: DataFrame, batch_id: int) -> int:
    """Write a change batch to the change log and return its number of rows; base files are untouched.

    Logging the same batch twice does no harm: it is merged like any other repeated change.
    """
    shaped = shape_changes(changes, table.spec, spark.table(table.name).schema, batch_id).drop(INCOMING)
    counts = shaped.agg(F.count(F.lit(1)).alias("rows"), F.count(table.spec.key).alias("keys")).first()
    if counts["keys"] < counts["rows"]:
        raise NullKeyError(f"changes without {table.spec.key} cannot be merged")
    table.change_log(spark).append(shaped)
    return counts["rows"]


def merge_on_read(spark: SparkSession, table: LakeTable, origin: str | None = None) -> DataFrame:
    """The base table with the change log folded in, resolved per key at read time.

    ``origin`` names a column to add that tells whether a row comes from the ``log`` or the ``base``.
    """
    spec = table.spec
    base = spark.table(table.name)

    def shown(rows: DataFrame) -> DataFrame:
        seen = without_meta(rows.drop(INCOMING), spec.partition_col)
        if origin is None:
            return seen
        return rows.select(*[F.col(f"`{c}`") for c in seen.columns],
                           F.when(F.col(INCOMING) == 1, F.lit("log")).otherwise(F.lit("base")).alias(origin))

    base = base.withColumn(INCOMING, F.lit(0))
    batches = table.change_log(spark).open_batches()
    if not batches:
        return shown(base)
    log = _logged(spark, table, batches)
    log_keys = log.select(spec.key).distinct()
    touched = best_stored(base.join(log_keys, spec.key, "left_semi"), spec)
    untouched = base.join(log_keys, spec.key, "left_anti")
    changes = resolve_incoming(log, spec)
    return shown(untouched.unionByName(resolve_latest(touched.unionByName(changes), spec)))


def compact(spark: SparkSession, table: LakeTable, batch_id: int) -> list[UpsertResult]:
    """Merge the change log into the base files; reads give the same rows before and after.

    It takes the batches whose writing has ended when it starts, after finishing a compaction that broke off.
    Returns what was merged.
    """
    log, done = table.change_log(spark), []
    for _ in range(2 if log.unfinished() else 1):
        planned = log.begin_compaction()
        if planned is None:
            break
        name, batches = planned
        state, partitions = _commit_state(spark, table, name)
        if state == "staged":
            apply_partitions(spark, table, name, partitions)
        elif state is None:
            done.append(_merge(spark, table, _logged(spark, table, batches), batch_id, name, sort=True))
        log.end_compaction()
    return done


# ---------------------------------------------------------------- repairs and changes


def set_column(spark: SparkSession, table: LakeTable, keys: DataFrame, column: str, value: str | None) -> UpsertResult:
    """Set one column of the rows with the given keys, whatever their version; all else stays as it is.

    Only partitions are rewritten in which a row changes, so a repeated call does nothing.
    """
    spec = table.spec
    key, part = spec.key, spec.partition_col
    if spec.table_type == MERGE_ON_READ:
        raise ValueError("compact the table and open it as copy-on-write to change stored rows")
    commit_id, stored = uuid.uuid4().hex, spark.table(table.name)
    wrong = stored.where(~F.col(column).eqNullSafe(F.lit(value))).join(keys.select(key).distinct(), key, "left_semi")
    affected = partition_values(wrong.select(part))
    if not affected:
        return UpsertResult(0, 0, (), ())
    whole = F.struct(*[F.col(f"`{c}`") for c in stored.columns])
    wrong.where(in_partitions(part, affected)).select(key, F.lit(True).alias(REPLACED), whole.alias(BEFORE)) \
        .write.parquet(table.changes(commit_id))
    changed = spark.read.parquet(table.changes(commit_id)).select(key).distinct()
    in_reach = stored.where(in_partitions(part, affected))
    data_type = stored.schema[column].dataType
    stage_partitions(spark, table, in_reach.join(changed, key, "left_anti"),
           in_reach.join(changed, key, "left_semi").withColumn(column, F.lit(value).cast(data_type)), affected, commit_id)
    emptied = apply_partitions(spark, table, commit_id, affected)
    return UpsertResult(0, changed.count(), tuple(affected), tuple(emptied))


def _folders_after(spark: SparkSession, table: LakeTable, merge: int, partitions: set) -> dict:
    """The folder that each partition had after a merge, None for one that did not exist."""
    part, merges = table.spec.partition_col, {m.number: m for m in table.change_feed(spark).merges()}
    found, number = {}, merge
    while number > 0 and len(found) < len(partitions):
        one = merges[number]
        if one.restored is not None:
            number = one.restored
            continue
        wanted = (partitions & set(one.partitions)) - set(found)
        if wanted:
            if not list_names(spark, table.staging(one.commit_id)):
                raise ValueError(f"the files of merge {number} are gone, so the table can't return to it")
            staged = partition_dirs(spark, table.staging(one.commit_id), part)
            found.update({p: staged.get(p) for p in wanted})
        number -= 1
    loaded = partition_dirs(spark, _latest_load(spark, table)["folder"], part)
    return {p: found[p] if p in found else loaded.get(p) for p in partitions}


def undo_merges(spark: SparkSession, table: LakeTable, merge: int) -> tuple:
    """Take back every merge after the given one, a number from the change feed, and return the partitions put back.

    Those partitions point to the folders they had before, so no row is rewritten, and partitions that only the later merges
    brought are dropped.  The feed tells its readers as one more merge which rows changed.  Named batches can be merged
    again.  Rows written past the merge, by appending or overwriting partitions, aren't recorded and go with their folder.
    """
    spec = table.spec
    key, part = spec.key, spec.partition_col
    if spec.table_type == MERGE_ON_READ:
        raise ValueError("merges into a change log can't be taken back")
    feed, latest = table.change_feed(spark), table.change_feed(spark).latest()
    if not 0 <= merge <= latest:
        raise ValueError(f"the table has no merge {merge}; its latest is {latest}")
    later = feed.merges(merge)
    touched = {p for m in later for p in m.partitions}
    then, now = (_folders_after(spark, table, n, touched) for n in (merge, latest))
    moved = sorted((p for p in touched if then[p] != now[p]), key=lambda v: (v is None, v))
    if moved:
        commit_id, stored = uuid.uuid4().hex, spark.table(table.name)
        keys = feed.changed_keys(key, merge).select(key)
        held = best_stored(stored.where(in_partitions(part, moved)).join(keys, key, "left_semi"), spec)
        held = held.select(key, F.struct(*[F.col(f"`{c}`") for c in stored.columns]).alias(BEFORE))
        keys.join(held, key, "left").select(key, F.lit(True).alias(REPLACED), BEFORE).write.parquet(table.changes(commit_id))
        _point_partitions(spark, table, {p: then[p] for p in moved if then[p]}, [p for p in moved if not then[p]])
        feed.add(commit_id, moved, table.changes(commit_id), restored=merge)
    for one in later:
        for state in ("committed", "staged"):
            write_text(spark, f"{table.commits(one.commit_id)}/{state}.json", json.dumps({"load_id": "", "partitions": []}))
    return tuple(moved)


def changes_after(spark: SparkSession, table: LakeTable, merge: int) -> DataFrame:
    """The rows that merges after the given one added or replaced, as stored now, each with ``before``, its old row.

    ``merge`` is a number from the table's change feed; 0 stands for the full load.  ``before`` has the
    stored columns and is null for a new key.  Laying the rows over the table as of that merge gives the table of now.
    """
    key, part = table.spec.key, table.spec.partition_col
    feed, stored = table.change_feed(spark), spark.table(table.name)
    changed = feed.changed_keys(key, merge)
    if changed is None:
        return without_meta(stored, part).withColumn(BEFORE, F.lit(None).cast(stored.schema)).limit(0)
    partitions = sorted({p for m in feed.merges(merge) for p in m.partitions}, key=lambda v: (v is None, v))
    rows = without_meta(stored.where(in_partitions(part, partitions)), part)
    return rows.join(changed, key).select(*rows.columns, BEFORE)


def removed_after(spark: SparkSession, table: LakeTable, merge: int) -> DataFrame:
    """The rows, as stored before, whose keys the table lost when merges after the given one took others back."""
    key, feed, stored = table.spec.key, table.change_feed(spark), spark.table(table.name)
    changed = feed.changed_keys(key, merge)
    if changed is None:
        return without_meta(stored, table.spec.partition_col).limit(0)
    lost = changed.where(F.col(BEFORE).isNotNull()).join(stored.select(key), key, "left_anti")
    return without_meta(lost.select(f"{BEFORE}.*"), table.spec.partition_col)
