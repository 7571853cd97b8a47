"""Table specs: how a source table is keyed, ordered and partitioned in the lake."""

from __future__ import annotations

from dataclasses import dataclass, field

KEEP = "keep"
MOVE = "move"
IGNORE_LATE = "ignore"
OVERWRITE_LATE = "overwrite"
COPY_ON_WRITE = "COPY_ON_WRITE"
MERGE_ON_READ = "MERGE_ON_READ"


@dataclass(frozen=True)
class TableSpec:
    """A keyed lake table.

    ``key`` identifies a record, ``ordering`` picks the winner among versions,
    ``sequence`` lists the change-record columns that break ties between
    changes with equal ordering values (topic position, change id).  The
    partition column is derived from ``partition_source`` by ``partition_expr``
    (the month of its time text unless given).

    ``late``: ``"ignore"`` keeps the higher version (a tie goes to the change),
    ``"overwrite"`` lets every change win however old it is.
    ``on_partition_change``: ``"keep"`` leaves a known key in the partition it
    is stored in, ``"move"`` relocates it to the partition of its new value.
    ``table_type``: ``"COPY_ON_WRITE"`` rewrites the partitions that a batch
    touches, ``"MERGE_ON_READ"`` appends the batch to a log that reads fold in.
    """

    name: str
    key: str
    ordering: str
    partition_source: str
    sequence: tuple[str, ...] = ()
    partition_col: str = "lake_pt"
    partition_expr: str | None = None
    offset_column: str | None = None
    table_type: str = COPY_ON_WRITE
    late: str = IGNORE_LATE
    on_partition_change: str = KEEP
    topic: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def partition_sql(self) -> str:
        """SQL expression (with alias) that derives the partition column."""
        expr = self.partition_expr or f"substr(cast({self.partition_source} AS STRING), 1, 7)"
        return f"{expr} AS {self.partition_col}"

    def with_options(self, **changes) -> "TableSpec":
        from dataclasses import replace

        return replace(self, **changes)


# The product-label table: changes come from a topic with (partition, offset).
LABELS = TableSpec(
    name="label_snapshot",
    key="labelid",
    ordering="modifytimestamp",
    partition_source="updatetime",
    sequence=("kafka_partition", "kafka_offset"),
    topic="ods.label_snapshot",
)

# The order table: changes come from the source's change-tracking rows.
ORDERS = TableSpec(
    name="order_snapshot",
    key="id",
    ordering="modifytimestamp",
    partition_source="importdatetime",
    sequence=("primaryid",),
    offset_column="primaryid",
    topic="ods.order_snapshot",
)
