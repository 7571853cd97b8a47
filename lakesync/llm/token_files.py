"""Token ids in compact files: canonical Huffman codes of limited length, in independent blocks.

A token file set is two Parquet tables.  ``blocks`` holds the ids of consecutive
documents as one bit stream per row, most significant bit first, with the bit
offset of every 256th id; any block, or any part of it from such an offset on,
can be decoded by itself.  ``codes`` holds the code length of each id, from
which the canonical codes follow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesync.llm.chunks import in_slices, library_encoder
from lakesync.llm.storage import saved
from lakesync.session import shared_root

# Longest code in bits; the decoding table has two to this power entries.
LONGEST_CODE = 20

# Ids between two bit-offset checkpoints of a block.
CHECKPOINT_IDS = 256

# A block is closed by the document that brings it to this many ids.
BLOCK_IDS = 500_000

IDS = "doc_ids array<bigint>, doc_tokens array<bigint>, start long, ids binary, counts binary"
BITS = "doc_ids array<bigint>, doc_tokens array<bigint>, start long, n_ids long, checkpoints array<bigint>, bits binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``longest`` bits (package-merge); 0 for ids not counted."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        at = np.argsort(items, kind="stable")
        levels.append(at < len(weights))
        items = items[at]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    code = previous = 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if length := int(lengths[i]):
            code <<= length - previous
            codes[i] = code
            code, previous = code + 1, length
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every value of the next ``max(lengths)`` bits: the id that they begin with times 32, plus its length."""
    longest = max(1, int(lengths.max()))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat((order * 32 + lengths[order]).astype(np.uint32), 1 << (longest - lengths[order]))
    return np.concatenate([table, np.zeros((1 << longest) - len(table), table.dtype)])


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one bit stream, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
    n_bits = lengths[ids]
    ends = np.cumsum(n_bits)
    starts = ends - n_bits
    word, room = starts >> 6, 64 - (starts & 63) - n_bits
    values = codes[ids]
    # A code lies in one 64-bit word or runs over into the next.
    first = np.where(room >= 0, values << np.maximum(room, 0).astype(np.uint64), values >> np.maximum(-room, 0).astype(np.uint64))
    words = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
    if len(ids):
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[heads]] = np.bitwise_or.reduceat(first, heads)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] |= values[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), starts[::CHECKPOINT_IDS]


def unpack(bits: bytes, checkpoints: np.ndarray, n_ids: int, table: np.ndarray) -> np.ndarray:
    """The ids of a bit stream; all stretches between checkpoints are decoded side by side."""
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    shift = np.int64(32 - (len(table).bit_length() - 1))
    ids = np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
    at = checkpoints.astype(np.int64)
    left = n_ids - CHECKPOINT_IDS * (len(checkpoints) - 1)
    for i in range(CHECKPOINT_IDS):
        if i == left:  # the last stretch may be shorter
            at = at[:-1]
        # 32 bits from the byte that holds the first one: at least 25 from that bit on.
        found = table[((windows[at >> 3] << (at & 7).astype(np.uint32)) >> shift.astype(np.uint32)).astype(np.int64)]
        ids[i, :len(at)] = found >> 5
        at = at + (found & 31)
    return ids.T.reshape(-1)[:n_ids]


def _rows(schema: pa.Schema, **columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int | None = 0) -> DataFrame:
    """Blocks of whole documents' ids in the rows' order; ``start`` counts the ids before a block in its partition.

    ``counts`` tells how often each id from 0 on occurs in the block, so that counting does not read the ids again.
    """
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    schema = to_arrow_schema(StructType.fromDDL(IDS))

    def block(doc_ids: list[int], found: list[bytes], start: int) -> pa.RecordBatch:
        ids = b"".join(found)
        return _rows(schema, doc_ids=[doc_ids], doc_tokens=[[len(x) // 4 for x in found]], start=[start], ids=[ids],
                     counts=[np.bincount(np.frombuffer(ids, "<u4")).astype(np.uint32).tobytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path)
        doc_ids, found, held, start = [], [], 0, 0
        for batch in in_slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                found.append(ids + end)
                held += len(found[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block(doc_ids, found, start)
                    doc_ids, found, held, start = [], [], 0, start + held
        if doc_ids:
            yield block(doc_ids, found, start)

    return docs.mapInArrow(run, IDS)


def id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; the vocabulary bounds what reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                found = np.frombuffer(counts.as_py(), np.uint32)
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    rows = blocks.select("counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write(docs: DataFrame, tokenizer_path: str, path: str | None = None, end_id: int | None = 0,
          id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode all texts and write them as a token file set in ascending document order; returns its folder.

    A null text is empty; ``end_id`` follows each document unless it is None.  Documents are sorted
    across the cluster by ranges of their ids, null ids first; repeated ids stay beside each other.
    A table without rows gives a file set without blocks.
    """
    spark = docs.sparkSession
    path = path or f"{shared_root(spark)}/tokens-{uuid.uuid4().hex[:12]}"
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = saved(encode_blocks(ordered, tokenizer_path, end_id).withColumn("part", F.spark_partition_id()), "ids")

    lengths = code_lengths(id_counts(blocks))
    codes = canonical_codes(lengths)
    starts, total = {}, 0
    for r in blocks.groupBy("part").agg(F.sum(F.length("ids")).alias("n_bytes")).orderBy("part").collect():
        starts[r.part], total = total, total + r.n_bytes // 4
    schema = to_arrow_schema(StructType.fromDDL(BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, doc_tokens, start, ids, part in zip(*batch.columns):
                ids = np.frombuffer(ids.as_py(), "<u4")
                bits, checkpoints = pack(ids, codes, lengths)
                yield _rows(schema, doc_ids=[doc_ids.as_py()], doc_tokens=[doc_tokens.as_py()], n_ids=[len(ids)],
                            start=[start.as_py() + starts[part.as_py()]], checkpoints=[checkpoints], bits=[bits])

    blocks.drop("counts").mapInArrow(run, BITS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id long, length int") \
        .coalesce(1).write.parquet(f"{path}/codes")
    return path


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (binary)."""
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r.id for r in codes), default=0) + 1, np.int64)
    for r in codes:
        lengths[r.id] = r.length
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for doc_ids, doc_tokens, start, n_ids, checkpoints, bits in zip(*batch.columns):
                ids = unpack(bits.as_py(), np.array(checkpoints.as_py()), n_ids.as_py(), table).tobytes()
                sizes = np.array(doc_tokens.as_py())
                ends = np.cumsum(sizes)
                yield _rows(schema, doc_id=doc_ids.as_py(), start=start.as_py() + ends - sizes, n_tokens=sizes,
                            ids=[ids[4 * (end - size):4 * end] for end, size in zip(ends.tolist(), sizes.tolist())])

    return spark.read.schema(BITS).parquet(f"{path}/blocks").mapInArrow(run, DOCUMENTS)
