"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string's prefix ends in exactly one token.  Keeping
that token for every prefix gives the encoding of the whole string by walking
back, makes appends exact, and limits an edit's cost to its neighbourhood.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lakesync.llm.chunks import ChunkEncoder, in_slices

# Words with at most one leading space, numbers, other symbols, white space; each match is encoded by itself.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranked byte tokens, with the test whether two of them can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.left_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, 0))
        self.right_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, 1))
        self.adjacent = lru_cache(maxsize=200_000)(self._adjacent)

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Join the lowest-ranked neighbours, the first of equals, until none can be joined or so few parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that border on one side of a token while it is put together, each with the rank that ends it.

        Empty for a token that joining neighbours never makes.
        """
        edge = [(token, math.inf)]
        while len(token) > 1:
            halves = self.merged(token, parts_left=2)
            if len(halves) > 2:
                return []
            edge.append((halves[side], self.ranks[token]))
            token = halves[side]
        return edge

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens; ``left`` -1 is the string's start.

        It is unless, at some time, the parts on both sides of the border would rather join each other.
        """
        after = self.left_edge(self.tokens[right])
        if left < 0 or not after:
            return bool(after)
        for before, before_ends in self.right_edge(self.tokens[left]):
            for part, part_ends in after:
                rank = self.ranks.get(before + part)
                if rank is not None and rank < before_ends and rank <= part_ends:
                    return False
        return True


class PrefixEncoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; nothing before them is encoded again."""
        before = len(self.data)
        self.data += data
        self._extend(before + 1, len(self.data))

    def _extend(self, first: int, final: int) -> None:
        """Find the last tokens of the prefixes of ``first`` to ``final`` bytes; those of shorter ones are known."""
        data, last, longest = self.data, self.last, self.vocabulary.longest
        rank, adjacent = self.vocabulary.ranks.get, self.vocabulary.adjacent
        for end in range(first, final + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = rank(data[start:end])
                if token is not None and adjacent(last[start], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}; the vocabulary lacks single bytes")

    def become(self, data: bytes) -> None:
        """Turn into another string, keeping the tokens of the beginning that both share."""
        shared = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            shared += 1
        self.data = data
        del self.last[shared + 1:]
        self._extend(shared + 1, len(data))

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Replace bytes ``start`` to ``stop``, encoding again only until the old tokens return.

        A prefix's last token depends on as many bytes and prefixes before it as the longest token
        has.  Once that many tokens in a row are the old ones, all later ones are as well.
        """
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end, end)
            same = same + 1 if end > start + len(data) and old[end - shift] == self.last[end] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                break

    def ids(self) -> list[int]:
        """The token ids of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


@lru_cache(maxsize=1)
def text_encoder(ranks_path: str) -> ChunkEncoder:
    """Encodes whole texts; a match of the split pattern that is itself a token is that token.

    One encoder stays in a Python worker, so later tasks find its cache filled.
    """
    ranks = read_ranks(ranks_path)
    vocabulary = Vocabulary(ranks)

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        matches = [[m.encode() for m in SPLIT.findall(c)] for c in chunks]
        known = {}
        prefixes = PrefixEncoding(vocabulary)
        for piece in sorted({m for found in matches for m in found}):  # neighbours share their beginnings
            if piece in ranks:
                known[piece] = ranks[piece].to_bytes(4, "little")
            else:
                prefixes.become(piece)
                known[piece] = array("I", prefixes.ids()).tobytes()
        return [b"".join([known[m] for m in found]) for found in matches]

    return ChunkEncoder(encode_chunks, cached=350_000)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, binary, little-endian unsigned 32-bit integers.

    A null or empty text gives no ids (an empty value).  Rows are kept one to one, repeated ids and
    null ids included; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks_path)
        for batch in in_slices(batches):
            ids = encoder.encode_all(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to the rows of :func:`encode`; null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in in_slices(batches):
            decoded = [b"".join([tokens[i] for i in memoryview(ids.as_py() or b"").cast("I")]) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


