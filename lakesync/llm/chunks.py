"""Encoding whole texts through a cache of their distinct chunks.

A text is cut only where every tokenizer used here cuts it as well, so the ids
of the chunks, put together, are the ids of the text.  Words repeat, so most
chunks come from the cache.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Kinds of UTF-8 bytes.  The apostrophe is no punctuation here, since it can begin a contraction.
LETTER, DIGIT, PUNCTUATION, WHITE, OTHER, UNSURE = range(6)


def byte_kinds() -> np.ndarray:
    """The kind of each byte; ``UNSURE`` are those that may belong to white space beyond ASCII."""
    kinds = np.full(256, OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        kinds[byte] = LETTER if chr(byte).isalpha() else DIGIT if chr(byte).isdigit() else PUNCTUATION
    kinds[ord("'")] = OTHER
    kinds[[0x20, *range(0x09, 0x0E)]] = WHITE
    kinds[[*range(0x1C, 0x20), *range(0x80, 0xC0), 0xC2, 0xE1, 0xE2, 0xE3]] = UNSURE
    return kinds


def kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of each byte of a text; both bytes of a Latin letter beyond ASCII count as letters."""
    kinds = KINDS[data]
    leads = np.flatnonzero((data >= 0xC3) & (data <= 0xC8))
    leads = leads[~np.isin(data[leads] * np.uint16(256) + data[leads + 1], NO_LETTERS)]
    kinds[leads] = kinds[leads + 1] = LETTER
    return kinds


def cutting_rules() -> np.ndarray:
    """Whether a chunk begins at a byte, by the kinds of the byte before it, of itself and of the one after it.

    White space begins one where it surely follows or precedes something else: a tokenizer takes the
    last white character before a word apart from those before it.  Letters, digits and punctuation
    begin one after each other.
    """
    before, at, after = np.indices((6, 6, 6))
    beside_white = np.isin(before, [WHITE, UNSURE]) & np.isin(after, [WHITE, UNSURE])
    return ((at == WHITE) & ~beside_white | (at < WHITE) & (before < WHITE) & (at != before)).reshape(-1)


KINDS = byte_kinds()
BEGINS = cutting_rules()

# The signs for times and divided by, and the dotted capital I: lower-casing gives it a combining dot, which
# tokenizers may put with the punctuation that follows.
NO_LETTERS = [0xC397, 0xC3B7, 0xC4B0]

# Distinct chunks kept per Python worker; about 170 MB.
CACHED_CHUNKS = 700_000

# Longer chunks are rarely seen twice and are not kept.
LONGEST_CACHED = 64

# Chunks given to a tokenizer library at a time.
LIBRARY_CHUNKS = 5000

# Characters of text whose new chunks are encoded together.
GROUP_CHARS = 2_000_000


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer results are held at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def cut(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The chunks of all texts, with the numbers of each text's first chunk and of the one after its last."""
    data = b"\n".join([b"", *texts, b""])  # a text's neighbours are white space, which tells nothing about its ends
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    kinds = kinds_of(np.frombuffer(data, np.uint8))
    begins = np.ones(len(data) + 1, bool)
    begins[1:-2] = BEGINS[36 * kinds[:-2] + 6 * kinds[1:-1] + kinds[2:]]
    begins[starts] = begins[ends] = True
    places = np.flatnonzero(begins)
    chunks = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return chunks.dictionary_encode(), np.searchsorted(places, starts), np.searchsorted(places, ends)


class ChunkEncoder:
    """Encodes texts as little-endian 32-bit ids, asking ``encode`` only for chunks that are not kept."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], cached: int = CACHED_CHUNKS, alike: bytes | None = None):
        self.encode = encode
        self.cached = cached
        self.alike = alike  # for each byte the one to take for it, since the tokenizer treats both alike
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        chunks, firsts, ends = cut([t.encode().translate(self.alike) for t in texts])
        # Each distinct chunk is looked up once for all texts; looking up is what costs most.
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        missing = [i for i, found in enumerate(ids) if found is None]
        new = [distinct[i] for i in missing]
        for i, found in zip(missing, self.encode(new)):
            ids[i] = found
        # Frequent chunks come early, so those that filled the cache stay.
        for i in missing:
            if len(self.known) >= self.cached:
                break
            if len(distinct[i]) <= LONGEST_CACHED:
                self.known[distinct[i]] = ids[i]
        found = pa.array(ids, pa.large_binary()).take(chunks.indices)
        _, places, data = found.buffers()
        places = np.frombuffer(places, np.int64)
        return [data[start:end].to_pybytes() for start, end in zip(places[firsts].tolist(), places[ends].tolist())]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of a column of texts, null as empty, a bounded number of characters at a time."""
        ids, group, chars = [], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                ids += self(group)
                group, chars = [], 0
        return ids + self(group)


@lru_cache(maxsize=1)
def library_encoder(path: str, cached: int = CACHED_CHUNKS) -> ChunkEncoder:
    """Whole texts by a tokenizer file, without special tokens; their strings in a text are ordinary text.

    One encoder stays in a Python worker, so later tasks find its cache filled.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(chunks: list[str]) -> list[bytes]:
        # Many chunks in one request, each told from the others by its number, cost far less than one each.
        # The library's results take many times the ids' own memory, so few are held at a time.
        ids = []
        for at in range(0, len(chunks), LIBRARY_CHUNKS):
            part = chunks[at:at + LIBRARY_CHUNKS]
            found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            encoded = array("I", found.ids).tobytes()
            ends = [4 * n for n in np.searchsorted(np.array(found.word_ids, np.int64), np.arange(1, len(part) + 1)).tolist()]
            ids += [encoded[start:end] for start, end in zip([0, *ends], ends)]
        return ids

    def same(a: str, b: str) -> bool:
        return tokenizer.encode(a, add_special_tokens=False).ids == tokenizer.encode(b, add_special_tokens=False).ids

    # Fewer chunks differ where a tokenizer ignores case or drops white space.
    alike = bytes(range(256))
    if same("A", "a"):
        alike = alike.lower()
    if same(" ", ""):
        alike = alike.translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
    return ChunkEncoder(encode, cached, alike)
