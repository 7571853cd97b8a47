"""Encoding, token files and packing: against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lakesync.llm import byte_bpe, packing, token_files
from lakesync.llm.jobs import tokenizer_file

# Made-up texts: white-space runs, contractions, other scripts, a combining mark, a special token's name, a long one.
TEXTS = [None, "", " ", "a  b\n\n c\t", "don't stop, it's 12:30!!", "naïve übermäßig  Ωmega ≮ é", "<|endoftext|> x",
         "same text", "same text", "日本語のテキスト 😀", "word " * 3000 + "end", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int")


def test_byte_bpe_equals_the_library_and_decodes_back(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_appends_and_edits_give_the_encoding_of_the_whole_string():
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    draw = random.Random(5)
    data = bytes(draw.choices(b"the reation", k=400))
    edited = byte_bpe.PrefixEncoding(vocabulary, data[:300])
    edited.append(data[300:])
    for _ in range(30):
        start = draw.randrange(len(data))
        stop, new = min(len(data), start + draw.randrange(6)), bytes(draw.choices(b"ingoth ", k=draw.randrange(6)))
        data = data[:start] + new + data[stop:]
        edited.replace(start, stop, new)
        assert edited.data == data
        assert edited.ids() == [vocabulary.ranks[p] for p in vocabulary.merged(data)]


@pytest.mark.parametrize("counts", [[0, 5], [3, 0, 1], [1] * 8, [2 ** i for i in range(40)]])
def test_codes_are_complete_prefix_codes_of_limited_length(counts):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts, longest=10)
    used = lengths[lengths > 0]
    assert (lengths > 0).tolist() == (counts > 0).tolist() and used.max() <= 10
    assert len(used) == 1 or (2.0 ** -used).sum() == 1


def test_bit_streams_round_trip_across_checkpoints():
    ids = np.random.default_rng(1).zipf(1.3, 3000) % 500
    lengths = token_files.code_lengths(np.bincount(ids))
    table, codes = token_files.decoding_table(lengths), token_files.canonical_codes(lengths)
    for n in (1, 255, 256, 257, 3000):
        bits, checkpoints = token_files.pack(ids[:n], codes, lengths)
        assert token_files.unpack(bits, checkpoints, n, table).tolist() == ids[:n].tolist()


def test_token_files_hold_all_documents_in_order(spark, docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = sorted(token_files.read(spark, token_files.write(docs, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(TEXTS))]
    start = 0
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


def test_blocks_know_how_often_they_hold_each_id(docs):
    for block in token_files.encode_blocks(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json")).collect():
        assert np.frombuffer(block.counts, np.uint32).tolist() == np.bincount(np.frombuffer(block.ids, "<u4")).tolist()


def test_an_empty_table_gives_no_tokens(spark, docs):
    path = tokenizer_file("byte_bpe_50k.json")
    assert token_files.read(spark, token_files.write(docs.limit(0), path)).count() == 0
    assert packing.pack(docs.limit(0), path, end_id=0).count() == 0


def one_by_one(lengths, window):
    """Best-fit decreasing, one document after the other."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(free) if room >= length]
        if fits:
            free[min(fits)[1]] -= length
        else:
            free.append(window - length)
    return sorted(free)


@pytest.mark.parametrize("seed", range(5))
def test_packing_by_counts_fills_windows_like_packing_one_by_one(seed):
    lengths = np.random.default_rng(seed).integers(1, 60, 400).tolist()
    counts = {n: lengths.count(n) for n in set(lengths)}
    held, placed = defaultdict(int), defaultdict(int)
    for length, first, n_windows, each, window_id, offset in packing.best_fit(counts, 64):
        assert first == placed[length]
        placed[length] += n_windows * each
        for w in range(window_id, window_id + n_windows):
            assert held[w] == offset
            held[w] += each * length
    assert placed == counts
    assert sorted(64 - n for n in held.values()) == one_by_one(lengths, 64)


def test_every_id_lies_in_one_piece_without_gaps(docs):
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, window=256).collect()
    tokens, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        tokens[p.doc_id, p.doc_tokens] += len(p.ids) // 4
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    assert len(tokens) == len(TEXTS) + 1 and all(n == size for (_, size), n in tokens.items())
    for held in sequences.values():
        end = 0
        for offset, n in sorted(held):
            assert offset == end
            end += n
        assert end <= 256
