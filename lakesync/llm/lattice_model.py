"""Document likelihood under a subword lattice.

A word is any sequence of vocabulary pieces that spells it.  Its probability is
the sum over all such segmentations, which a forward recursion takes in log
space; a text's is the product over its words and its end.  The vocabulary is an
existing one, with single bytes as pieces, so every text can be spelled.  How
likely each piece is comes from the training documents, whose whole words are
pieces as well.

Every distinct word is scored once.  Frequent words reach the documents by
broadcast, all others by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakesync.llm.storage import saved

WORD_START = "▁".encode()

# Taken off each training word's count and given to its spellings from the vocabulary (absolute discounting).
DISCOUNT = 0.75

# Words that are looked up in every task instead of being joined, at most.
FREQUENT_WORDS = 100_000

# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def piece_bytes(vocabulary: SentencePieceProcessor) -> list[bytes | None]:
    """The bytes that each piece stands for; None for control and unknown pieces."""
    found = []
    for i in range(vocabulary.get_piece_size()):
        if vocabulary.is_byte(i):
            found.append(bytes([int(vocabulary.id_to_piece(i)[1:-1], 16)]))
        else:
            apart = vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)
            found.append(None if apart else vocabulary.id_to_piece(i).encode())
    return found


class Lattice:
    """Natural log probabilities of pieces, and the marginal probability of a word under them."""

    def __init__(self, pieces: list[bytes | None], log_p: np.ndarray):
        self.first: dict[bytes, float] = {}
        self.inner: dict[bytes, float] = {}
        for piece, p in zip(pieces, log_p.tolist()):
            if piece is not None:
                known, key = (self.first, piece[3:]) if piece.startswith(WORD_START) else (self.inner, piece)
                # A character may be a piece both by itself and as a byte.
                known[key] = float(np.logaddexp(known[key], p)) if key in known else p
        self.longest = max(map(len, [*self.first, *self.inner]))

    def log_probability(self, word: bytes) -> float:
        """Forward recursion: the log of the summed probability of all segmentations of each beginning."""
        first, inner, longest = self.first.get, self.inner.get, self.longest
        forward = [first(b"", -math.inf)]
        for end in range(1, len(word) + 1):
            ways = [forward[start] + p for start in range(max(0, end - longest), end)
                    if (p := inner(word[start:end])) is not None]
            if end <= longest and (p := first(word[:end])) is not None:
                ways.append(p)
            best = max(ways)
            forward.append(best + math.log(sum([math.exp(way - best) for way in ways])))
        return forward[-1]


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, its count in documents marked ``train`` (``n``) and in all (``n_all``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            words = list(counts[0] | counts[1])
            train = [counts[1][w] for w in words]
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(train, pa.int64()),
                                              pa.array([counts[0][w] + n for w, n in zip(words, train)], pa.int64())], ["word", "n", "n_all"])
            counts[0].clear()
            counts[1].clear()
            return out

        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[train].update(words_of(text.as_py()))
                if len(counts[0]) + len(counts[1]) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select("text", "train").mapInArrow(run, "word binary, n long, n_all long") \
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


def fit(words: DataFrame, vocabulary_path: str) -> np.ndarray:
    """Log probabilities of the vocabulary's pieces, from how often training words use them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        total = np.zeros(vocabulary.get_piece_size())
        for batch in batches:
            spelled = vocabulary.encode([w.decode(errors="replace") for w in batch.column(0).to_pylist()], num_threads=1)
            uses = np.repeat(batch.column(1).to_numpy(), [len(s) for s in spelled])
            total += np.bincount(np.fromiter((i for s in spelled for i in s), np.int64, len(uses)), uses, len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used].astype(np.int64))], ["piece", "n"])

    rows = words.where("n > 0").select("word", "n").mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = np.full(load_vocabulary(vocabulary_path).get_piece_size(), 0.1)
    for r in rows:
        counts[r.piece] += r.n
    return np.log(counts / counts.sum())


def score(docs: DataFrame, train: Column, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``train`` holds.

    Returns ``doc_id``, ``train``, ``n_tokens`` (words and the end), ``n_known`` (of those, seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under single words with one added to
    each count) and ``score``.  A null or empty text is its end only.  Rows are kept one to one.
    Without training texts all pieces are equally likely.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"), F.monotonically_increasing_id().alias("row"))
    rows = saved(rows, "numbered")  # numbers differ from run to run, so they are given once
    counted = saved(count_words(rows), "words")
    n_texts = rows.where("train").count()
    log_pieces = fit(counted, vocabulary_path)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(piece_bytes(load_vocabulary(vocabulary_path)), log_pieces)
        for batch in batches:
            found = [lattice.log_probability(w) / math.log(10) for w in batch.column(0).to_pylist()]
            yield batch.append_column("log_p", pa.array(found, pa.float64()))

    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    n_tokens, n_distinct = totals.n + n_texts, totals.distinct + (n_texts > 0)
    log_total = math.log10(n_tokens + n_distinct + 1)

    # All words but the end together have the probability that the end leaves.
    spelled = DISCOUNT * totals.distinct / totals.n if totals.n else 1.0
    whole = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / max(totals.n, 1)
    log_p = F.when(F.col("n") > 0, F.log10(whole + spelled * F.pow(F.lit(10.0), "log_p"))).otherwise(F.col("log_p") + math.log10(spelled))
    log_end = math.log10((n_texts + 1) / (n_tokens + 2))
    words = saved(counted.mapInArrow(spell, "word binary, n long, n_all long, log_p double")
                  .withColumn("log_p", log_p + math.log10(1 - 10 ** log_end)), "scored-words")

    # The count from which on words are frequent, to an eighth of a power of two.
    step = F.floor(8 * F.log2("n_all")).cast("int")
    least, n_frequent = None, 0
    for r in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        n_frequent += r["count"]
        if n_frequent > FREQUENT_WORDS:
            break
        least = r.step
    frequent = words.where(step >= least).collect() if least is not None else []
    places = {bytes(r.word): i for i, r in enumerate(frequent)}
    # The last entry is for words that are not frequent.
    known = np.array([r.n > 0 for r in frequent] + [False])
    log_count = np.array([math.log10(r.n + 1) for r in frequent] + [0.0])
    log_word = np.array([r.log_p for r in frequent] + [0.0])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = [], [], [], [], [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_of(text.as_py())
                at = np.fromiter((places.get(w, -1) for w in found), np.int64, len(found))
                # The text's own row; no word has a space, so it meets none in the join.
                for column, value in zip(out, (b" %d" % row, row, 1, len(found) + 1, int(known[at].sum()),
                                               float(log_count[at].sum()), float(log_word[at].sum()))):
                    column.append(value)
                rare = Counter([found[i] for i in np.flatnonzero(at < 0)])
                for column, values in zip(out, (rare, [row] * len(rare), rare.values(), *[[0] * len(rare)] * 4)):
                    column.extend(values)
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             ["word", "row", "times", "n_tokens", "n_known", "log_counts", "log_words"])

    uses = rows.select("row", "text").mapInArrow(
        look_up, "word binary, row long, times long, n_tokens long, n_known long, log_counts double, log_words double")
    rare = words.where(step < least) if least is not None else words
    sums = uses.join(rare, "word", "left").groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("log_counts") + F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))).alias("log_counts"),
        F.sum(F.col("log_words") + F.coalesce(F.col("times") * F.col("log_p"), F.lit(0.0))).alias("log_words"))
    return rows.select("row", "doc_id", "train").join(sums, "row").select(
        "doc_id", "train", "n_tokens", (F.col("n_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + math.log10(n_texts + 1) - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_words") + log_end).alias("score"))
