"""Toxicity of documents: gradient-boosted trees over a few dense features, with isotonic calibration.

The features are how dense words of a lexicon are, how near they stand to a
second person, and the rates of capitals, punctuation and disguised spellings.
The lexicon is learnt from labelled documents: words and word beginnings that
occur in toxic ones more often than chance allows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.chunks import in_slices
from lakesync.llm.storage import saved

# The lexicon is learnt from about this many labelled documents at most, chosen by the hash of their ids.
LEXICON_DOCS = 20_000

# The trees and the calibration are fitted on about this many labelled documents at most.
FIT_DOCS = 50_000

# Word beginnings of these lengths are candidates besides whole words.
STEMS = range(4, 8)

# Candidates that a task counts before it sends its counts on.
COUNTED_ENTRIES = 100_000

# Entries kept, the surest first.
LEXICON_SIZE = 2000

# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes").split()

# Characters between a lexicon word and a second person that still count as near.
NEAR = 60

FEATURES = ["density", "hits", "kinds", "near_you", "capitals", "exclaimed", "punctuation", "disguised", "words"]

_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))
_NOT_CAPITALS = bytes(i for i in range(256) if not 65 <= i <= 90)
_NOT_PUNCTUATION = bytes(i for i in range(256) if not (33 <= i <= 47 or 58 <= i <= 64 or 91 <= i <= 96 or 123 <= i <= 126))
_DISGUISED = re.compile(rb"[a-z][0-9@$*!+][a-z]", re.IGNORECASE)


def _by_hash(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are fewer; always the same ones."""
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labelled.count()))) < most)


def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts have each word and word beginning; an entry can come several times, with counts to add up."""
    counts = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        entries = list(counts[0] | counts[1])
        return pa.RecordBatch.from_arrays([pa.array(entries, pa.binary()), pa.array([counts[1][e] for e in entries], pa.int64()),
                                           pa.array([counts[0][e] for e in entries], pa.int64())], ["entry", "toxic", "clean"])

    for batch in in_slices(batches):
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set((text.as_py() or "").encode().translate(_LETTERS).split())
            counts[label].update({w[:n] for w in words for n in STEMS if len(w) >= n} | {w + b" " for w in words if len(w) > 2})
            if len(counts[0]) + len(counts[1]) >= COUNTED_ENTRIES:
                yield counted()
                counts = Counter(), Counter()
    yield counted()


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Words (ending in a space) and word beginnings that mark toxic documents.

    ``labelled`` has ``text`` and ``label``.  An entry's surplus in toxic documents must be less
    likely by chance than one in the number of candidates.
    """
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if share in (0, 1):
        return []
    counted = saved(labelled.select("text", "label").mapInArrow(count_entries, "entry binary, toxic long, clean long")
                    .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 2"), "lexicon")
    n = F.col("toxic") + F.col("clean")
    surplus = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0)
    found = counted.withColumn("surplus", surplus).where((F.col("toxic") > 0.5 * n) & (F.col("surplus") > math.log(counted.count() + 1))) \
        .orderBy(F.desc("surplus"), "entry").limit(LEXICON_SIZE).collect()
    return [bytes(r.entry).decode("latin-1") for r in found]


def features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every document; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = ahocorasick.Automaton()
        for entry in lexicon:
            marks.add_word(" " + entry, entry)
        for word in SECOND_PERSON:
            marks.add_word(f" {word.encode().decode('latin-1')} ", None)
        marks.make_automaton()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                raw = (text.as_py() or "").encode()
                plain = raw.translate(_LETTERS)
                hits, you, kinds = {}, [], set()
                for end, entry in marks.iter(f" {plain.decode('latin-1')} "):
                    if entry is None:
                        you.append(end)
                    else:
                        hits[end - len(entry)] = end
                        kinds.add(entry[:STEMS[0]])
                n_words, n_letters = len(plain.split()) + 1, len(raw) - plain.count(b" ") + 1
                at = np.searchsorted(you, list(hits))
                near = sum(min([abs(you[j] - start) for j in (i - 1, i) if 0 <= j < len(you)], default=NEAR + 1) <= NEAR
                           for start, i in zip(hits, at))
                rows.append((len(hits) / n_words, math.log1p(len(hits)), len(kinds), near / n_words,
                             len(raw.translate(None, _NOT_CAPITALS)) / n_letters, raw.count(b"!") / n_words,
                             len(raw.translate(None, _NOT_PUNCTUATION)) / n_words, len(_DISGUISED.findall(raw)) / n_words, math.log(n_words)))
            columns = zip(*rows) if rows else [[] for _ in FEATURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *FEATURES])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is toxic, for every document.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not); rows with nulls are ignored.  A null text
    is empty.  Rows are kept one to one.  If the labelled documents are all of one kind, or none,
    every score is that kind's label, or 0.  With so few that either part of them lacks a kind, the trees learn
    from all and their answers are not calibrated.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna().dropDuplicates(["doc_id"])
    lexicon = learn_lexicon(rows.join(_by_hash(labels, LEXICON_DOCS), "doc_id"))
    found = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(saved(features(rows, lexicon), "toxicity"))

    labelled = found.join(_by_hash(labels, FIT_DOCS), "doc_id").select("doc_id", "features", F.col("label").cast("double")).coalesce(4).cache()
    kinds = [r.label for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return found.select("doc_id", F.lit(kinds[0] if kinds else 0.0).alias("score"))
    # Trees learn from three quarters; the calibration sees their answers on the rest.
    calibrates = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    both = labelled.select("label", calibrates).distinct().count() == 4
    trees = GBTClassifier(maxIter=20, maxDepth=3, seed=1).fit(labelled.where(~calibrates) if both else labelled)
    answer = vector_to_array("probability")[1].alias("answer")
    if not both:
        return trees.transform(found).select("doc_id", answer.alias("score"))
    curve = IsotonicRegression(featuresCol="answer", predictionCol="score").fit(
        trees.transform(labelled.where(calibrates)).select("label", answer))
    labelled.unpersist()
    return curve.transform(trees.transform(found).select("doc_id", answer)).select("doc_id", "score")
