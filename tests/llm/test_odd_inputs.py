"""Repeated rows, few labels, clashing column names and unusual letters."""

from __future__ import annotations

import os
import random
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakesync.llm import lattice_model, projection_forest, toxicity
from lakesync.llm.chunks import library_encoder


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_chunks_equals_the_library_on_random_strings(name):
    pick = random.Random(3)
    letters = list("abAB  \n\t'-.,!0129éÉİıßǅ̇́‍\xa0𝄞漢字") + ["'s", "  ", "</s>", "<|endoftext|>"]
    texts = ["İ-b"] + ["".join(pick.choice(letters) for _ in range(pick.randrange(12))) for _ in range(20_000)]
    whole = Tokenizer.from_file(file(name))
    whole.encode_special_tokens = True
    want = [array("I", e.ids).tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert library_encoder(file(name))(texts) == want


class CountedLookups(dict):
    """A dictionary that counts how often it is asked for a key."""

    lookups = 0

    def get(self, key, default=None):
        self.lookups += 1
        return super().get(key, default)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_repeated_word_is_looked_up_once_for_many_texts(name):
    encoder = library_encoder(file(name), 1000)
    encoder.known = CountedLookups()
    texts = ["the same few words, again and again. " * 50] * 100
    want = array("I", Tokenizer.from_file(file(name)).encode(texts[0], add_special_tokens=False).ids).tobytes()
    assert encoder(texts) == [want] * 100
    assert encoder.known.lookups < 20


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_end_where_they_end_whatever_follows_them(name):
    texts = ["a  ", "b", "", " ", "", "\n\n", "!", "'", "s", "é", "\u0301", "  c\u3000", " d"]
    library = Tokenizer.from_file(file(name))
    for some in (texts, texts[::-1], ["", ""], [" "], []):
        want = [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in some]
        assert library_encoder(file(name))(some) == want


def test_copies_of_a_row_leave_room_for_its_neighbours(spark):
    data = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01])] * 6 + [(i, [1.0, i / 10]) for i in range(2, 7)]
    found = projection_forest.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    large = spark.createDataFrame([(i, [1e200 * (i + 1), 1e200]) for i in range(3)], "vec_id long, embedding array<double>")
    scores = {r.vec_id: r.score for r in projection_forest.nearest(large, F.col("vec_id") == 0).collect()}
    assert np.allclose([scores[1], scores[2]], [3 / 10 ** 0.5, 4 / 20 ** 0.5], atol=1e-12)


def test_each_text_of_a_repartitioned_table_gets_its_own_counts(spark):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(300)], "doc_id long, text string").repartition(7)
    found = lattice_model.score(docs, F.lit(True), file("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: i + 1 for i in range(300)}


def test_two_labels_are_enough_for_toxicity(spark):
    docs = spark.createDataFrame([(1, "made-up insult"), (2, "good day"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, labels).collect())


def test_the_pipeline_keeps_other_columns_and_drops_copies_whatever_their_names(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text, 5, 6, 7), (2, "another text with quite different words in it", 5, 6, 7), (None, text, 5, 6, 7)],
                                 "doc_id long, text string, row_id int, first int, row_key int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.row_id, r["first"], r.row_key) for r in kept.collect()) == [(1, 5, 6, 7), (2, 5, 6, 7)]
    path = f"{spark.sparkContext.getConf().get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/kept-{random.random()}"
    kept.write.parquet(path)
    again = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), "")
    assert again.columns == kept.columns and again.count() == 2
