"""Toxicity scores on made-up texts, judged on texts that training never saw."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revspark.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, score string, threshold string"
#: Invented words that stand for insults: whole words in one language, beginnings of longer words in the other.
INSULTS = {"aa": ["grobnix", "flumper", "snarkel"], "bb": ["zwurbel"]}


def made_up_text(rng, language, toxic):
    letters = "aeioustrnl" if language == "aa" else "éüaoimpdk"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 150))]
    for _ in range(4 * toxic):
        insult = rng.choice(INSULTS[language]) + (rng.choice(["en", "ung", "chen"]) if language == "bb" else "")
        words.insert(rng.randrange(len(words)), rng.choice([insult, insult.upper(), insult + ",", f"«{insult}»"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    rows = [(k, language, k % 5 == 0) for k in range(900) for language in ("aa" if k % 3 else "bb",)]
    return [(k, made_up_text(rng, language, toxic), language, int(toxic)) for k, language, toxic in rows]


def test_held_out_texts_and_odd_rows(spark, texts):
    odd = [(1000, None, None), (1001, "", "aa"), (1002, " .\n", "cc"), (None, "snarkel " * 3000, None), (1003, texts[0][1] + " word" * 30_000, "bb")]
    docs = spark.createDataFrame([(k, text, language, "own", "own") for k, text, language, *_ in [*texts, *[o + (0,) for o in odd]]], SCHEMA)
    labels = spark.createDataFrame([(k, toxic if k else None) for k, _, _, toxic in texts if k < 600] + [(None, 1)], "doc_id long, toxic int")
    found = toxicity.score_documents(docs.repartition(3), toxicity.train_model(docs, labels)).collect()
    assert len(found) == len(docs.collect()) and all(0 <= row.score <= 1 for row in found)
    rows = {row.doc_id: row for row in found}
    unseen = [(rows[k].predicted, rows[k].flagged, toxic) for k, _, _, toxic in texts if k >= 600]
    assert np.mean([predicted == toxic for predicted, _, toxic in unseen]) > 0.97
    assert np.mean([flagged == bool(toxic) for _, flagged, toxic in unseen]) > 0.97
    assert rows[None].predicted == rows[1003].predicted == 1
    assert rows[1000].score == rows[1001].score == rows[1002].score < toxicity.CUT


def test_all_labelled_texts_are_learnt_from(spark):
    """An insult of a few texts counts, wherever their ids lie among thousands of others."""
    ids = spark.range(9000).select("id", F.xxhash64("id").alias("place")).orderBy("place").collect()
    late = {row.id for row in ids[6000:] if row.place % 2}
    rng, rows = random.Random(9), []
    for k in range(9000):
        insult = ("snarkel" if k in late else "grobnix") if k % 5 == 0 else "table"
        rows.append((k, f"{made_up_text(rng, 'aa', False)[:60]} {insult} end", "aa", int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_model(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    unseen = [(k, f"{made_up_text(rng, 'aa', False)[:60]} {word} end", "aa") for k, word in enumerate(["snarkel", "grobnix", "table"] * 20)]
    found = toxicity.score_documents(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model).collect()
    assert np.mean([row.predicted == (row.doc_id % 3 < 2) for row in found]) > 0.97


def test_without_labels_or_documents(spark, texts):
    docs = spark.createDataFrame([(k, text, language, None, None) for k, text, language, _ in texts[:5]], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_model(docs, labels)
    assert len({row.score for row in toxicity.score_documents(docs, model).collect()}) == 1
    assert toxicity.score_documents(docs.limit(0), model).collect() == []


def test_outputs_equal_plain_windows(texts):
    """Every text's output against loops over all filters, windows and places, for a network with random weights."""
    rng = np.random.default_rng(1)
    network = toxicity.new_network()
    network.vectors[1:] = rng.normal(0, 1, network.vectors[1:].shape)
    number, rows, first = toxicity.read_words(pa.array([text for _, text, *_ in texts[:12]] + ["", "one"]))
    found = toxicity.outputs(network, number, rows, first)
    for text, (start, end) in enumerate(zip(first, first[1:])):
        vectors, expected = network.vectors[rows[number[start:end]]].sum(axis=1), float(network.shift[0])
        for k, (width, shared) in enumerate(toxicity.GROUPS):
            windows = [
                sum(word @ network.filters[k][0 if shared else place] for place, word in enumerate(vectors[at : at + width]))
                for at in range(len(vectors))
            ]
            if windows:
                pooled = np.maximum(np.max(windows, axis=0) + network.offsets[k], 0)
                expected += pooled @ network.output[k * toxicity.FILTERS : (k + 1) * toxicity.FILTERS]
        assert found[text] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("scores, toxic, expected", [([0.9, 0.6, 0.2], [1, 1, 0], 0.4), ([0.5, 0.5], [0, 0], toxicity.CUT), ([0.7, 0.7], [1, 0], 0.7)])
def test_threshold_with_best_f1(scores, toxic, expected):
    assert toxicity.best_threshold(np.array(scores), np.array(toxic)) == pytest.approx(expected)
