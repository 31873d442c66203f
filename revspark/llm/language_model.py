"""Language-model scores of documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it. A document's score is the sum of the log
probabilities of all its words, each given its neighbours. Words are hashed into 64 x 64 numbers; the network first
predicts the number's row, then its column, so a prediction costs two small soft-max layers instead of one large one.

Many words share a number. All words of the corpus are therefore counted, and the chance of a number is multiplied by the
word's share of all words with that number, so a rare word never scores like a frequent one. The counts of the
``COMMON_WORDS`` most frequent words go to every task; those of all others, however many, are joined.

Training passes once over the whole corpus. Every task starts from the same weights, trains on its own partition and
returns its weights; their average, weighted by words, is the model. What is gathered grows with the number of
partitions, is combined by Spark, and only the averaged weights, of fixed size, reach the driver and the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.shingles import text_bytes, word_hashes, words
from revspark.llm.tables import chunks, read_text_table, saved

SIDE = 64
WIDTH = 16
REACH = (-2, -1, 1, 2)
#: Words in one training step, and in one scoring step.
STEP_WORDS = 4096
RATE = 0.1
#: Most frequent words whose counts every task holds.
COMMON_WORDS = 1 << 16

_PAD = SIDE * SIDE
_SHAPES = {
    "words": (_PAD + 1, WIDTH), "places": (len(REACH), WIDTH), "bias": (WIDTH,), "rows": (WIDTH, SIDE), "rows_bias": (SIDE,),
    "chosen": (SIDE, WIDTH), "columns": (WIDTH, SIDE), "columns_bias": (SIDE,),
}
_SIZE = sum(int(np.prod(shape)) for shape in _SHAPES.values())


class Model(NamedTuple):
    """Weights of the network, log counts of all numbers and of the common words (by hash, in order), and the counts of all words."""

    weights: np.ndarray
    number_logs: np.ndarray
    common: np.ndarray
    common_logs: np.ndarray
    counts: DataFrame


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The layers of the network as views of one vector of weights."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def initial_weights() -> np.ndarray:
    flat = np.random.default_rng(11).normal(0, 0.1, _SIZE).astype(np.float32)
    _views(flat)["places"][:] = 1
    return flat


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed numbers of all words with two padding numbers before, between and after texts; each text's first word; and all hashes."""
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    numbers = (hashes >> np.uint64(52)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    padded = np.full(len(numbers) + 2 * len(first), _PAD)
    padded[np.arange(len(numbers)) + 2 * row + 2] = numbers
    return padded, first, hashes.view(np.int64)


_ONES = np.ones((SIDE, 1), np.float32)


def _predict(net: dict[str, np.ndarray], padded: np.ndarray, at: np.ndarray):
    """Hidden layers, and for row and column of the words at these places the exponents of all scores with their sums.

    Hidden values lie between -1 and 1, so the exponents can't overflow.
    """
    around = [net["words"].take(padded[at + shift], axis=0) for shift in REACH]
    hidden = around[0] * net["places"][0] + net["bias"]
    for a, place in zip(around[1:], net["places"][1:]):
        hidden += a * place
    np.tanh(hidden, out=hidden)
    joined = np.tanh(hidden + net["chosen"].take(padded[at] // SIDE, axis=0))
    rows, columns = hidden @ net["rows"] + net["rows_bias"], joined @ net["columns"] + net["columns_bias"]
    np.exp(rows, out=rows)
    np.exp(columns, out=columns)
    return around, hidden, joined, (rows, rows @ _ONES), (columns, columns @ _ONES)


def _scatter(numbers: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` by number."""
    cells = (numbers[:, None] * values.shape[1] + np.arange(values.shape[1])).ravel()
    return np.bincount(cells, values.ravel(), size * values.shape[1]).reshape(size, -1).astype(np.float32)


def train_on(flat: np.ndarray, squares: np.ndarray, padded: np.ndarray) -> None:
    """One pass over numbered words; changes the weights and the running squares of their slopes in place."""
    net = _views(flat)
    places = np.flatnonzero(padded != _PAD)
    for start in range(0, len(places), STEP_WORDS):
        at = places[start : start + STEP_WORDS]
        around, hidden, joined, (row_chance, row_sum), (column_chance, column_sum) = _predict(net, padded, at)
        row_chance /= row_sum
        column_chance /= column_sum
        row, column = padded[at] // SIDE, padded[at] % SIDE
        every = np.arange(len(at))
        row_chance[every, row] -= 1
        column_chance[every, column] -= 1
        slopes = np.zeros(_SIZE, np.float32)
        own = _views(slopes)
        own["rows"][:], own["rows_bias"][:] = hidden.T @ row_chance, row_chance.sum(axis=0)
        own["columns"][:], own["columns_bias"][:] = joined.T @ column_chance, column_chance.sum(axis=0)
        back = column_chance @ net["columns"].T * (1 - joined**2)
        own["chosen"][:] = _scatter(row, back, SIDE)
        back = (back + row_chance @ net["rows"].T) * (1 - hidden**2)
        own["bias"][:] = back.sum(axis=0)
        low, high = at[0] - 2, at[-1] + 3
        reached = np.zeros((high - low, WIDTH), np.float32)
        for k, shift in enumerate(REACH):
            own["places"][k] = (back * around[k]).sum(axis=0)
            reached[at + shift - low] += back * net["places"][k]
        own["words"][:] = _scatter(padded[low:high], reached, _PAD + 1)
        slopes /= len(at)
        squares += slopes**2
        flat -= RATE * slopes / (np.sqrt(squares) + 1e-6)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flat, squares, seen = initial_weights(), np.zeros(_SIZE, np.float32), 0
    for batch in chunks(batches, "text"):
        padded, first, _ = numbered_words(batch.column("text"))
        train_on(flat, squares, padded)
        seen += int(first[-1])
    if seen:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(_SIZE)), pa.array(flat.astype(np.float64) * seen), pa.array(np.full(_SIZE, seen))],
            names=["place", "weighted", "seen"],
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found, n = np.unique(numbered_words(batch.column("text"))[2], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])


def train_model(docs: DataFrame) -> Model:
    """The network after one pass over all texts, with its initial weights where there is no word, and the counts of all words."""
    parts = docs.select("text").mapInArrow(_train, "place long, weighted double, seen long")
    mean = parts.groupBy("place").agg((F.sum("weighted") / F.sum("seen")).alias("weight")).toArrow()
    flat = initial_weights()
    flat[mean.column("place").to_numpy()] = mean.column("weight").to_numpy()
    counts = saved(docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    totals = counts.groupBy(F.shiftrightunsigned("word", 52).alias("number")).agg(F.sum("n").alias("n")).toArrow()
    number_logs = np.zeros(_PAD)
    number_logs[totals.column("number").to_numpy()] = np.log(totals.column("n").to_numpy())
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    return Model(flat, number_logs, common.column("word").to_numpy(), np.log(common.column("n").to_numpy()), counts)


def word_log_chances(flat: np.ndarray, padded: np.ndarray) -> np.ndarray:
    """Log probability of each word given its neighbours."""
    net = _views(flat)
    places = np.flatnonzero(padded != _PAD)
    out = np.empty(len(places))
    for start in range(0, len(places), STEP_WORDS):
        at = places[start : start + STEP_WORDS]
        *_, (rows, row_sum), (columns, column_sum) = _predict(net, padded, at)
        every = np.arange(len(at))
        chance = rows[every, padded[at] // SIDE] / row_sum[:, 0] * (columns[every, padded[at] % SIDE] / column_sum[:, 0])
        out[start : start + len(at)] = np.log(chance)
    return out


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Pseudo-likelihood of every whole text: ``doc_id``, ``n_words``, ``log_likelihood``, ``mean_log_likelihood``.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. A null or wordless text has a sum of 0 and a null mean. Every row
    gives one row, repeated rows and null ids included; an empty table gives an empty result. A word that the model has never
    seen counts like one seen once.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model[:4]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, number_logs, common, common_logs = held.value
        ends, logs = np.append(common, 0), np.append(common_logs, 0)
        for batch in chunks(batches, "text"):
            padded, first, hashes = numbered_words(batch.column("text"))
            place = np.searchsorted(common, hashes)
            rare = ends[place] != hashes
            chances = word_log_chances(weights, padded) - number_logs[padded[padded != _PAD]] + np.where(rare, 0, logs[place])
            sums = np.concatenate([[0], np.cumsum(chances)])
            offsets = np.concatenate([[0], np.cumsum(rare)])[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(first), pa.int64()), pa.array(sums[first[1:]] - sums[first[:-1]]), pa.ListArray.from_arrays(offsets, hashes[rare])],
                names=["doc_id", "n_words", "common_part", "rare"],
            )

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, common_part double, rare array<long>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
        .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(1)))).alias("rare_part"))
    )
    total = F.col("common_part") + F.coalesce("rare_part", F.lit(0.0))
    scored = scored.join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def pseudo_likelihood_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on all documents below ``base_dir`` and score each of them."""
    docs = read_text_table(spark, base_dir, "documents")
    return score_documents(docs, train_model(docs))
