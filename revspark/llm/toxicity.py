"""Toxicity scores of whole texts by a small convolutional network.

A word's vector is the sum of hashed vectors of the word and of its first letters, so that inflected and compound forms of a known word are
known too. Filters of several widths move over the words: narrow ones weigh each place by itself and catch
phrases, wide ones weigh all places alike and catch words that keep coming back. The highest value of each filter in the text, wherever
it is, gives the score; words that training never saw count nothing.

All labelled texts are learnt from, in groups of about ``GROUP_ROWS``. The network is first trained with numpy on one group, in one task. Then every
group goes on from there in a task of its own, and each weight becomes the mean over the groups that moved it. A fifth of the texts is kept apart
to end training in time, to turn scores into probabilities, and to choose for each language the threshold that separates best. The language is
never an input of a score.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.shingles import mix, text_bytes, word_hashes
from revspark.llm.tables import chunks, read_text_table, saved

#: Labelled texts that one task learns from, about.
GROUP_ROWS = 6_000
#: Passes of all groups after the network was trained on the first one.
ROUNDS = 2
#: Score from which a text is predicted to be toxic whatever its language.
CUT = 0.3

#: Hashed vectors, and their length.
ROWS, WIDTH = 1 << 18, 8
#: Numbers of first letters (bytes) that have vectors of their own.
STEMS = (4, 5, 6, 7, 8)
#: Width of each group of filters, and whether its places share their weights.
GROUPS = ((1, False), (2, False), (3, False), (32, True), (128, True))
FILTERS = 8

#: Most passes over the training texts, and passes without a gain of a twentieth after which training ends.
PASSES, PATIENCE = 10, 2
BATCH = 64
RATE = 0.1
#: Training texts that must hold a word or stem before it can count.
SHARED = 3
#: Bytes of text that are scored at once.
STEP_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Network(NamedTuple):
    """Hashed vectors; per group the weights (places x WIDTH x FILTERS) and offsets of its filters; weights and offset of the score."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    output: np.ndarray
    shift: np.ndarray


class Model(NamedTuple):
    """The network, slope and shift that turn its output into log-odds, and thresholds by language (None: all others)."""

    network: Network
    slope: float
    shift: float
    thresholds: dict[str | None, float]


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word among the different words, the rows of the vectors of each different word, and each text's first word.

    A word is a run of letters. Capitals A-Z and those of Latin-1 count as small letters.
    """
    data, offsets = text_bytes(texts)
    data, letter = data.copy(), _LETTER[data]
    # Signs of Latin-1 and general punctuation are two and three bytes long and no letters.
    for lead, length in ((0xC2, 2), (0xE2, 3)):
        for k in range(length):
            at = np.flatnonzero(data == lead) + k
            letter[at[at < len(data)]] = False
    capitals = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[capitals[(data[capitals] >= 0x80) & (data[capitals] <= 0x9E)]] += 0x20
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate([[False], letter[:-1]])))
    first = np.searchsorted(starts, offsets)
    ends = np.flatnonzero(letter & (edge[1:] | ~np.concatenate([letter[1:], [False]]))) + 1
    different, first_seen, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first_seen], ends[first_seen]
    rows = [different]
    for size in STEMS:
        stem, longer = np.full(len(starts), size, np.uint64), ends - starts > size
        for k in range(size):
            stem[longer] = mix(stem[longer] * np.uint64(257) + (data[starts[longer] + k] | np.uint8(0x20)))
        rows.append(np.where(longer, stem, np.uint64(0)))
    rows = np.stack(rows, axis=1)
    # Row 0 stays zero and stands for a missing stem.
    return number, np.where(rows == 0, 0, 1 + rows % np.uint64(ROWS - 1)).astype(np.int32), first


def new_network() -> Network:
    """A network whose words all count nothing yet."""
    rng = np.random.default_rng(5)
    places = [1 if shared else width for width, shared in GROUPS]
    return Network(
        np.zeros((ROWS, WIDTH), np.float32),
        [rng.normal(0, 0.5, (n, WIDTH, FILTERS)).astype(np.float32) for n in places],
        [np.full(FILTERS, 0.1, np.float32) for _ in GROUPS],
        rng.uniform(0.1, 0.5, len(GROUPS) * FILTERS).astype(np.float32),
        np.full(1, -2, np.float32),
    )


def filter_values(network: Network, vectors: np.ndarray, number: np.ndarray, text_end: np.ndarray) -> Iterator[np.ndarray]:
    """For each group the values of its filters from every word on; windows end with their text.

    ``vectors`` has one row for each different word, ``number`` the row of each word in order.
    """
    here = np.arange(len(number))
    for (width, shared), weights in zip(GROUPS, network.filters):
        if shared:
            sums = np.zeros((len(number) + 1, FILTERS))
            np.cumsum((vectors @ weights[0])[number], axis=0, out=sums[1:])
            yield sums[np.minimum(here + width, text_end)] - sums[:-1]
        else:
            values = (vectors @ weights[0])[number]
            for k in range(1, min(width, len(number))):
                values[:-k] += (vectors @ weights[k])[number[k:]] * (here[k:] < text_end[:-k])[:, None]
            yield values


def outputs(network: Network, number: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The network's output for each text; one without words has only the final offset."""
    sizes = np.diff(first)
    out = np.full(len(sizes), network.shift[0], np.float64)
    full = np.flatnonzero(sizes)
    if len(full):
        vectors = network.vectors[rows].sum(axis=1)
        text_end = np.repeat(first[1:], sizes)
        for k, values in enumerate(filter_values(network, vectors, number, text_end)):
            pooled = np.maximum(np.maximum.reduceat(values, first[:-1][full]) + network.offsets[k], 0)
            out[full] += pooled @ network.output[k * FILTERS : (k + 1) * FILTERS]
    return out


def _step(weights: np.ndarray, squares: np.ndarray, slopes: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
    """Move weights against their slopes, less the more they have moved before."""
    squares[at] += slopes**2
    weights[at] -= RATE * slopes / (np.sqrt(squares[at]) + 1e-6)


def train_batch(network: Network, squares: Network, number: np.ndarray, rows: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> None:
    """One step of training on some texts, none without words; ``number`` points into ``rows``, and row 0 never changes."""
    sizes, n = np.diff(first), len(toxic)
    vectors = network.vectors[rows[number]].sum(axis=1)
    own = np.arange(len(number))
    text_end = np.repeat(first[1:], sizes)
    best, pooled = [], []
    for k, values in enumerate(filter_values(network, vectors, own, text_end)):
        best.append(np.stack([start + values[start:end].argmax(axis=0) for start, end in zip(first, first[1:])]))
        pooled.append(np.maximum(np.take_along_axis(values, best[-1], axis=0) + network.offsets[k], 0))
    joined = np.concatenate(pooled, axis=1)
    error = (1 / (1 + np.exp(-(joined @ network.output + network.shift[0]))) - toxic) / n
    back = error[:, None] * network.output * (joined > 0)
    touched, slopes = [], []
    for k, ((width, shared), weights) in enumerate(zip(GROUPS, network.filters)):
        of_filters = back[:, k * FILTERS : (k + 1) * FILTERS]
        text, chosen = np.nonzero(of_filters)
        place = np.tile(np.arange(width), len(text))
        word = np.repeat(best[k][text, chosen], width) + place
        inside = word < np.repeat(first[1:][text], width)
        word, place = word[inside], place[inside] * (not shared)
        chosen = np.repeat(chosen, width)[inside]
        slope = np.repeat(of_filters[np.nonzero(of_filters)], width)[inside]
        touched.append(word)
        slopes.append(slope[:, None] * weights[place, :, chosen])
        cells = ((place * FILTERS + chosen)[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        sums = np.bincount(cells, (slope[:, None] * vectors[word]).ravel(), weights.size)
        _step(weights, squares.filters[k], sums.reshape(len(weights), FILTERS, WIDTH).transpose(0, 2, 1))
        _step(network.offsets[k], squares.offsets[k], of_filters.sum(axis=0))
    _step(network.output, squares.output, error @ joined)
    _step(network.shift, squares.shift, error.sum(keepdims=True))
    word, slope = np.concatenate(touched), np.concatenate(slopes)
    at, cell = np.unique(rows[number[word]], return_inverse=True)
    cells = (cell.reshape(len(word), rows.shape[1], 1) * WIDTH + np.arange(WIDTH)).ravel()
    sums = np.bincount(cells, np.repeat(slope[:, None], rows.shape[1], axis=1).ravel(), len(at) * WIDTH).reshape(-1, WIDTH)
    sums[at == 0] = 0
    _step(network.vectors, squares.vectors, sums, at)


def _log_loss(scores: np.ndarray, toxic: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(toxic > 0, -scores, scores))))


def _calibrated(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds line through the scores, by Newton steps with a slight pull towards slope 1 and shift 0.

    ``toxic`` of the ``texts`` with a score are toxic."""
    line = np.array([1.0, 0.0])
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ line))
        slopes = inputs.T @ (texts * chance - toxic) + (line - [1, 0])
        line -= np.linalg.solve(inputs.T @ (inputs * (texts * chance * (1 - chance))[:, None]) + np.eye(2), slopes)
    return (float(line[0]), float(line[1])) if np.isfinite(line).all() and line[0] > 0 else (1.0, 0.0)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The threshold with the highest F1 value, half way to the next lower score; ``CUT`` without texts of both kinds.

    ``toxic`` of the ``texts`` with a score are toxic; without ``texts`` there is one for each score."""
    texts = np.ones(len(scores)) if texts is None else texts
    if not 0 < toxic.sum() < texts.sum():
        return CUT
    order = np.argsort(-scores)
    scores, hits = scores[order], np.cumsum(toxic[order])
    last = np.append(scores[1:] != scores[:-1], True)
    f1 = np.where(last, 2 * hits / (np.cumsum(texts[order]) + hits[-1]), 0)
    k = int(f1.argmax())
    return float(scores[k] + scores[k + 1]) / 2 if k + 1 < len(scores) else float(scores[k])


def _finished(network: Network, scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray, spoken: np.ndarray) -> Model:
    """The network with its calibration and thresholds from texts kept apart, counted by output and language ('': unknown)."""
    slope, shift = _calibrated(scores, toxic, texts) if len(scores) else (1.0, 0.0)
    chances = 1 / (1 + np.exp(-slope * scores - shift))
    thresholds = {None: best_threshold(chances, toxic, texts)}
    for language in set(spoken) - {""}:
        own = spoken == language
        if toxic[own].sum() >= 5:
            thresholds[str(language)] = best_threshold(chances[own], toxic[own], texts[own])
    return Model(network, slope, shift, thresholds)


class Lessons(NamedTuple):
    """The words of each text by their number, the vector rows of each word that enough texts share, and the labels."""

    words: list[np.ndarray]
    common: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, words: list[np.ndarray], rows: np.ndarray, toxic: np.ndarray, own: np.ndarray, texts_of: np.ndarray) -> Lessons:
        """Lessons of the texts ``own``, which are added to the number of texts that hold each vector's words."""
        for k in own:
            texts_of[np.unique(rows[words[k]])] += 1
        return cls(words, np.where(texts_of[rows] >= SHARED, rows, 0), toxic)

    def learn(self, network: Network, squares: Network, order: np.ndarray) -> None:
        """One pass over the texts in ``order``, none without words."""
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            first = np.cumsum([0, *(len(self.words[k]) for k in batch)])
            train_batch(network, squares, np.concatenate([self.words[k] for k in batch]), self.common, first, self.toxic[batch])


def train_network(texts: pa.Array, toxic: np.ndarray, languages: list[str | None]) -> tuple[Model, Network]:
    """Train on texts with their labels; every fifth text is kept apart for calibration. The second result has the weights' squared slopes."""
    number, rows, first = read_words(texts)
    kept = np.arange(len(toxic)) % 5 == 4
    lists = [number[start:end] for start, end in zip(first, first[1:])]
    own = np.array([k for k in np.flatnonzero(~kept) if len(lists[k])], np.int64)

    def apart(network: Network) -> np.ndarray:
        sizes = np.diff(first)[kept]
        return outputs(network, np.concatenate([np.zeros(0, np.int64), *(lists[k] for k in np.flatnonzero(kept))]), rows, np.concatenate([[0], np.cumsum(sizes)]))

    lessons = Lessons.of(lists, rows, toxic, own, np.zeros(ROWS, np.int64))
    network, rng = new_network(), np.random.default_rng(6)
    squares = Network(*(([np.zeros_like(a) for a in part] if isinstance(part, list) else np.zeros_like(part)) for part in network))
    best, lowest, since = deepcopy((network, squares)), np.inf, 0
    for _ in range(PASSES):
        lessons.learn(network, squares, rng.permutation(own))
        loss, since = _log_loss(apart(network), toxic[kept]) if kept.any() else 0.0, since + 1
        if loss < 0.95 * lowest:
            best, lowest, since = deepcopy((network, squares)), loss, 0
        if since == PATIENCE or loss < 0.001:
            break
    network, squares = best
    spoken = np.array([language or "" for language in languages])[kept]
    return _finished(network, apart(network), toxic[kept], np.ones(kept.sum()), spoken), squares


_LABELLED = pa.schema([("text", pa.string()), ("lang", pa.string()), ("toxic", pa.float64())])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, _LABELLED)
    texts = table.column("text").combine_chunks()
    model, squares = train_network(texts, table.column("toxic").to_numpy(), table.column("lang").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((tuple(model.network), *model[1:], tuple(squares)))], pa.binary())], names=["model"])


def _as_rows(network: Network) -> np.ndarray:
    """All weights in rows of ``WIDTH``, the hashed vectors first."""
    parts = [network.vectors, *network.filters, *network.offsets, network.output, np.pad(network.shift, (0, WIDTH - 1))]
    return np.concatenate([part.reshape(-1, WIDTH) for part in parts])


def _put_rows(network: Network, places: np.ndarray, values: np.ndarray) -> Network:
    """The network with other values in some of its rows."""
    rows = _as_rows(network)
    rows[places] = values
    flat, at = rows.ravel(), 0

    def taken(like: np.ndarray) -> np.ndarray:
        nonlocal at
        at += like.size
        return flat[at - like.size : at].reshape(like.shape).copy()

    return Network(*([taken(a) for a in part] if isinstance(part, list) else taken(part) for part in network))


_MOVED = [f"weight{k}" for k in range(WIDTH)]


def _go_on(network: Network, squares: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over a partition's texts from the given weights on; gives the rows of weights that moved."""
    sent = tuple(network), tuple(squares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, squares = (Network(*parts) for parts in deepcopy(sent))
        before, texts_of = _as_rows(network), np.zeros(ROWS, np.int64)
        for batch in chunks(batches, "text", STEP_BYTES):
            number, rows, first = read_words(batch.column("text"))
            own = np.flatnonzero(np.diff(first))
            lists = [number[start:end] for start, end in zip(first, first[1:])]
            lessons = Lessons.of(lists, rows, batch.column("toxic").to_numpy(), own, texts_of)
            lessons.learn(network, squares, np.random.default_rng(7).permutation(own))
        after = _as_rows(network)
        moved = np.flatnonzero((after != before).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(moved), *map(pa.array, after[moved].T)], names=["place", *_MOVED])

    return run


def _outputs_apart(network: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The network's output for each text, to two decimals."""
    sent = tuple(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", STEP_BYTES):
            scores = np.round(outputs(Network(*sent), *read_words(batch.column("text"))), 2)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(scores), batch.column("toxic")], names=["lang", "score", "toxic"])

    return run


def _learn_from_all(labelled: DataFrame, network: Network, squares: Network) -> Model:
    """Go on with a network that was trained on the texts where ``first`` holds; each partition is a group."""
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    labelled = saved(labelled.select("text", "lang", "toxic", (held & ~F.col("first")).alias("apart")))
    texts = labelled.where("not apart").select("text", "lang", "toxic")
    for _ in range(ROUNDS):
        moved = texts.mapInArrow(_go_on(network, squares), ", ".join(["place long", *(f"{name} float" for name in _MOVED)]))
        means = saved(moved.groupBy("place").agg(*[F.avg(name).cast("float").alias(name) for name in _MOVED])).toArrow()
        network = _put_rows(network, means.column("place").to_numpy(), np.stack([means.column(name).to_numpy() for name in _MOVED], axis=1))
    judged = labelled.where("apart").select("text", "lang", "toxic").mapInArrow(_outputs_apart(network), "lang string, score double, toxic double")
    counted = judged.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "score").agg(F.sum("toxic").alias("toxic"), F.count("*").cast("double").alias("texts")).toPandas()
    return _finished(network, *(counted[name].to_numpy() for name in ("score", "toxic", "texts", "lang")))


def train_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on all texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks; rows with a null there are left out.

    Without labelled texts every text gets the same score.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    docs = docs.select("doc_id", "text", "lang")
    groups = max(1, math.ceil(docs.join(known, "doc_id").count() / GROUP_ROWS))
    first = F.pmod(F.xxhash64("doc_id"), F.lit(groups)) == 0
    labelled = docs.join(known, "doc_id").withColumn("first", first)
    sample = labelled.where("first").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    found = sample.select("text", "lang", "toxic").mapInArrow(_train, "model binary").first()
    if found is None:
        untrained = new_network()
        return Model(untrained._replace(output=np.zeros_like(untrained.output)), 1.0, 0.0, {None: CUT})
    network, *rest, squares = pickle.loads(found["model"])
    if groups > 1:
        # Both sides are dealt by id, so the texts are shuffled once, even where the join takes more partitions than there are groups.
        dealt = docs.repartition(groups, "doc_id").join(known.repartition(groups, "doc_id"), "doc_id").coalesce(groups)
        return _learn_from_all(dealt.withColumn("first", first), Network(*network), Network(*squares))
    return Model(Network(*network), *rest)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` (0 to 1), ``predicted``, ``threshold`` of its language and ``flagged``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; more columns are ignored. ``predicted`` is 1 from a score of ``CUT`` on, ``flagged`` from the
    language's own threshold on. A null or wordless text gets the score of a text without any sign of toxicity. Every row gives one row, repeated
    rows and null ids included; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast((tuple(model.network), *model[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, slope, shift, thresholds = sent.value
        network = Network(*parts)
        for batch in chunks(batches, "text", STEP_BYTES):
            scores = 1 / (1 + np.exp(-slope * outputs(network, *read_words(batch.column("text"))) - shift))
            own = np.array([thresholds.get(language, thresholds[None]) for language in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array((scores >= CUT).astype(np.int32)), pa.array(own), pa.array(scores >= own)],
                names=["doc_id", "score", "predicted", "threshold", "flagged"],
            )

    return docs.select("doc_id", "text", "lang").mapInArrow(run, "doc_id long, score double, predicted int, threshold double, flagged boolean")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document below ``base_dir``; a quarter of the labels, chosen by the id, is never learnt from (``held_out``)."""
    docs, labels = (read_text_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_documents(docs, train_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "threshold", "flagged")
