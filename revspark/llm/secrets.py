"""Secret scans: fixed patterns, and a linear-chain conditional random field that tags what the patterns miss.

The patterns find assignments to secret-like names, access key ids and long hexadecimal strings. The random field labels
every word as the beginning of a secret, its inside (keys that run over several words) or outside, from the shape of the
word, the two words before it, the word after it and how much of the file looks like data. Labels are decoded by Viterbi's
algorithm. Where "outside" leads by more than all transitions together could win back, it is part of any best path;
the chain falls apart there, so only the few stretches in between are decoded, which gives the exact best path.

The field is trained once per process, in a few seconds, on made-up lines whose labels are known; see ``training_lines``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.shingles import text_bytes, word_hashes, words
from revspark.llm.tables import chunks, read_text_table

KINDS = ("assign", "access", "hex", "tagged")
OUTSIDE, BEGIN, INSIDE = range(3)
TRAINING_LINES = 1500
TRAINING_STEPS = 80
REPLACEMENT = "[secret]"
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BUCKETS = 1024
#: Byte classes: 0 other, 1 lower-case or non-ASCII letter, 2 capital, 3 digit, 4 sign common in keys, 5 assignment sign.
_CLASS = np.zeros(256, np.int8)
for _letters, _number in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3), (b"+/_-", 4), (b"=:", 5)):
    _CLASS[list(_letters)] = _number
_CLASS[128:] = 1  # letters beyond ASCII


def base_spans(text: str, long_words: bool = True) -> list[tuple[str, int, int]]:
    """Pattern matches of a text as kind, start and end in code points. Without ``long_words`` no word has 20 bytes."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_words:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (one column per feature family), with word starts, ends and each text's first word."""
    starts, ends, first = words(data, offsets)
    kinds = _CLASS[data]

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(flags, out=sums[1:])
        return sums[ends] - sums[starts]

    size = ends - starts
    digits = total(kinds == 3)
    has = [total(kinds == k) > 0 for k in (1, 2, 4, 5)]
    changes = np.zeros(len(data), bool)
    changes[1:] = (kinds[1:] == 3) != (kinds[:-1] == 3)
    mixed = np.minimum(total(changes) // 2, 3)
    shape = np.minimum(size // 6, 7)
    for part, values in [(x, 2) for x in has] + [(digits > 0, 2), (total(kinds == 0) > 0, 2), (mixed, 4)]:
        shape = shape * values + part
    hashed = (word_hashes(data, starts, ends) >> np.uint64(54)).astype(np.int64)
    padded = np.concatenate([[_BUCKETS] * 2, hashed, [_BUCKETS]])
    before, second, after = padded[1:-2].copy(), padded[:-3].copy(), padded[3:].copy()
    opening = first[:-1][first[:-1] < first[1:]]
    before[opening] = second[opening] = _BUCKETS
    second[np.minimum(opening + 1, len(second) - 1)] = _BUCKETS
    after[first[1:][first[:-1] < first[1:]] - 1] = _BUCKETS
    counts = np.diff(first)
    sums = np.concatenate([[0], np.cumsum(digits > 0)])
    share = np.minimum(8 * (sums[first[1:]] - sums[first[:-1]]) // np.maximum(counts, 1), 7)
    return np.stack([shape, before, second, after, np.repeat(share, counts)], axis=1), starts, ends, first


_FAMILIES = np.array([8 * 64 * 4, _BUCKETS + 1, _BUCKETS + 1, _BUCKETS + 1, 8])
_FAMILY_STARTS = np.concatenate([[0], np.cumsum(_FAMILIES)[:-1]])


def training_lines(seed: int = 7) -> tuple[list[str], list[list[int]]]:
    """Made-up lines with a label for every word: ordinary prose, harmless data such as addresses, and invented secrets."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    draw = lambda letters, low, high: "".join(pick(letters) for _ in range(rng.integers(low, high)))
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    full = lower + lower.upper() + digits
    names = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "key", "auth", "bearer", "credential", "private_key", "access_key"]

    def word() -> str:
        text = draw(pick([lower, lower, lower + "éèäößñ"]), 1, 15)
        text = pick([text, text, text.capitalize(), text.upper(), text + ",", text + ".", text + " " + draw(digits, 1, 5)])
        return text + pick(["", "", "", "", pick(["!!", "***", "%%%", "###", "&&&", "$$$"])])

    def harmless() -> str:
        dotted = ".".join(str(rng.integers(256)) for _ in range(4))
        return pick([
            draw(digits, 16, 17), f"{draw(digits, 3, 4)}-{draw(digits, 4, 5)}", dotted, f"{draw(lower, 3, 9)}.{draw(digits, 1, 3)}@{draw(lower, 3, 9)}.example.com",
            f"https://{draw(lower, 3, 9)}.example.com/{draw(lower, 2, 9)}/{draw(digits, 1, 5)}", f"{pick(names[:6])} of the {draw(lower, 3, 9)}", draw(lower, 20, 45),
            f"{draw(digits, 4, 5)}-{draw(digits, 2, 3)}-{draw(digits, 2, 3)}", f"{draw(lower, 2, 7)}: {draw(lower, 3, 9)}", f"v{draw(digits, 1, 2)}.{draw(digits, 1, 3)}", "|", "=", "###",
        ])

    def secret() -> tuple[str, int, int]:
        """A made-up secret with its context: the text, its first secret word and the number of secret words."""
        value = pick([draw(full, 16, 44), draw(full + "+/", 24, 64) + "==", draw("0123456789abcdef", 24, 64), draw(full + "!@#%^&*", 10, 20) + draw(digits, 1, 4)])
        if rng.random() < 0.15:
            blocks = [draw(full + "+/", 40, 64) for _ in range(rng.integers(2, 5))]
            return "PRIVATE KEY " + " ".join(blocks), 2, len(blocks)
        name = pick([pick(names), pick(names).upper()])
        return pick([(f'{name} = "{value}"', 2, 1), (f"{name}: {value}", 1, 1), (f"{name}={value}", 0, 1), (f"{name} {value}", 1, 1), (f"'{name}': '{value}',", 1, 1)])

    lines, labels = [], []
    for _ in range(TRAINING_LINES):
        parts, own = [], []
        for kind in rng.choice(3, size=14, p=[0.83, 0.12, 0.05]):
            text, at, count = (word(), 0, 0) if kind == 0 else (harmless(), 0, 0) if kind == 1 else secret()
            parts.append(text)
            own += [BEGIN if k == at and count else INSIDE if at < k < at + count else OUTSIDE for k in range(len(text.split()))]
        lines.append(" ".join(parts))
        labels.append(own)
    return lines, labels


class Tagger:
    """Weights of the random field: scores of each feature by label, and of each label after another."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        by_middle = moves[:, :, None] + moves[None, :, :]  # before, middle, after
        #: The most that a path can win by its transitions when one word is not outside.
        self.most = float((by_middle[:, 1:, :] - by_middle[:, :1, :]).max())
        self.most = max(self.most, float((moves[:, 1:] - moves[:, :1]).max()), float((moves[1:] - moves[:1]).max()))

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.weights[features[:, 0]]
        for k in range(1, features.shape[1]):
            total = total + self.weights[features[:, k] + _FAMILY_STARTS[k]]
        return total

    def labels(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best label sequence of every text."""
        scores = self.scores(features)
        best = np.zeros(len(scores), np.int8)
        opens = np.zeros(len(scores) + 1, bool)
        opens[first] = True
        doubtful = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= self.most
        begins = np.flatnonzero(doubtful & (opens[:-1] | ~np.concatenate([[False], doubtful[:-1]])))
        ends = np.flatnonzero(doubtful & (opens[1:] | ~np.concatenate([doubtful[1:], [False]]))) + 1
        order = np.argsort(begins - ends, kind="stable")  # longest first, so that the stretches still open are a prefix
        begins, sizes = begins[order], (ends - begins)[order]
        if not len(begins):
            return best
        value = scores[begins] + np.where(opens[begins][:, None], 0, self.moves[OUTSIDE])
        back = []
        for step in range(1, sizes[0]):
            n = np.searchsorted(-sizes, -step, "left")
            ways = value[:n, :, None] + self.moves
            back.append(ways.argmax(axis=1).astype(np.int8))
            value[:n] = ways.max(axis=1) + scores[begins[:n] + step]
        closing = begins + sizes
        label = (value + np.where(opens[closing][:, None], 0, self.moves[:, OUTSIDE])).argmax(axis=1)
        best[closing - 1] = label
        for step in range(sizes[0] - 1, 0, -1):
            n = len(back[step - 1])
            label[:n] = back[step - 1][np.arange(n), label[:n]]
            best[begins[:n] + step - 1] = label[:n]
        return best


@cache
def trained_tagger() -> Tagger:
    """Fit the field to the made-up lines by gradient ascent on the likelihood of their labels."""
    lines, labels = training_lines()
    features, _, _, first = _features(*text_bytes(pa.array(lines)))
    sizes = np.diff(first)
    longest = sizes.max()
    at = np.minimum(first[:-1, None] + np.arange(longest), len(features) - 1)
    real = np.arange(longest) < sizes[:, None]
    flat = features + _FAMILY_STARTS
    truth = np.zeros(len(features), np.int64)
    truth[:] = np.concatenate(labels)
    weights, moves = np.zeros((_FAMILIES.sum(), 3)), np.zeros((3, 3))
    momentum = [np.zeros_like(weights), np.zeros_like(moves)]
    scale = [np.zeros_like(weights), np.zeros_like(moves)]
    seen = np.zeros((3, 3))
    inner = np.ones(len(truth), bool)
    inner[first[:-1]] = False
    np.add.at(seen, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)

    def normal(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, TRAINING_STEPS + 1):
        scores = np.where(real[:, :, None], weights[flat].sum(axis=1)[at], 0)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, longest):
            go = normal(ahead[:, k - 1, :, None] + moves, 1) + scores[:, k]
            ahead[:, k] = np.where(real[:, k, None], go, ahead[:, k - 1])
        for k in range(longest - 2, -1, -1):
            go = normal(moves + (scores[:, k + 1] + behind[:, k + 1])[:, None, :], 2)
            behind[:, k] = np.where(real[:, k + 1, None], go, 0)
        whole = normal(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - whole[:, None, None])[real]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None])
        wrong = np.eye(3)[truth] - chance
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(wrong[:, k], flat.shape[1]), len(weights)) for k in range(3)], axis=1)
        slopes = [slope / len(lines) - 1e-4 * weights, (seen - pairs[real[:, 1:]].sum(axis=0)) / len(lines) - 1e-3 * moves]
        for k, (value, own) in enumerate(zip((weights, moves), slopes)):
            momentum[k] = 0.9 * momentum[k] + 0.1 * own
            scale[k] = 0.99 * scale[k] + 0.01 * own**2
            value += 0.15 * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(scale[k] / (1 - 0.99**step)) + 1e-8)
    return Tagger(weights, moves)


def _tagged_spans(tagger: Tagger, data: np.ndarray, offsets: np.ndarray) -> tuple[dict[int, list[tuple[int, int]]], np.ndarray]:
    """Tagged stretches by text, in code points; and whether each text has a word of 20 bytes or more."""
    features, starts, ends, first = _features(data, offsets)
    labels = tagger.labels(features, first)
    follows = np.zeros(len(labels) + 1, bool)
    follows[:-1] = labels == INSIDE
    follows[first] = False
    hit = labels != OUTSIDE
    begins = np.flatnonzero(hit & ~(follows[:-1] & np.concatenate([[False], hit[:-1]])))
    spans: dict[int, list[tuple[int, int]]] = {}
    for word in begins:
        last = word
        while follows[last + 1]:
            last += 1
        row = int(np.searchsorted(first, word, "right")) - 1
        text = data[offsets[row] : ends[last]]
        letter = (text & 0xC0) != 0x80
        start = int(letter[: starts[word] - offsets[row]].sum())
        spans.setdefault(row, []).append((start, start + int(letter[starts[word] - offsets[row] :].sum())))
    long_word = np.concatenate([[0], np.cumsum(ends - starts >= 20)])
    return spans, long_word[first[1:]] > long_word[first[:-1]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: every secret of the whole text as kind, start and end (code points, end exclusive).

    Spans are ordered by start, then kind as in ``KINDS``. Pattern matches always stay; a tagged span is added where it overlaps
    none of them. A null or empty text has no spans. All other columns stay as they are; an existing ``spans`` column is
    replaced. Every row gives one row; an empty table gives an empty result.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger())
    docs = docs.drop("spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            tagged, long_words = _tagged_spans(tagger.value, *text_bytes(batch.column("text")))
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                spans = base_spans(text or "", bool(long_words[row]))
                spans += [("tagged", a, b) for a, b in tagged.get(row, ()) if all(b <= s or e <= a for _, s, e in spans)]
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, spans {SPANS}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; ``n_chars``, if there, follows the new text."""
    found = find_secrets(docs)
    # the text up to each span from the end of what is already cut out; overlapping spans merge into one
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    pieces = F.aggregate(
        "spans", start,
        lambda done, span: F.when(span["end"] <= done["at"], done).otherwise(F.struct(
            F.when(span["start"] < done["at"], done["text"])
            .otherwise(F.concat(done["text"], F.substring("text", done["at"] + 1, span["start"] - done["at"]), F.lit(REPLACEMENT))).alias("text"),
            span["end"].alias("at"),
        )),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))),
    )
    clean = found.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(pieces))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(*docs.columns)


def span_digests(docs: DataFrame) -> DataFrame:
    """Pattern counts of every document, a digest of its pattern matches, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document below ``base_dir``."""
    return span_digests(read_text_table(spark, base_dir, "documents"))
