"""Byte-pair encoding and decoding of whole texts, with work shared between words that begin alike.

The distinct words of a batch are inserted into a trie. A depth-first walk carries, for every prefix, the last token of
its encoding: a suffix of the prefix is that token if it may follow the last token of what stands before it, and only
one suffix can. A prefix that many words share is therefore encoded once, and a word's tokens are read off by stepping
back from its end. Encoded words are remembered between the batches of a Python worker.

The vocabulary comes from a tokenizer file whose pre-tokenizer is a word pattern followed by a byte-level mapping. The
file is read once where the query is planned and sent to the tasks.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revspark.llm.tables import chunks, read_text_table

#: Runs of text between spaces that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_loaded: dict[int, Codec] = {}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in printable}
    return [letters.get(b) or chr(0x100 + sum(x not in letters for x in range(b))) for b in range(256)]


class Codec:
    """Encodes and decodes texts with the vocabulary of one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model = told["model"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        split = next(p for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        if any(c.isspace() for token in self.special for c in token):
            raise ValueError("special tokens with white space are not supported")
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Whether a run of plain letters always is one word, in lower case.
        letters = string.ascii_letters
        self.plain = self.normalizer.normalize_str(letters) == letters.lower() and self.pattern.findall(letters.lower()) == [letters.lower()]
        self.plain = self.plain and not any(token.isalpha() for token in self.special)
        self.end = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        vocab: dict[str, int] = model["vocab"]
        names = vocab | self.special
        tokens = [""] * (max(names.values()) + 1)
        for token, number in names.items():
            tokens[number] = token
        self.tokens = pa.array(tokens)
        #: Merge ranks by pair of ids, and by token the rank at which it forms (-1: a single symbol) and its two parts.
        self.ranks: dict[tuple[int, int], int] = {}
        self.formed = [-1] * len(tokens)
        self.parts = [(k, k) for k in range(len(tokens))]
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.ranks[pair] = rank
            if self.formed[whole] < 0:
                self.formed[whole], self.parts[whole] = rank, pair
        #: Tokens that their own text encodes to; others never occur.
        self.vocab = {t: k for t, k in vocab.items() if self.formed[k] < 0 or self._may_follow(*self.parts[k], self.formed[k])}
        self.suffixes = {t[k:] for t in self.vocab for k in range(len(t))}
        self.follows: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start with no remembered words."""
        self.pieces: dict[str, int] = {}
        self.codes: dict[str, int] = {}
        #: The ids of all remembered words in a row, and where those of each word start.
        self.flat, self.starts = array("i"), array("q", [0])

    def _remember(self, ids: list[int]) -> int:
        self.flat.extend(ids)
        self.starts.append(len(self.flat))
        return len(self.starts) - 2

    def _may_follow(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether two neighbouring tokens stay apart when their symbols are merged by rank.

        The merges of both are undone from the latest back; at each stage the two parts at the border must not merge
        before one of them is used up. ``before`` is the rank at which the pair itself is allowed to merge.
        """
        used_left = used_right = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank != before and rank < used_left and rank <= used_right:
                return False
            if self.formed[left] < 0 and self.formed[right] < 0:
                return True
            if self.formed[left] > self.formed[right]:
                used_left, left = self.formed[left], self.parts[left][1]
            else:
                used_right, right = self.formed[right], self.parts[right][0]

    def _last_token(self, prefix: str, suffix: str, lasts: list[int]) -> int:
        """The last token of ``prefix + suffix``; ``lasts`` has that of each shorter prefix."""
        for start in range(len(prefix) - 1, -1, -1):
            text = prefix[start:] + suffix
            if text not in self.suffixes:
                break
            token = self.vocab.get(text)
            if token is not None:
                if not start:
                    return token
                pair = lasts[start], token
                known = self.follows.get(pair)
                if known is None:
                    known = self.follows[pair] = self._may_follow(*pair)
                if known:
                    return token
        raise ValueError(f"the vocabulary has no token for the end of {prefix!r}")

    def _encode_words(self, words: set[str]) -> None:
        """Encode new words by a depth-first walk over their trie.

        The trie is held as the sorted words: each leaves the path of the word before it where the two stop being alike, and
        the last tokens of the prefixes up to there are kept.
        """
        lengths, path, lasts = self.lengths, "", [-1]
        for letters, word in sorted((word.encode().decode("latin-1").translate(self.letters), word) for word in words):
            shared = 0
            for old, new in zip(path, letters):
                if old != new:
                    break
                shared += 1
            del lasts[shared + 1 :]
            for size in range(len(lasts), len(letters)):
                lasts.append(self._last_token(letters[:size], "", lasts))
            path = letters
            ids, at, token = [], len(letters), self._last_token(letters, self.end, lasts)
            while at:
                ids.append(token)
                at -= lengths[token]
                token = lasts[at]
            self.pieces[word] = self._remember(ids[::-1])

    @cached_property
    def lengths(self) -> list[int]:
        """Bytes of text that each token stands for."""
        return [len(t.removesuffix(self.end) if self.end else t) for t in self.tokens.to_pylist()]

    def learn(self, runs: set[str]) -> None:
        """Encode new runs of text between spaces. A run is one or more words, or holds strings of special tokens."""
        split: dict[str, list[str]] = {}
        for run in runs:
            if self.plain and run.isascii() and run.isalpha():
                split[run] = [run.lower()]
                continue
            parts = self.special_pattern.split(run) if self.special_pattern else [run]
            split[run] = [
                w for k, part in enumerate(parts)
                for w in ([part] if k % 2 else self.pattern.findall(self.normalizer.normalize_str(part)) if part else ())
            ]
        for token, number in self.special.items():
            self.pieces.setdefault(token, -1 - number)
        if new := set().union(*split.values()) - self.pieces.keys():
            self._encode_words(new)
        for run, words in split.items():
            codes = [self.pieces[w] for w in words]
            if len(codes) == 1 and codes[0] >= 0:
                self.codes[run] = codes[0]
            else:
                self.codes[run] = self._remember([i for c in codes for i in ((-1 - c,) if c < 0 else self.flat[self.starts[c] : self.starts[c + 1]])])

    def encode(self, texts: list[str]) -> pa.Array:
        """The token ids of each text."""
        found = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.codes) > REMEMBERED_WORDS:
            self.forget()
        if new := set().union(*found) - self.codes.keys():
            self.learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(found)), np.int64)
        starts = np.array(self.starts)
        sizes = np.diff(starts)[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[:-1][codes] - ends[:-1], sizes) + np.arange(ends[-1])
        offsets = ends[np.concatenate([[0], np.cumsum([len(runs) for runs in found], dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.array(self.flat)[at], pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The token strings of each list of ids, joined by spaces, special tokens included."""
        strings = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(strings, " ")


def _codec(definition: str) -> Codec:
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = Codec(definition)
    return _loaded[key]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text and the text that they decode to: ``doc_id``, ``ids``, ``decoded``.

    ``docs`` has ``doc_id`` and ``text``; more columns are ignored. ``tokenizer`` is the JSON text of a tokenizer file. A null
    or empty text has no tokens and decodes to the empty text. Every row gives one row, repeated rows and null ids
    included; an empty table gives an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in chunks(batches, "text"):
            ids = codec.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), ids, codec.decode(ids)], names=["doc_id", "ids", "decoded"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded text."""
    return encode_documents(docs, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document below ``base_dir``."""
    return token_digests(read_text_table(spark, base_dir, "documents"), read_tokenizer())
