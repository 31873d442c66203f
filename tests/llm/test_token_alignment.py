"""Aligned tokens against a plain walk over both sides, on small tables built here."""

import collections
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revspark.llm import token_alignment
from revspark.llm.bpe import byte_letters

SCHEMA = "doc_id long, text string, batch string, n_a string"
TEXTS = [
    "The cat sat.", "the  cat\n\nsat\ton 12345 mats", "Grüße, señor — ça va? 東京 🙂🙂", "ab" * 300, "x" * 5000, "<|endoftext|> <s> </s> <unk>",
    None, "", " ", "  \n ", "▁odd▁", "nul\x00byte", "́e ​", "word " * 2000, "The cat sat.", "TheCatSatOnTheMat" * 40,
]


def plain_groups(text, a, b):
    """Groups of ids on both sides, found by walking along the bytes of the text."""
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)] if text else []
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (left, right) if text):
        return []
    groups, ends, at = [], [0, 0], [0, 0]
    while at[0] < len(left):
        own = [], []
        while not own[0] or ends[0] != ends[1]:
            k = int(ends[1] < ends[0])
            number, covered = (left, right)[k][at[k]]
            own[k].append(number)
            ends[k] += len(covered)
            at[k] += 1
        groups.append(own)
    return groups


def test_alignment_equals_plain_walk(spark):
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    groups = [plain_groups(text or "", a, b) for text in TEXTS]
    links = [[(x, y) for left, right in own for x in left for y in right] for own in groups]
    counts = collections.Counter(pair for own in links for pair in set(own))
    highest = collections.Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    expected = [
        (
            k, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(linked),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own),
            sum(counts[pair] == highest[pair[0]] for pair in linked), sum(counts[pair] for pair in linked),
        )
        for k, (own, linked) in enumerate(zip(groups, links))
    ]
    docs = spark.createDataFrame([(k, text, "own", "own") for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)
    aligned = token_alignment.align_documents(docs, *token_alignment.read_tokenizers())
    found = token_alignment.with_pair_counts(aligned, b.get_piece_size())
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == expected


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_tables_without_tokens(spark, rows):
    aligned = token_alignment.align_documents(spark.createDataFrame(rows, SCHEMA), *token_alignment.read_tokenizers())
    found = token_alignment.with_pair_counts(aligned, 32_000).collect()
    assert [(row.doc_id, row.n_links, row.groups, row.count_sum) for row in found] == [(None, 0, "", 0)] * len(rows)
