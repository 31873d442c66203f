"""The manifest against a plain computation of the same trees, on small tables built here."""

from hashlib import sha256

import pytest

from revspark.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, arrived string, tree string, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes):
    """The root of some nodes and, for each, its siblings before and after it on every level."""
    paths, level = [[] for _ in nodes], [(node, [k]) for k, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[k : k + 3] for k in range(0, len(level), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for node in below:
                    paths[node].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        level = [(digest("".join(d for d, _ in run)), [k for _, below in run for k in below]) for run in runs]
    return level[0][0], paths


def expected(rows):
    trees = {}
    for doc_id, source, lang, n_chars, text, arrived, *_ in rows:
        entry = leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, arrived), doc_id
        trees.setdefault(source, []).append(((doc_id is not None, doc_id or 0, entry[0]), entry))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    entries = [[entry for _, entry in sorted(trees[s])] for s in sources]
    climbed = [climb([entry[0] for entry in tree]) for tree in entries]
    root, tops = climb([top for top, _ in climbed])
    for tree, (subroot, paths), top in zip(entries, climbed, tops):
        for (own, node, doc_id), path in zip(tree, paths):
            for before, after in path + top:
                node = digest(before + node + after)
            yield doc_id, own, subroot, root, digest("".join(b + a for b, a in path + top)), node, node == root


@pytest.mark.parametrize("levels", [2, merkle.LEVELS])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.RUN**levels)
    sizes = {"a": 200, "b": 1, "": 3, "é": 28, None: 4, **{f"s{k}": 1 + k % 9 for k in range(12)}}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            text = f"line {number}\nend" if number % 5 else None
            arrived = text and (text.replace("\n", "") if number % 2 else text)
            rows.append((number % 1009, source, "en" if number % 3 else None, number, text, arrived, "own", "own"))
    rows += [rows[0], rows[0], (None, "a", None, None, "", "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.verified(merkle.manifest(docs, "arrived")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)
    assert {row.verified for row in found} == {True, False}


def test_lone_leaf_and_empty_table(spark):
    rows = [(5, "a", "en", 2, "ab", "ab", None, None)]
    (only,) = merkle.verified(merkle.manifest(spark.createDataFrame(rows, SCHEMA))).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest("")
    assert merkle.verified(merkle.manifest(spark.createDataFrame([], SCHEMA))).collect() == []
