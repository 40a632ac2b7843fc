"""The dataset manifest against a plain tree, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from martlayer.llm import manifest

TYPE = "doc_id long, source string, lang string, n_chars long, text string, tree string, item int, received string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, what stands left and right of it on every level."""
    paths, leaves = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                beside = "".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])
                for own in leaves[k]:
                    paths[own].append(beside)
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
        leaves = [[own for k in run for own in leaves[k]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_is_that_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "NODES", 3 ** levels)
    sources = ["a"] * 260 + ["B"] * 4 + [None, None, "", "é", "same", "same"]
    rows = [(k * 7, s, "en" if k % 3 else None, k, [f"text\n{k}", "", None, "été\n日本"][k % 4]) for k, s in enumerate(sources)]
    rows[-1] = rows[-2]  # a repeated row
    received = [None if r[4] is None else r[4].replace("\n", "") if k % 2 else r[4] for k, r in enumerate(rows)]
    received[-1] = received[-2]
    docs = spark.createDataFrame([(*r, "x", 1, t) for r, t in zip(rows, received)], TYPE).repartition(5)
    by_source = {}
    for row, text in zip(rows, received):
        by_source.setdefault(row[1], []).append((row, text))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r, r[4]) for r, _ in by_source[s]]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    expected = []
    for source, above in zip(names, upper):
        for (row, text), path in zip(by_source[source], trees[source][1]):
            node = leaf(row, text)
            for left, right in path + above:
                node = sha(left + node + right)
            beside = "".join(a + b for a, b in path + above)
            expected.append((row[0], leaf(row, row[4]), trees[source][0], root, sha(beside), node, node == root))
    found = [tuple(r) for r in manifest.manifest(docs, "received").collect()]
    assert sorted(found) == sorted(expected)
    assert {r[-1] for r in found} == {True, False}


def test_single_and_missing_documents(spark):
    one = spark.createDataFrame([(None, None, None, None, None, None, None, None)], TYPE)
    row = manifest.manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("-----")
    assert row.verified and row.proof_sha256 == sha("")
    assert manifest.manifest(one.where(F.lit(False))).count() == 0
