"""A notice shared by many documents in different surroundings, made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from martlayer.llm import repeated_passages


def _documents(count: int, seed: int) -> list[bytes]:
    draw = random.Random(seed)
    notice = "".join(draw.choice("abcdefgh ") for _ in range(90))
    own = ["".join(draw.choice("ijklmnop ") for _ in range(70)) for _ in range(2 * count)]
    # Every fifth text cuts the notice short, so that stretches differ in what they repeat.
    return [(own[k] + (notice if k % 5 else notice[k % 30:75]) + own[count + k]).encode() for k in range(count)]


def _frame(spark, texts: list[bytes]):
    return spark.createDataFrame([(k, t.decode()) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("bin_names", [1 << 20, 200])
def test_shared_notice_goes_from_every_document(spark, monkeypatch, bin_names):
    monkeypatch.setattr(repeated_passages, "BIN_NAMES", bin_names)
    length, texts = 40, _documents(150, 3)
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(_frame(spark, texts), length).collect()}
    for k, text in enumerate(texts):
        gone = {q for p in range(len(text) - length + 1) if seen[text[p:p + length]] > 1 for q in range(p, p + length)}
        assert gone and found[k] == bytes(b for q, b in enumerate(text) if q not in gone)


def test_first_and_repeated_names():
    np = repeated_passages.np
    again, first = repeated_passages.repeated(np.array([5, 7, 5, 9, 5], np.uint64))
    assert again.tolist() == [True, False, True, False, True] and first.tolist() == [True, True, False, True, False]
