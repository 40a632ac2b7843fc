"""Toxicity scores on texts made up for the tests, insults and their disguises included."""

from __future__ import annotations

import random

import pytest

from martlayer.llm import toxicity
from martlayer.llm.toxicity import Lexicon, Matcher, words_of

CALM = "river stone cloud bird tree house green water light morning trash can of the and".split()
RUDE = ["gronk", "gronker", "gronkste", "blarg", "trash"]


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for k in range(900):
        words = [draw.choice(CALM[:10] + CALM[12:]) for _ in range(draw.randint(20, 80))]
        if k % 3 == 0:
            for _ in range(3):
                words.insert(draw.randint(0, len(words)), draw.choice(RUDE) + draw.choice(["", "", "!"]))
        elif k % 60 == 1:
            words += ["trash", "can"]
        rows.append((k, " ".join(words), "x", 1))
        labels.append((k, int(k % 3 == 0)))
    odd = [(900, None), (901, ""), (902, "12 34 !!"), (903, "a gr0nk and BLАRG of a ｇronkeru"), (904, "river stone " * 50_000),
           (905, "the trash can of the house"), (905, "the trash can of the house"), (None, "blarg gronk trash")]
    docs = spark.createDataFrame(rows + [(k, t, "x", 1) for k, t in odd], "doc_id long, text string, words string, fold int")
    return docs, spark.createDataFrame(labels + [(5000, 1), (901, None), (0, 1)], "doc_id long, toxic int")


def test_scores_of_unseen_and_odd_texts(tables):
    docs, labels = tables
    model = toxicity.fit(docs, labels.where("doc_id % 5 != 0 OR doc_id >= 900"))
    assert " trash can " in model.lexicon.exceptions
    found = [(r.doc_id, r.score, r.predicted) for r in toxicity.scored(docs, model).collect()]
    assert len(found) == 908 and all(0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in found)
    unseen = {k: p for k, _, p in found if k is not None and k < 900 and k % 5 == 0}
    assert sum(p == (k % 3 == 0) for k, p in unseen.items()) >= 0.98 * len(unseen)
    odd = {k: p for k, _, p in found if k is None or k >= 900}
    assert odd == {900: 0, 901: 0, 902: 0, 903: 1, 904: 0, 905: 0, None: 1}


def test_nothing_to_learn_from_scores_zero(tables):
    docs, labels = tables
    for taught in (labels.limit(0), labels.where("toxic = 0")):
        scores = toxicity.scored(docs, toxicity.fit(docs, taught)).select("score", "predicted").distinct().collect()
        assert [tuple(r) for r in scores] == [(0.0, 0)]
    assert toxicity.scored(docs.limit(0), toxicity.Model(Lexicon({}))).count() == 0


def test_matches_are_those_of_a_plain_search():
    lexicon = Lexicon({" gron": (2.0,), " gronk ": (3.0,), " blarg": (1.0,), " an": (0.5,)}, (" can gronk ", " blarg blarg "))
    draw, matcher = random.Random(4), Matcher(lexicon)
    for _ in range(300):
        words = words_of(" ".join(draw.choice(["gronk", "Gronks", "can", "blarg", "an", "x"]) for _ in range(draw.randint(0, 12))))
        starts = [k for k in range(len(words) - 1) if words[k] == " "]
        excepted = {s for p in lexicon.exceptions for k in starts if words.startswith(p, k) for s in starts if k <= s < k + len(p) - 1}
        expected = {s: max(w[0] for e, w in lexicon.weights.items() if words.startswith(e, s)) for s in starts
                    if s not in excepted and any(words.startswith(e, s) for e in lexicon.weights)}
        assert matcher.weights(words) == expected
