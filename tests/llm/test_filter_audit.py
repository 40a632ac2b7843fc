"""The filter audit against filters that are really applied in turn, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from martlayer.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, failed int"
LABELS = "doc_id long, quality int, toxic int"


def test_bits_are_counted():
    words = np.random.default_rng(3).integers(0, 2 ** 32, 1001, np.uint32)
    for n in (0, 1, 2, 3, 4, 1001):
        assert filter_audit.bit_counts(words[:n]).tolist() == [sum(int(w) >> b & 1 for w in words[:n]) for b in range(32)]


def test_every_order_of_the_filters(spark):
    draw = random.Random(5)
    words = ["sun", "moon", "Tree", "ÉTÉ", "river,", "ICE", "50%", "日本", "of", "the"] + [f"w{k}" for k in range(150)]
    texts = [" ".join(draw.choice(words[draw.choice([0, 8]):draw.choice([8, 60, 160])] or words) for _ in range(draw.randint(0, 130)))
             for _ in range(120)]
    texts += [None, "", "", "\t\n", texts[0], texts[0], texts[1]]
    rows = [(k, t, [None, "", "a", "b"][draw.randint(0, 3)]) for k, t in enumerate(texts)]
    draw.shuffle(rows)
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, len(texts), 2)]
    marks = {k: (q == 1, t == 1) for k, q, t in labels}
    labels.append((0, 0, 0))  # a repeated id: any 1 counts
    failed = {}
    for k, text, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": any((t or "") == text and j < k for j, t, _ in rows)}
        failed[k] = {f for f, fail in fails.items() if fail}
    assert {f for fails in failed.values() for f in fails} == set("ABCDE")
    expected, total = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        for order in permutations("ABCDE"):
            kept, gone = [r[0] for r in rows if (r[2] or "") == part], []
            everything = list(kept)
            for step, name in enumerate(order, 1):
                out = [k for k in kept if name in failed[k]]
                kept = [k for k in kept if name not in failed[k]]
                expected[part, "".join(order), step] = (
                    len(kept), len(out), sum(name in failed[k] for k in gone), sum(failed[k] == {name} for k in everything),
                    *[sum(marks.get(k, (False, False))[label] for k in out) for label in (0, 1)])
                gone += out
                total[part, name] += len(out)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    judged = filter_audit.judged_documents(docs, spark.createDataFrame(labels, LABELS))
    audit = filter_audit.every_order(filter_audit.subset_survivors(judged)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in audit} == expected
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in audit)
    none = filter_audit.judged_documents(docs.limit(0), spark.createDataFrame(labels, LABELS))
    assert filter_audit.every_order(filter_audit.subset_survivors(none)).count() == 0


def test_documents_without_id_or_with_one_id(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (3, "a", "s"), (3, "a", "s"), (4, "a", "s")],
                                 "doc_id long, text string, source string")
    judged = filter_audit.judged_documents(docs, spark.createDataFrame([], LABELS))
    repeats = Counter((r.doc_id, r.failed >> 4) for r in judged.collect())
    assert repeats == {(None, 0): 2, (3, 0): 2, (4, 1): 1}
