"""Fingerprints against a plain count of triplets, on texts made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from martlayer.llm import fingerprints as fp

WORDS = "sun moon tree river stone cloud bird été 日本 of the and".split()


def plain_digest(text: str | None) -> str:
    """Length byte and quartiles, counted triplet by triplet."""
    data, counts = (text or "").encode(), [0] * fp.BUCKETS
    for salt, (a, b, c) in enumerate(fp.TRIPLETS, 1):
        for k in range(len(data) - c):
            gram = (data[k + a] << 16 | data[k + b] << 8 | data[k + c]) + (salt << 24)
            counts[(gram * 2654435761 & 0xFFFFFFFF) >> 32 - int(math.log2(fp.BUCKETS))] += 1
    cuts = [sorted(counts)[fp.BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    bits = "".join(f"{sum(n > cut for cut in cuts):02b}" for n in counts)
    return bytes([min(int(math.log1p(len(data)) / math.log(1.1)), 255)]).hex() + f"{int(bits, 2):0{fp.BUCKETS // 2}x}"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(8)
    made = [" ".join(draw.choice(WORDS) for _ in range(n)) for n in (1, 3, 40, 400, 401)]
    return [None, "", "a", "abcde", *made, made[3], made[3] + " end", "x" * 200_000]


def test_digests_are_those_of_a_plain_count(spark, texts):
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    found = {r.doc_id: r.fingerprint for r in fp.with_fingerprint(docs).collect()}
    assert found == {k: plain_digest(t) for k, t in enumerate(texts)}
    assert found[0] == found[1] and found[7] == found[9] != found[10]
    assert fp.with_fingerprint(docs.limit(0)).count() == 0


def test_likeness_is_bounded_and_falls_with_edits(spark, texts):
    same, near, far = (fp.digests([t])[0] for t in (texts[7], texts[10], "x" * 200_000))
    pairs = spark.createDataFrame([(0, same, same), (1, same, near), (2, near, same), (3, same, far), (4, same, None)],
                                  "k int, a string, b string")
    found = {r.k: r.near for r in pairs.select("k", fp.likeness("a", "b").alias("near")).collect()}
    assert found[0] == 1 and found[1] == found[2] and 1 > found[1] > 0.8 > found[3] >= 0
    assert found[4] is None
