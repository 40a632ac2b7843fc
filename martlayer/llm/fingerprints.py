"""Short fingerprints of texts that stay close when a text is edited.

Hashed byte triplets are counted in buckets. For each bucket the fingerprint keeps the
quartile its count falls in, so two bits, and the text's length on a log scale. Two
fingerprints are compared bucket by bucket, which needs neither text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlayer.llm.arrow_batches import in_pieces

BUCKETS = 512
BLOCK_BYTES = 1 << 20
# Places of a triplet's bytes in a window of five.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
# Mean difference of two quartiles drawn at random: two such fingerprints have likeness 0.
UNRELATED = 1.25
LENGTH_WEIGHT = BUCKETS / 64


def bucket_counts(texts: list[bytes]) -> np.ndarray:
    """Texts x buckets: hashed triplets of every window of the whole texts."""
    letters = np.frombuffer(b"".join([*texts, b"\0" * 4]), np.uint8).astype(np.uint32)
    size = len(letters) - 4
    ends = np.cumsum([len(t) for t in texts])
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for salt, (a, b, c) in enumerate(TRIPLETS, 1):
        grams = letters[a:a + size] << 16 | letters[b:b + size] << 8 | letters[c:c + size]
        hashed = (grams + np.uint32(salt << 24)) * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        for row, (text, end) in enumerate(zip(texts, ends)):
            counts[row] += np.bincount(hashed[end - len(text):max(end - c, end - len(text))], minlength=BUCKETS)
    return counts


def digests(texts: list[str | None]) -> list[str]:
    """Fingerprints in hexadecimal: a byte for the length, then the quartiles."""
    coded = [(t or "").encode() for t in texts]
    counts = bucket_counts(coded)
    cuts = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    quartiles = (counts[:, :, None] > cuts[:, None, :]).sum(axis=2, dtype=np.uint8)
    bits = np.unpackbits(quartiles[:, :, None], axis=2)[:, :, 6:].reshape(len(texts), -1)
    length = np.minimum(np.log1p([len(c) for c in coded]) / np.log(1.1), 255).astype(np.uint8)
    return [row.tobytes().hex() for row in np.hstack([length[:, None], np.packbits(bits, axis=1)])]


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of the whole text in column ``text``, as column ``name``.

    Null counts as empty. All rows and other columns stay; a column ``name`` is replaced.
    """
    kept = df.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text, BLOCK_BYTES):
            found = digests(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, name])

    return kept.mapInArrow(add, T.StructType([*kept.schema.fields, T.StructField(name, T.StringType())]))


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal fingerprints, about 0 for those of unrelated texts; null where one is missing."""
    both = left.notna() & right.notna()
    if not both.any():
        return pd.Series(np.nan, left.index)
    a, b = (np.frombuffer(bytes.fromhex("".join(x[both])), np.uint8).reshape(both.sum(), -1) for x in (left, right))

    def quartiles(rows: np.ndarray) -> np.ndarray:
        return np.stack([rows[:, 1:] >> s & 3 for s in (6, 4, 2, 0)]).astype(np.int8)

    apart = np.abs(quartiles(a) - quartiles(b)).sum(axis=(0, 2), dtype=np.int64)
    apart = apart + LENGTH_WEIGHT * np.maximum(np.abs(a[:, 0].astype(int) - b[:, 0]) - 1, 0)
    result = pd.Series(np.nan, left.index)
    result[both] = np.clip(1 - apart / (UNRELATED * BUCKETS), 0, 1)
    return result
