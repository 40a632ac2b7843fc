"""Tell the language of texts by the nearest of several centroids per language.

Texts become vectors of hashed byte triplets, weighted by TF-IDF and scaled to length
one. Each language's training vectors are clustered, as one language may hold unlike
kinds of text, and a text gets the language of the centroid with the highest cosine.
Texts whose cosine is too low for their size are rejected. How low that is comes from
texts kept from training: in a known language they should stay, and where their own
language is left out they should go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlayer.llm.arrow_batches import in_pieces
from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

FEATURES = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 1500
ROUNDS = 10
SIZES = FEATURES.bit_length()  # classes of texts by how many triplets they hold, each up to twice the last
LOST_SHARE = 0.002  # of the texts in a known language
FEW_TEXTS = 20
BLOCK_BYTES = 1 << 20
UNDETERMINED = "und"
# ASCII characters other than letters count as spaces.
ONLY_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]   # of each centroid
    centroids: np.ndarray  # centroids x features, of length one
    idf: np.ndarray
    reject_below: np.ndarray  # cosine, for each centroid and size class


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


def triplet_counts(texts: list[str]) -> np.ndarray:
    """Texts x features: how often each hashed byte triplet of the lower-cased words occurs."""
    counts = np.empty((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        words = (text or "").lower().encode().translate(ONLY_LETTERS).split()
        letters = np.frombuffer(b" ".join([b"", *words, b" "]), np.uint8).astype(np.uint32)
        grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        grams *= np.uint32(2654435761)
        counts[row] = np.bincount(grams >> 20, minlength=FEATURES)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def size_classes(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + np.count_nonzero(counts, axis=1)).astype(int)


def beginnings(text: str) -> list[str]:
    """The text and shorter beginnings of it, as texts of every size are to be judged."""
    return [text[:n] for n in (16 << k for k in range(8)) if n < len(text)] + [text]


def clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of length one by k-means on cosine.

    The first is the mean; each next one starts at the vector worst served so far.
    """
    centroids = vectors.mean(axis=0, keepdims=True)
    for _ in range(k - 1):
        worst = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[worst]])
    for _ in range(ROUNDS):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([vectors[own == c].mean(axis=0) if (own == c).any() else centroids[c]
                               for c in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def thresholds(scores: pd.DataFrame, language: str) -> np.ndarray:
    """For each size class, the cosine below which a text is not in the language it is nearest to.

    It lies between the texts in that language and those in others, and below the
    former where the two overlap. The fewer texts tell, the lower it is.
    """
    own, low = scores[scores["lang"] == language], np.zeros(SIZES)
    for size in range(SIZES):
        here = own[own["size"] == size]
        known, foreign = here["score"][here["known"]], here["score"][~here["known"]]
        if len(known):
            least = np.quantile(known, LOST_SHARE) * len(known) / (len(known) + FEW_TEXTS)
            low[size] = min(least, (least + np.quantile(foreign, 0.99)) / 2) if len(foreign) else least / 2
        if size and len(known) < FEW_TEXTS:
            low[size] = max(low[size - 1:size + 1])
    return low


def stacked(centroids: pd.Series) -> np.ndarray:
    return np.array(centroids.tolist(), np.float32).reshape(-1, FEATURES)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; those without either do not count.

    About ``per_language`` different texts of each language are used, drawn by a hash of the
    text, so that memory does not grow with the corpus. Copies count once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = usable.groupBy("lang").agg((per_language / F.approx_count_distinct(F.xxhash64("text"))).alias("rate"))
    drawn = F.xxhash64("text") / 2.0 ** 64 + 0.5
    sample = checkpointed(usable.join(rates, "lang").where(drawn < F.col("rate")).select("lang", "text").distinct().select(
        "lang", "text", (F.crc32(F.col("text").cast("binary")) % 4 == 0).alias("held_out")), "language-sample")

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(FEATURES)
        for start in range(0, len(group), 500):
            held += (triplet_counts(group["text"].iloc[start:start + 500].tolist()) > 0).sum(axis=0)
        return pd.DataFrame({"texts": [len(group)], "held": [held]})

    held = sample.groupBy("lang").applyInPandas(frequencies, "texts long, held array<double>").toPandas()
    idf = np.log((1 + held["texts"].sum()) / (1 + np.sum(held["held"].tolist(), axis=0))).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = weighted(triplet_counts(group["text"].tolist()), idf)
        found = [(trial, c) for trial, rows in ((False, vectors), (True, vectors[~group["held_out"].to_numpy()]))
                 if len(rows) for c in clustered(rows, min(CENTROIDS, len(rows)))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "trial": [t for t, _ in found], "centroid": [c for _, c in found]})

    rows = (sample.groupBy("lang").applyInPandas(centroids, "lang string, trial boolean, centroid array<float>")
            .toPandas().sort_values("lang", kind="stable"))
    rows["trial"] = rows["trial"].astype(bool)
    trial, rows = rows[rows["trial"]], rows[~rows["trial"]]
    tried, languages = stacked(trial["centroid"]), trial["lang"].to_numpy()

    def score(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text held out, against its own language and as if that had not been learnt."""
        for group in groups:
            for start in range(0, len(group), 50):
                texts = [(lang, t) for lang, text in zip(group["lang"][start:start + 50], group["text"][start:start + 50])
                         for t in beginnings(text) if has_letter(t)]
                if not texts:
                    continue
                counts = triplet_counts([t for _, t in texts])
                near, own = weighted(counts, idf) @ tried.T, np.array([lang for lang, _ in texts], object)[:, None] == languages
                for known, those in ((True, own), (False, ~own)):
                    cosines = np.where(those, near, -1)
                    told = those.any(axis=1)
                    yield pd.DataFrame({"lang": languages[cosines.argmax(axis=1)], "known": known, "size": size_classes(counts),
                                        "score": cosines.max(axis=1).astype(float)})[told]

    scores = pd.DataFrame({"lang": [], "known": [], "size": [], "score": []})
    if len(tried):
        scores = sample.where("held_out").select("lang", "text").mapInPandas(
            score, "lang string, known boolean, size int, score double").toPandas()
    scores["known"] = scores["known"].astype(bool)
    low = {lang: thresholds(scores, lang) for lang in rows["lang"].unique()}
    return LanguageModel(rows["lang"].tolist(), stacked(rows["centroid"]), idf,
                         np.array([low[lang] for lang in rows["lang"]]).reshape(-1, SIZES))


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Texts that are null or have no letter are ``und``, with score 0, and rejected. Only
    the text counts. All rows stay; the three columns replace others of these names.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "rejected": T.BooleanType()}
    kept = docs.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            texts = batch.column("text").to_pylist()
            readable = np.array([has_letter(t) for t in texts]) & bool(model.languages)
            best, score, low = np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts))
            for rows in np.array_split(np.flatnonzero(readable), len(texts) // 500 + 1):
                if len(rows):
                    counts = triplet_counts([texts[r] for r in rows])
                    near = weighted(counts, model.idf) @ model.centroids.T
                    best[rows], score[rows] = near.argmax(axis=1), near.max(axis=1).clip(0, 1)
                    low[rows] = model.reject_below[best[rows], size_classes(counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(score < low)],
                names=[*batch.schema.names, *added])

    schema = T.StructType([*kept.schema.fields, *[T.StructField(n, k) for n, k in added.items()]])
    return kept.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by checksum of its id, is kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language, score and rejection of every document, learnt from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return predicted(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model).drop("text")
