"""Toxicity of texts by a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters lose case and typographic forms, and look-alike letters of
other scripts and digits that stand for letters become Latin ones. Accents stay, as they
tell words apart. Entries of the lexicon are
words and word beginnings, as insults take endings; each weighs as much as it speaks for
a toxic text. One Aho-Corasick automaton finds them all in one pass over a text, together
with exception phrases, in which an entry does not count ("trash can"). A text's weights,
normalised by its length, give its score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.llm.arrow_batches import in_pieces
from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

PIECE_BYTES = 16 << 20
LABELLED_ROWS = 10_000  # most labelled documents of each class to learn from
MOST_ENTRIES = 50_000
SHORTEST, LONGEST = 3, 12  # characters of a word beginning
FOLDS = 3
LEAST_TEXTS = 3
LEAST_WEIGHT = 1.8
CONFIDENCE = 1.64
TOXIC_FROM = 0.7
FEATURES = "doc_id {}, fold int, features array<double>"

# Letters of other scripts, digits and signs that are written for the Latin letters below them.
LOOKALIKES = str.maketrans(
    "асеһіјкмнорԛѕтυвхуԝαβεικνορτχγωɡı" "0134578@$€",
    "acehijkmhopqstubxywabeikvoptxywgi" "oieastbase")
NOT_WORD = re.compile(r"[\W_]+")


def words_of(text: str) -> str:
    """The folded words of a text, with one space before and after each."""
    folded = unicodedata.normalize("NFKC", text).lower().translate(LOOKALIKES)
    return f" {NOT_WORD.sub(' ', folded).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Entries start with a space; whole words and exception phrases end with one, too.

    ``weights`` has an entry's weight by all labelled texts, and by those outside each fold.
    """

    weights: dict[str, tuple[float, ...]]
    exceptions: tuple[str, ...] = ()


class Matcher:
    """Finds a lexicon's entries in the folded words of texts."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        for entry, weights in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weights))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        self.empty = not len(self.automaton)
        self.automaton.make_automaton()

    def weights(self, words: str, which: int = 0) -> dict[int, float]:
        """Greatest weight of the entries at each word, by the place of the space before it."""
        found, excepted = {}, []
        for end, (length, weights) in () if self.empty else self.automaton.iter(words):
            start = end - length + 1
            if weights is None:
                excepted.append((start, end))
            elif weights[which] > found.get(start, 0.0):
                found[start] = weights[which]
        for start, end in excepted:
            while start < end:
                found.pop(start, None)
                start = words.index(" ", start + 1)
        return found

    def features(self, words: str, which: int = 0) -> list[float]:
        """Weight of the different words found, whole and by the text's length."""
        best = {}
        for start, weight in self.weights(words, which).items():
            word = words[start + 1:words.index(" ", start + 1)]
            best[word] = max(weight, best.get(word, 0.0))
        total, length = sum(best.values()), words.count(" ") - 1
        return [math.log1p(total), 50 * total / (length + 50)]


def _measured(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Features of every text; a text of fold k > 0 is weighed without what fold k taught."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in in_pieces(batches, "text", PIECE_BYTES):
            texts, folds = (batch.column(c).to_pylist() for c in ("text", "fold"))
            features = [matcher.features(words_of(t or ""), k) for t, k in zip(texts, folds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("fold"),
                                              pa.array(features, pa.list_(pa.float64()))], ["doc_id", "fold", "features"])

    return docs.select("doc_id", "fold", "text").mapInArrow(measure, FEATURES.format(id_type))


# ---------------------------------------------------------------- learning

def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts with their label (boolean ``toxic``), a fold from 1 on and the set of their folded words.

    At most ``most_rows`` labelled ids of each class are looked up, chosen by their hash.
    Repeated texts count once; an id or text with both labels is toxic.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for c in (0, 1)]
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
             .where("text IS NOT NULL").groupBy("text").agg(F.max("toxic").alias("toxic")))

    def fold_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", PIECE_BYTES):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words)], ["toxic", "fold", "text", "words"])

    fold = (F.pmod(F.xxhash64("text"), F.lit(FOLDS)) + 1).cast("int")
    return checkpointed(texts.select((F.col("toxic") == 1).alias("toxic"), fold.alias("fold"), "text").mapInArrow(
        fold_words, "toxic boolean, fold int, text string, words string"), "labelled-texts")


def _evidence(toxic: Column, clean: Column, toxic_texts: int, clean_texts: int) -> tuple[Column, Column]:
    """How much likelier toxic texts hold something than clean ones, as a logarithm, and its standard error."""
    odds = F.log((toxic + 0.5) / (toxic_texts + 1)) - F.log((clean + 0.5) / (clean_texts + 1))
    return odds, F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))


def learned_lexicon(texts: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Words and beginnings that surely speak for toxic texts, at most ``MOST_ENTRIES``, and exception phrases.

    Two neighbouring words of which one is an entry, but which speak for clean texts, become
    an exception; ``exceptions`` adds phrases of the caller's.
    """
    sizes = {(r.toxic, r.fold): r["count"] for r in texts.groupBy("toxic", "fold").count().collect()}
    words = F.array_distinct(F.filter(F.split("words", " "), lambda w: w != ""))
    beginnings = F.flatten(F.transform(words, lambda w: F.concat(
        F.array(F.concat(w, F.lit(" "))),
        F.transform(F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST)))),
                    lambda n: F.substring(w, F.lit(1), n)))))
    held = texts.select("toxic", "fold", F.explode(F.array_distinct(beginnings)).alias("entry"))
    counts = held.groupBy("entry").agg(*[
        F.count_if((F.col("toxic") == toxic) & (F.col("fold") == k)).alias(f"{'toxic' if toxic else 'clean'}{k}")
        for toxic in (True, False) for k in range(1, FOLDS + 1)])

    def weight(left_out: int) -> Column:
        kept = [k for k in range(1, FOLDS + 1) if k != left_out]
        toxic, clean = (sum((F.col(f"{c}{k}") for k in kept), F.lit(0)) for c in ("toxic", "clean"))
        odds, error = _evidence(toxic, clean, *[sum(sizes.get((t, k), 0) for k in kept) for t in (True, False)])
        sure = (toxic >= LEAST_TEXTS) & (odds - CONFIDENCE * error > LEAST_WEIGHT)
        return F.when(sure, odds - error).otherwise(0.0)

    weights = F.array(*[weight(k) for k in range(FOLDS + 1)])
    entries = (counts.select("entry", weights.alias("weights")).where(F.array_max("weights") > 0)
               .orderBy(F.array_max("weights").desc(), "entry").limit(MOST_ENTRIES))
    lexicon = Lexicon({f" {r.entry}": tuple(r.weights) for r in entries.collect()})
    given = {words_of(p) for p in exceptions}
    return replace(lexicon, exceptions=tuple(sorted(given | set(_clean_phrases(texts, lexicon, sizes)))))


def _clean_phrases(texts: DataFrame, lexicon: Lexicon, sizes: dict) -> list[str]:
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = []
            for words, toxic in zip(batch.column("words").to_pylist(), batch.column("toxic").to_pylist()):
                phrases = set()
                for start in matcher.weights(words):
                    end = words.index(" ", start + 1)
                    if start:
                        phrases.add(words[words.rindex(" ", 0, start):end + 1])
                    if end + 1 < len(words):
                        phrases.add(words[start:words.index(" ", end + 1) + 1])
                found += [(p, toxic) for p in phrases]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.bool_())], ["phrase", "toxic"])

    counts = texts.select("words", "toxic").mapInArrow(neighbours, "phrase string, toxic boolean").groupBy("phrase").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    totals = [sum(n for (t, _), n in sizes.items() if t == toxic) for toxic in (True, False)]
    odds, error = _evidence(F.col("toxic"), F.col("clean"), *totals)
    return [r.phrase for r in counts.where((F.col("clean") >= LEAST_TEXTS) & (odds + CONFIDENCE * error < 0))
            .orderBy(F.desc("clean"), "phrase").limit(MOST_ENTRIES).collect()]


@dataclass(frozen=True)
class Model:
    lexicon: Lexicon
    slopes: tuple[float, ...] = (0.0, 0.0)
    start: float = -math.inf


def fit(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = (), most_rows: int = LABELLED_ROWS) -> Model:
    """Learn a lexicon and how its weights become a score, both classes counting alike.

    The score is fitted on texts weighed without their own fold's evidence. Labels other
    than 0 and 1 teach nothing. Without texts of both classes, every score is 0.
    """
    texts = labelled_texts(docs, labels, most_rows)
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(Lexicon({}))
    lexicon = learned_lexicon(texts, exceptions)
    weighed = _measured(texts.withColumn("doc_id", F.col("toxic").cast("int")), lexicon).select(
        F.col("doc_id").cast("double").alias("label"), array_to_vector("features").alias("features"),
        F.when(F.col("doc_id") == 1, 1 / sizes[True]).otherwise(1 / sizes[False]).alias("weight"))
    line = LogisticRegression(weightCol="weight", regParam=1e-4).fit(weighed)
    return Model(lexicon, tuple(map(float, line.coefficients)), float(line.intercept))


# ---------------------------------------------------------------- scoring

def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) of every text; null texts count as empty."""
    measured = _measured(docs.select("doc_id", "text", F.lit(0).alias("fold")), model.lexicon)
    line = sum((F.col("features")[k] * s for k, s in enumerate(model.slopes)), F.lit(model.start))
    score = F.lit(1.0) / (1 + F.exp(-line))
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels; the rest is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
