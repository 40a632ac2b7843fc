"""What each of five quality filters removes, in every order in which they could be applied.

A document that fails some filters survives a subset of them if it fails none of that
subset. Its survival word has one bit for each of the 32 subsets. Adding up the words'
bits over the documents tells how many survive each subset, and from these 32 counts
follows every step of every order. Tasks add up the words of their rows with carry-save
adders: three words become one of sums and one of carries, all bits at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
WORD = r"[^\x20\x09-\x0D]+"
# For each set of failed filters, the word of the subsets that survive.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
# Every step of every order: the filters before it and its own, as bits.
STEPS = json.dumps([
    {"filter_order": "".join(order), "step": k + 1, "own": 1 << FILTERS.index(name),
     "earlier": sum(1 << FILTERS.index(n) for n in order[:k])}
    for order in permutations(FILTERS) for k, name in enumerate(order)])
STEP_TYPE = "array<struct<filter_order:string,step:int,own:int,earlier:int>>"


def text_failures(text: Column) -> list[Column]:
    """Whether a text has under 50 words, too few different ones, too many capitals, or odd symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts, weight = np.zeros(32, np.int64), 0
    while words.size:
        carries = [words[:0]]
        while words.size > 2:
            a, b, c = words[:words.size // 3 * 3].reshape(3, -1)
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[words.size // 3 * 3:]])
        for word in words:
            counts += (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64) << weight
        words, weight = np.concatenate(carries), weight + 1
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset per part of a batch: all, good and toxic documents."""
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        part = parts.indices.to_numpy()
        by_part = np.argsort(part, kind="stable")
        words = SURVIVAL_WORDS[batch.column("failed").to_numpy()][by_part]
        good, toxic = (batch.column(c).to_numpy(zero_copy_only=False)[by_part] for c in ("good", "toxic"))
        ends = np.cumsum(np.bincount(part, minlength=len(parts.dictionary)))
        for name, start, end in zip(parts.dictionary, [0, *ends], ends):
            own = words[start:end]
            counts = [bit_counts(own), bit_counts(own[good[start:end]]), bit_counts(own[toxic[start:end]])]
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * SUBSETS), pa.array(range(SUBSETS), pa.int32()),
                                              *map(pa.array, counts)], ["part", "subset", "docs", "good", "toxic"])


def subset_survivors(judged: DataFrame) -> DataFrame:
    """Per part an array ``alive`` of 32 counts (docs, good, toxic): the survivors of each subset of filters.

    ``judged`` has one row per document: part, failed (int, one bit per failed filter),
    good and toxic (boolean), none of them null.
    """
    counted = judged.select("part", "failed", "good", "toxic").mapInArrow(
        _survivors, "part string, subset int, docs long, good long, toxic long")
    return (counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
            .groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "docs", "good", "toxic"))).alias("alive")))


def every_order(survivors: DataFrame) -> DataFrame:
    """What each step of each order of the filters keeps and removes, per part."""
    def alive(subset: Column, label: str = "docs") -> Column:
        return F.get("alive", subset)[label]

    earlier, own = F.col("earlier"), F.col("own")
    after, everything = earlier.bitwiseOR(own), F.lit(SUBSETS - 1)
    steps = survivors.select("part", "alive", F.inline(F.from_json(F.lit(STEPS), STEP_TYPE)))
    removed = alive(earlier) - alive(after)
    return steps.select(
        "part", "filter_order", "step", alive(after).alias("kept"), removed.alias("removed"),
        (alive(F.lit(0)) - alive(own) - removed).alias("redundant"),
        (alive(everything.bitwiseXOR(own)) - alive(everything)).alias("unique_fails"),
        *[(alive(earlier, c) - alive(after, c)).alias(f"{c}_lost") for c in ("good", "toxic")],
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which filters each document fails, its part (the source) and its labels.

    The first four look at its text (null: empty). The last fails a text that a smaller
    doc_id has too; rows without an id pass it. Of a document's repeated labels, any 1
    counts. Null sources are part '', as are empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(text))]
    read = checkpointed(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                    F.sha2(text.cast("binary"), 256).alias("same"), sum(bits[1:], bits[0]).alias("bits")),
                        "filter-failures")
    # Joined by text and id, a text with many copies is spread over all tasks.
    first = read.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*[
        F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    repeats = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << 4).otherwise(0)
    return (read.join(first, ["same", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("doc_id", "part", (F.col("bits") + repeats).alias("failed"),
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by source. No documents give no rows."""
    return every_order(subset_survivors(judged_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))))
