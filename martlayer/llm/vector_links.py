"""Link embedding vectors of one label whose cosine reaches a threshold.

Vectors meet in buckets by the sides of random planes they lie on; there are enough
tables of buckets that a pair at the threshold misses all of them once in
``MISSED`` times. In a bucket each vector has a binary code, the signs after a random
rotation, and a correction factor, the code's own product with the vector. Together
they estimate the product with any other vector without bias, within a known error.
Only pairs whose estimate reaches the threshold within that error are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlayer.llm.components import components
from martlayer.llm.shingles import mixed
from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

COSINE = 0.98
MISSED = 1000
ERRORS = 4.0  # standard errors that an estimate may be off
TILE_ROWS = 2000
BIN_ROWS = 20_000


def bucket_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Planes per table and number of tables: buckets stay small as vectors grow in number."""
    planes = max(4, math.ceil(math.log2(max(vectors, 1))) - 3)
    agree = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 / MISSED) / math.log(1 - agree))


@lru_cache(maxsize=4)
def directions(size: int, planes: int) -> tuple[np.ndarray, np.ndarray]:
    """Random planes, and a random rotation, for vectors of ``size`` components."""
    draw = np.random.default_rng(size)
    return draw.normal(size=(size, planes)), np.linalg.qr(draw.normal(size=(size, size)))[0]


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose cosine reaches the threshold."""
    size = left.shape[1]
    turned = [x / np.linalg.norm(x, axis=1, keepdims=True) @ directions(size, 1)[1] for x in (left, right)]
    codes = [np.where(x > 0, 1, -1) / math.sqrt(size) for x in turned]
    maybe = np.zeros((len(left), len(right)), bool)
    for k, estimate in enumerate((codes[0] @ turned[1].T, turned[0] @ codes[1].T)):
        own = (codes[k] * turned[k]).sum(axis=1)
        error = ERRORS * np.sqrt(np.maximum(1 - own ** 2, 0) / max(size - 1, 1)) / own
        shape = (-1, 1) if k == 0 else (1, -1)
        maybe |= estimate / own.reshape(shape) + error.reshape(shape) >= cosine
    a, b = np.nonzero(maybe)
    exact = np.concatenate([np.empty(0), *[
        (left[i] * right[j]).sum(axis=1) / np.sqrt((left[i] ** 2).sum(axis=1) * (right[j] ** 2).sum(axis=1))
        for i, j in zip(np.array_split(a, len(a) // 100_000 + 1), np.array_split(b, len(b) // 100_000 + 1))]])
    return a[exact >= cosine], b[exact >= cosine]


def linked_in_tile(vectors: np.ndarray, keys: np.ndarray, left: np.ndarray, right: np.ndarray,
                   cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs of a tile that did not meet in an earlier table, and for each row the
    first row that links lead to. ``keys`` has the rows' buckets in the earlier tables."""
    i, j = close_pairs(vectors[left], vectors[right], cosine)
    i, j = left[i], right[j]
    new = (i != j) & ~(keys[i] == keys[j]).any(axis=1)
    if left is right:
        new &= i < j
    i, j = i[new], j[new]
    root = list(range(len(vectors)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for x, y in zip(i.tolist(), j.tolist()):
        x, y = top(x), top(y)
        root[max(x, y)] = min(x, y)
    return i, j, np.array([top(k) for k in range(len(root))])


def links_in_bin(table: pa.Table, cosine: float) -> pa.Table:
    """``node``, the number ``n`` of vectors it links with, and a node ``to`` that links lead to, by tile."""
    tile_columns = ["bucket", "low", "high"]
    table = table.sort_by([(c, "ascending") for c in [*tile_columns, "node"]])
    tiles = np.stack([table.column(c).to_numpy() for c in tile_columns])
    cuts = np.flatnonzero((np.diff(tiles, prepend=tiles[:, :1] - 1) != 0).any(axis=0))
    found = [(np.empty(0, np.int64),) * 3]
    for start, end in zip(cuts, [*cuts[1:], table.num_rows]):
        if end - start < 2:
            continue
        rows = table.slice(start, end - start)
        node, copies, part = (rows.column(c).to_numpy() for c in ("node", "copies", "part"))
        low, high = np.flatnonzero(part == tiles[1, start]), np.flatnonzero(part == tiles[2, start])
        keys = np.array(rows.column("keys").to_pylist(), np.int64)[:, :rows.column("turn")[0].as_py()]
        i, j, to = linked_in_tile(np.array(rows.column("vector").to_pylist(), float), keys,
                                  low, low if tiles[1, start] == tiles[2, start] else high, cosine)
        n = np.bincount(np.append(i, j), np.append(copies[j], copies[i]), len(node)).astype(np.int64)
        found.append((node[n > 0], n[n > 0], node[to[n > 0]]))
    return pa.table([np.concatenate(x) for x in zip(*found)], names=["node", "n", "to"])


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest vec_id that links lead to) and ``kept``.

    ``vectors`` has vec_id, embedding and label. Vectors link when their labels are equal
    and their cosine, in double precision, is ``cosine`` or more. Those without label, null,
    of length zero, or with a component that is null or not finite link with nothing, nor do
    vectors of unlike sizes. Equal vectors are compared once; each copy counts as a link.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    named = checkpointed(vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64(
        "label", F.size("embedding"), "embedding")).alias("node"), "label"), "vectors")
    classes = checkpointed(named.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("class_id"), F.any_value("embedding").alias("vector"),
        F.any_value(F.xxhash64("label", F.size("embedding"))).alias("kind")), "vector-classes")
    planes, tables = bucket_plan(classes.count(), cosine)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for kind, vector in zip(batch.column("kind").to_pylist(), batch.column("vector").to_pylist()):
                sides = (np.array(vector, float) @ directions(len(vector), planes * tables)[0] > 0).reshape(tables, planes)
                sides = sides @ (np.uint64(1) << np.arange(planes, dtype=np.uint64))
                keys.append(mixed(mixed(sides + np.uint64(kind % 2 ** 64)) + np.arange(tables, dtype=np.uint64)).view(np.int64))
            yield batch.append_column("keys", pa.array(keys, pa.list_(pa.int64())))

    kept = classes.select("node", "copies", "vector", "kind")
    bucketed = checkpointed(kept.mapInArrow(bucket, T.StructType(
        [*kept.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])).drop("kind"), "vector-buckets")
    sizes = (bucketed.select(F.explode("keys").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("rows"))
             .where("rows > 1").withColumn("parts", F.ceil(F.col("rows") / TILE_ROWS).cast("int")))
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, F.col("part")).alias("low"), F.greatest(p, F.col("part")).alias("high")))
    meeting = (bucketed.select("*", F.posexplode("keys").alias("turn", "bucket")).join(sizes, "bucket")
               .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
               .select("*", F.inline(tiles)))
    bins = F.lit(classes.count() * tables // BIN_ROWS + 1)
    found = checkpointed(
        meeting.withColumn("bin", F.pmod(F.xxhash64("bucket", "low", "high"), bins)).groupBy("bin")
        .applyInArrow(lambda table: links_in_bin(table, cosine), "node long, n long, to long"), "vector-links")
    joined = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    joined = joined.join(classes.select("node", "class_id"), "node")
    first = joined.groupBy("component").agg(F.min("class_id").alias("linked_id"))
    return (named.select("vec_id", "node")
            .join(classes.select("node", "copies", "class_id"), "node", "left")
            .join(found.groupBy("node").agg(F.sum("n").alias("others")), "node", "left")
            .join(joined.join(first, "component").select("node", "linked_id"), "node", "left")
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                    F.coalesce("linked_id", "class_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embedding vectors."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
