"""Join documents whose sets of word shingles have a high Jaccard similarity.

Shingles are hashed into groups, and a set's counts per group are a point. The overlap
of two sets is at most the sum of the smaller coordinates, so a box around many points
bounds their overlap with a set. Trees of such boxes find the few pairs to verify.

Before that, documents with equal sets become one class. Classes that share a signature
(see shingles.py; similar sets always do) are a team, and each team's points go to one
tree. What its bounds leave connected is a family, whose sets are then compared exactly.
Large teams and families are cut into tiles of bounded size, so that many near copies
are spread over many tasks. Tasks report no more links than connect their sets, and no
pair of similar sets is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlayer.llm.arrow_batches import in_pieces
from martlayer.llm.components import components
from martlayer.llm.repeated_passages import compressed, restored
from martlayer.llm.shingles import mixed, shingle_sets, signatures
from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

BLOCK_BYTES = 2 << 20
TILE_BYTES = 8 << 20
TILE_ROWS = 4000
SLICE_SHINGLES = 2_000_000
GROUPS = 256
FANOUT = 16


def node_of(shingles: np.ndarray) -> int:
    """64-bit name of a set; equal sets share it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def point_of(shingles: np.ndarray) -> bytes:
    """How many shingles each group has, a byte each; 255 stands for that many or more."""
    return np.minimum(np.bincount(shingles % np.uint64(GROUPS), minlength=GROUPS), 255).astype(np.uint8).tobytes()


def shingled(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (null without words) and ``point``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([point_of(s) for s in sets], pa.binary())], names=["doc_id", "n_shingles", "node", "point"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_id}, n_shingles long, node long, point binary")


def teams_of(docs: DataFrame, words: int, percent: int, slices: int) -> DataFrame:
    """``team``, ``node`` and ``members``, for classes that share a signature with others.

    Signatures are dealt into slices and travel as packed arrays, as most of them are
    unique. A set's signatures leave each task once, however many copies it has. Many
    signatures are shared by the same classes, which make one team.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_pieces(batches, "text", BLOCK_BYTES):
            new = {node_of(s): s for s in shingle_sets(batch.column("text").to_pylist(), words) if len(s)}
            new = {n: signatures(s, percent) for n, s in sorted(new.items()) if n not in seen}
            seen.update(new)
            meets = np.concatenate([*new.values(), np.empty(0, np.uint64)])
            nodes = np.repeat(np.array(list(new), np.int64), [len(m) for m in new.values()])
            part = (meets % np.uint64(slices)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(slices + 1))
            rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            # The upper five bytes tell signatures of a slice apart.
            upper = meets.view(np.uint8).reshape(-1, 8)[:, 3:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in rows], pa.int64()), pa.array([len(r) for _, r in rows], pa.int64()),
                 pa.array([upper[r].tobytes() for _, r in rows], pa.binary()),
                 pa.array([pa.compress(nodes[r].tobytes(), "zstd", asbytes=True) for _, r in rows], pa.binary())],
                names=["slice", "n", "meets", "nodes"])

    def meet(table: pa.Table) -> pa.Table:
        upper = np.frombuffer(b"".join(table.column("meets").to_pylist()), np.uint8).reshape(-1, 5)
        meets = np.zeros((len(upper), 8), np.uint8)
        meets[:, 3:] = upper
        meets = meets.view(np.uint64).ravel()
        nodes = np.frombuffer(b"".join(pa.decompress(x, n * 8, "zstd", asbytes=True) for x, n in zip(
            table.column("nodes").to_pylist(), table.column("n").to_pylist())), np.int64)
        order = np.lexsort((nodes, meets))
        meets, nodes = meets[order], nodes[order]
        new = np.append(True, (meets[1:] != meets[:-1]) | (nodes[1:] != nodes[:-1]))[:len(meets)]
        meets, nodes = meets[new], nodes[new]
        starts = np.flatnonzero(np.append(True, meets[1:] != meets[:-1])[:len(meets)])
        members = np.diff(starts, append=len(meets))
        teams = np.repeat(np.add.reduceat(mixed(nodes.view(np.uint64)), starts), members) if len(starts) else meets
        members = np.repeat(members, members)
        shared = np.flatnonzero(members > 1)
        _, once = np.unique(mixed(teams[shared]) + nodes[shared].view(np.uint64), return_index=True)
        shared = shared[once]
        return pa.table({"team": teams[shared].view(np.int64), "node": nodes[shared], "members": members[shared].astype(np.int64)})

    packed = docs.select("text").mapInArrow(sign, "slice long, n long, meets binary, nodes binary")
    return packed.groupBy("slice").applyInArrow(meet, "team long, node long, members long").distinct()


class CountTree:
    """Points of group counts packed into boxes, and boxes into boxes, in the order given."""

    def __init__(self, points: list[bytes], sizes: np.ndarray):
        self.sizes = sizes
        self.points = np.frombuffer(b"".join(points), np.uint8).reshape(-1, GROUPS).astype(np.float32)
        self.points[self.points == 255] = np.inf
        self.levels = [(self.points, self.sizes)]
        while len(self.levels[-1][1]) > FANOUT:
            high, small = self.levels[-1]
            cuts = np.arange(0, len(small), FANOUT)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(small, cuts)))

    def similar(self, one: int, percent: int) -> np.ndarray:
        """Points whose sets can overlap enough with that of point ``one``."""
        rows = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, small = self.levels[depth]
            rows = rows[rows < len(small)]
            bound = np.minimum(high[rows], self.points[one]).sum(axis=1)
            rows = rows[(100 + percent) * bound >= percent * (self.sizes[one] + small[rows])]
            if depth:
                rows = (rows[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return rows


def links(nodes: np.ndarray, high: np.ndarray, tree: CountTree, percent: int,
          sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs connect.

    If ``high`` marks some rows, only pairs of a marked and an unmarked row count. Pairs
    are similar by the tree's bounds or, with ``sets``, exactly.
    """
    group, found, apart = np.arange(len(nodes)), [], high.any() and not high.all()

    def similar(one: int, other: int) -> bool:
        own, theirs = sets[one], sets[other]
        place = np.searchsorted(theirs, own)
        place[place == len(theirs)] = 0
        shared = int((theirs[place] == own).sum())
        return 100 * shared >= percent * (len(own) + len(theirs) - shared)

    for one in np.flatnonzero(~high) if apart else range(len(nodes)):
        others = tree.similar(one, percent)
        others = others[high[others] if apart else others > one]
        while len(others := others[group[others] != group[one]]):
            other, others = int(others[0]), others[1:]
            if sets is None or similar(one, other):
                group[group == group[other]] = group[one]
                found.append((int(nodes[one]), int(nodes[other])))
    return found


def tiles(parts: str, part: str) -> Column:
    """The tiles that a row of one part belongs to: one for each two parts."""
    return F.inline(F.transform(F.sequence(F.lit(0), F.col(parts) - 1), lambda p: F.struct(
        F.least(p, F.col(part)).alias("low"), F.greatest(p, F.col(part)).alias("high"))))


def families_of(teams: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component``: classes connected by pairs whose points allow enough overlap."""
    placed = (teams.withColumn("parts", F.ceil(F.col("members") / TILE_ROWS).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .join(classes.select("node", "n_shingles", "point").hint("merge"), "node")
              .select("team", "node", "n_shingles", "point", "part", tiles("parts", "part")))
    bins = F.lit(classes.count() // TILE_ROWS * 4 + 16)

    def bound(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("team", "low", "high", "n_shingles", "node")])
        tile = np.stack([table.column(c).to_numpy() for c in ("team", "low", "high")])
        cuts = np.flatnonzero((np.diff(tile, prepend=tile[:, :1] - 1) != 0).any(axis=0))
        found = []
        for start, end in zip(cuts, [*cuts[1:], table.num_rows]):
            rows = table.slice(start, end - start)
            tree = CountTree(rows.column("point").to_pylist(), rows.column("n_shingles").to_numpy())
            found += links(rows.column("node").to_numpy(), rows.column("part").to_numpy() != tile[1, start], tree, percent)
        return edges(found)

    return components(placed.withColumn("bin", F.pmod(F.xxhash64("team", "low", "high"), bins)).groupBy("bin")
                      .applyInArrow(bound, "a long, b long"))


def edges(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def verified_links(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes of similar sets.

    ``candidates`` has a document of each class (``doc_id``), its ``node``, ``n_shingles``
    and the ``family`` of classes that may be similar.
    """
    sizes = candidates.groupBy("family").agg(F.sum(F.col("n_shingles") * 8).alias("bytes"))
    bins = F.lit((sizes.agg(F.sum("bytes")).first()[0] or 0) // TILE_BYTES + 1)
    parts = F.ceil(F.col("bytes") / TILE_BYTES).cast("int")
    # Small families share a bin; large ones are cut into parts, and each two parts make a tile.
    placed = (candidates.join(sizes, "family").withColumn("parts", parts)
              .withColumn("bin", F.when(F.col("parts") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), bins)))
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .select("doc_id", "node", "family", "bin", "part", "parts"))
    # Both sides grow with the corpus, so neither is ever broadcast.
    texts = compressed(docs).drop("text_key").join(placed.hint("merge"), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body", BLOCK_BYTES // 2):
            found = shingle_sets([t.decode() for t in restored(batch)], words)
            right = pa.array([len(s) > 0 and node_of(s) == n for s, n in zip(found, batch.column("node").to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("node", "family", "bin", "part", "parts")],
                 pa.array([s.tobytes() for s in found], pa.binary())],
                names=["node", "family", "bin", "part", "parts", "shingles"]).filter(right)

    held = texts.mapInArrow(sets, "node long, family long, bin long, part int, parts int, shingles binary")
    dealt = held.select("*", tiles("parts", "part"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("node", "ascending")])
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        tree = CountTree([point_of(x) for x in sets], np.array([len(x) for x in sets]))
        high = table.column("part").to_numpy() != table.column("low").to_numpy()
        return edges(links(table.column("node").to_numpy(), high, tree, percent, sets))

    return dealt.groupBy("bin", "parts", "low", "high").applyInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    Two documents link when their sets' intersection is ``percent`` of their union or more.
    Null texts and texts without words link with nothing. Every row has a row, repeats
    included; rows without doc_id take part, but name no component unless all lack it.
    """
    signed = checkpointed(shingled(docs, words), "shingled")
    classes = checkpointed(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("point").alias("point")),
        "shingle-classes")
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    teams = checkpointed(teams_of(docs, words, percent, shingles // SLICE_SHINGLES + 16), "teams")
    families = families_of(teams, classes, percent)
    candidates = checkpointed(classes.drop("point").join(families, "node").withColumnRenamed("component", "family"), "candidates")
    linked = components(verified_links(docs, candidates, words, percent))
    first = (candidates.select("node", "doc_id").join(linked, "node"))
    named = first.join(first.groupBy("component").agg(F.min("doc_id").alias("linked_id")), "component").select("node", "linked_id")
    return (signed.select("doc_id", "n_shingles", "node")
            .join(classes.select("node", F.col("doc_id").alias("class_id")), "node", "left")
            .join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("linked_id", "class_id", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of linked documents: that with the smallest doc_id.

    Columns stay as they are. Of rows with equal doc_id and text one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    kept = (similar_documents(docs, words, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.xxhash64("doc_id").alias("id_key")).distinct())
    return rows.join(kept.hint("merge"), "id_key", "left_semi").dropDuplicates(["id_key", "text_key"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
