"""A Merkle manifest of documents: one root digest, and for each document the way up to it.

The digests of a source's documents, ordered by id, are the leaves of a tree in which
every three neighbours are hashed to their parent. The sources' roots are the leaves of
one more tree. A document is proven by its siblings: hashed with them level by level, its
leaf gives the root, whereas any changed field gives another one.

A tree is built in aligned blocks of 243 nodes. A block keeps each of its five levels as
one string of hex digits, so that parents and siblings are found at fixed places of it.
The blocks' tops are the nodes of the next round, until a tree is a single block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed

CHILDREN = 3
LEVELS = 5
NODES = CHILDREN ** LEVELS
DIGITS = 64


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row's fields, each written with its length so that none can run into the next."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, a row's place from 0 on within its ``tree``, and ``size``, the tree's rows.

    Rows are sorted by ranges of (tree, order), so that a large tree is spread over many
    tasks; only the row counts of each task's trees are then added up.
    """
    keys = ["tree", *order]
    placed = checkpointed(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("place", F.monotonically_increasing_id()), "manifest-leaves")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
              .select("tree", "task", F.sum("rows").over(tree).alias("size"),
                      (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(starts, ["tree", "task"]).withColumn("rank", F.col("place") + F.col("shift"))
            .drop("place", "task", "shift"))


def _parents(level: Column) -> Column:
    width = CHILDREN * DIGITS
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: digest(F.substring(level, run * width + 1, F.lit(width)))), "")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of a tree: its ``items`` in order and the ``levels`` above them.

    ``nodes`` has tree, rank, size and item, a struct with the node's digest. The last
    level of a block is its top alone. Where a tree has more blocks, even a single node
    is hashed up to the top.
    """
    blocks = nodes.groupBy("tree", "size", F.expr(f"rank div {NODES}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "item"))).alias("items"))
    items = F.transform("items", lambda n: n["item"])
    lowest = F.array_join(F.transform(items, lambda i: i["digest"]), "")

    def climbed(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        more = (F.length(last) > DIGITS) | (F.col("size") > NODES)
        return F.when(more, F.concat(levels, F.array(_parents(last)))).otherwise(levels)

    return blocks.select("tree", "size", "block", items.alias("items"), F.aggregate(
        F.sequence(F.lit(1), F.lit(LEVELS)), F.array(lowest), climbed).alias("levels"))


def tree_blocks(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored blocks of every round, lowest first, and each tree's root."""
    rounds, most = [], None
    while True:
        blocks = checkpointed(in_blocks(nodes), "manifest-blocks")
        rounds.append(blocks)
        most = -(-(most or blocks.agg(F.max("size")).first()[0] or 0) // NODES)
        nodes = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / NODES).alias("size"),
                              F.struct(F.element_at("levels", -1).alias("digest")).alias("item"))
        if most <= 1:
            return rounds, nodes.select("tree", F.col("item.digest").alias("root"))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a block's node and of the nodes above it, in their runs."""
    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(float(CHILDREN)), height)).cast("int")
        own, first = node % CHILDREN, (node - node % CHILDREN) * DIGITS + 1
        return F.struct(F.substring(level, first, own * DIGITS).alias("left"),
                        F.substring(level, first + (own + 1) * DIGITS, (CHILDREN - 1 - own) * DIGITS).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def with_siblings(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's ``item`` with the ``path`` of siblings from it upwards, those of its tree's top included.

    ``tops`` has one row per tree: tree, path and further columns, which every leaf gets.
    """
    carried = [c for c in tops.columns if c != "path"]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        # A node's place in its tree names the block below it.
        above = (blocks.select("tree", "block", "items", "levels").join(above, ["tree", "block"])
                 .select(*carried, "block", "levels", "path", F.posexplode("items").alias("place", "item"))
                 .select(*carried, (F.col("block") * NODES + F.col("place")).alias("block"), "item",
                         F.concat(_siblings(F.col("levels"), F.col("place")), "path").alias("path")))
    return above.drop("block")


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf gives with its siblings."""
    return F.aggregate(path, start, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """Each document's leaf, its source's ``subroot``, the ``root`` of all and a digest of its siblings.

    The text in column ``received`` is then proven: hashed with the document's other
    fields and its siblings it gives ``folded_root``, and ``verified`` tells whether that is
    the root. Needs doc_id, source, lang, n_chars and text; other columns are ignored.
    Null fields differ from empty ones. Null sources form one source, the first. Rows with
    equal ids are ordered by their leaves, and null ids come first. No documents give no rows.
    """
    def of(text: str) -> Column:
        return leaf(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    leaves = docs.select(
        # Null sources come first, the others in the order of their bytes.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        "doc_id", of("text").alias("digest"), F.when(~F.col(received).eqNullSafe(F.col("text")), of(received)).alias("other"))
    nodes = ranked(leaves, "doc_id", "digest").select("tree", "rank", "size", F.struct("digest", "doc_id", "other").alias("item"))
    rounds, subroots = tree_blocks(nodes)
    sources = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest")), "source")
    source_rounds, root = tree_blocks(sources.select("tree", "rank", "size", F.struct("digest", "source").alias("item")))
    tops = (with_siblings(source_rounds, root.withColumn("path", F.array().cast("array<struct<left:string,right:string>>")))
            .select(F.col("item.source").alias("tree"), F.col("item.digest").alias("subroot"), "root", "path"))
    proofs = with_siblings(rounds, tops)
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select(
        "item.doc_id", F.col("item.digest").alias("leaf"), "subroot", "root", digest(beside).alias("proof_sha256"),
        folded(F.coalesce("item.other", "item.digest"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
