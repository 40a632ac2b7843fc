"""Mix document sources to target shares and order them by a time-varying curriculum.

Every source has a weight and a ramp. Over the training progress t in [0, 1] the
source is asked for words at the rate ``target * (ramp + 2 * (1 - ramp) * t)``:
ramp 1 is a steady rate, above 1 the source comes early, below 1 late. Integrating
the rate gives the words asked for up to t, and inverting that integral gives the
position at which a document, with the words of its source before it, is due.

Built-in functions only. Running sums within a source are taken over many
key-ordered slices (slice sums first, then inside the slices), so a source that
holds most of the corpus is still spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (1.5, 1.0, 0.5)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
ROWS_PER_SLICE = 5000


def word_count(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``row`` (the document as a struct), ``source``, ``words`` and ``key``, a
    pseudo-random number that fixes the document's place within its source."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs["source"].alias("source"),
                       word_count(docs["text"]).alias("words"),
                       F.xxhash64(docs["doc_id"], docs["text"]).alias("key"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, ramps=RAMPS,
                   total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source with its target words.

    Sources in code-point order (null last) take the weights and ramps in turn. A
    target stops at ``max_repeats`` times the source's words; what is over goes to
    the other sources by weight. With sources ordered by the level at which they
    fill up, that common level is the largest of ``words left / weight left``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()

    def turn(values):
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            ((F.col("source_no") - 1) % len(values) + 1).cast("int"))

    return (sizes.groupBy("source").agg(F.sum("words").alias("source_size"),
                                        F.count("*").alias("source_rows"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumns({"weight": turn(weights), "ramp": turn(ramps),
                          "cap": F.col("source_size") * float(max_repeats)})
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(everything)
                        * min(float(total_share), float(max_repeats)))
            .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_rows", "source_size", "ramp", "target"))


def due_at(share: Column, ramp: Column) -> Column:
    """Training progress at which a source has been asked for ``share`` of its words:
    the inverse of ``ramp * t + (1 - ramp) * t^2``."""
    bend = 1 - ramp
    root = F.sqrt(F.greatest(F.lit(0.0), ramp * ramp + 4 * bend * share))
    return F.when(F.abs(bend) < 1e-9, share).otherwise((root - ramp) / (2 * F.nullif(bend, F.lit(0.0))))


def training_plan(sized: DataFrame, sizes: DataFrame, **mix) -> DataFrame:
    """Add to each row of ``sized`` its source's figures, the words ``taken`` and the
    training ``positions`` of its copies (empty where nothing is taken).

    ``sizes`` holds at least source, words and key of the same documents. The last
    document a source needs counts only with the words still missing, so every source
    meets its target to the word. Equal rows get equal keys and are interchangeable.
    Null sources form one source; documents without words are taken 0 times.
    """
    targets = checkpointed(source_targets(sizes, **mix), "mix-targets")

    def sliced(df: DataFrame) -> DataFrame:
        slices = F.ceil(F.col("source_rows") / ROWS_PER_SLICE)
        return (df.withColumnRenamed("source", "named")
                .join(targets, F.col("named").eqNullSafe(targets["source"])).drop("named")
                .withColumn("slice", F.floor((F.col("key") / 2.0 ** 64 + 0.5) * slices)))

    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced(sizes.select("source", "words", "key")).groupBy("source_no", "slice")
               .agg(F.sum("words").alias("in_slice"))
               .select("source_no", "slice",
                       F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source_no", "slice").orderBy("key", "words")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sliced(sized).withColumn("upto", F.sum("words").over(inside))
              .join(offsets, ["source_no", "slice"])
              .withColumn("start", F.col("offset") + F.col("upto") - F.col("words")))
    goal = F.round("target").cast("long")
    whole = F.coalesce(F.expr("goal div nullif(source_size, 0)"), F.lit(0))
    part = F.least(F.col("words"), F.greatest(F.lit(0), F.col("goal") - F.col("whole") * F.col("source_size")
                                              - F.col("start")))
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.col("whole") - 1 + (F.col("part") > 0).cast("int")))
    return (placed.withColumn("goal", goal).withColumn("whole", whole).withColumn("part", part)
            .withColumn("taken", F.col("whole") * F.col("words") + F.col("part"))
            .withColumn("positions", F.transform(
                F.coalesce(copies, F.array().cast("array<long>")),
                lambda n: due_at((n * F.col("source_size") + F.col("start")) / F.col("target"), F.col("ramp"))))
            .select("row", F.col("words").alias("size"), "source_size", "target", "taken", "positions"))


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The documents as the mix takes them: one row per copy, in training order.

    Columns are those of ``docs``. A document that is taken in part stays whole.
    """
    sized = sized_documents(docs)
    sizes = checkpointed(sized.select("source", "words", "key"), "mix-sizes")
    plan = training_plan(sized, sizes, **mix)
    return (plan.select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))


def in_stored_order(stored: DataFrame) -> DataFrame:
    """Add ``position``, the place from 0 on at which each row of a sorted table was written.

    Readers get a table's files in any order, but a sorted table's files are numbered in
    its order. ``stored`` is read from files.
    """
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # File numbers get longer after part-99999.
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("_file").agg(F.count("*").alias("_rows"))
             .select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(files), "_file").withColumn("position", F.col("_before") + F.col("_row"))
            .drop("_file", "_row", "_before"))


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: size, source size and target, words taken,
    and the training position of its first copy (null where none is taken)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    sized = checkpointed(sized_documents(docs).withColumn("row", F.col("row").dropFields("text")), "mix-sizes")
    plan = training_plan(sized, sized)
    return (plan.select("row.doc_id", "size", "source_size", "target", "taken",
                        F.size("positions").alias("copies"),
                        F.try_element_at("positions", F.lit(1)).alias("position"))
            .orderBy("position", "doc_id"))
