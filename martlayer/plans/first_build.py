"""The first build of the whole warehouse from its sources, layer by layer in the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.plans import ads, dwd, dws
from martlayer.sources.extract import DIMENSION_SOURCES, FACT_SOURCES, distinct_by_day, distinct_marks, first_load_rows
from martlayer.sources.layers import DAY, Layers

FACT_INPUTS = ("ods_order_info", "ods_order_detail", "ods_user_info", "ods_product_info",
               "ods_category_info", "ods_brand_info", "dim_code_value")


class LoadIncomplete(RuntimeError):
    """A loaded table does not hold as many rows as its source."""


def day_counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    """Rows per table and day; tables without days have one row, whose day is NULL."""
    def counted(name: str, df: DataFrame) -> DataFrame:
        day = F.col(DAY) if DAY in df.columns else F.lit(None).cast("string")
        return df.groupBy(F.lit(name).alias("table_name"), day.alias(DAY)).agg(F.count("*").alias(column))

    return reduce(DataFrame.unionByName, [counted(n, df) for n, df in tables.items()])


def load_sources(layers: Layers, sources: dict[str, DataFrame], as_of: str, with_copies: tuple[str, ...] = ()) -> None:
    """Replace the source layer with the sources' rows created before ``as_of``, one partition per day.

    Of the sources ``with_copies``, each distinct row is loaded once. The row counts of source
    and warehouse are kept as a report per table and day. The load fails if any differ.
    """
    counted = {DIMENSION_SOURCES[n]: df for n, df in sources.items() if n in DIMENSION_SOURCES}
    loaded = {name: layers.replace(df, name) for name, df in counted.items()}
    for source, name in FACT_SOURCES.items():
        if source in with_copies:
            rows = first_load_rows(distinct_by_day(sources[source]), as_of)
            loaded[name] = layers.replace(rows, name, clustered=True)
            counted[name] = first_load_rows(distinct_marks(sources[source]), as_of)
        elif source in sources:  # read once: what is loaded is also what is counted
            counted[name] = first_load_rows(checkpointed(sources[source], source), as_of)
            loaded[name] = layers.replace(counted[name], name)
    source, stored = day_counts(counted, "source_count"), day_counts(loaded, "warehouse_count")
    same_key = [source[c].eqNullSafe(stored[c]) for c in ("table_name", DAY)]
    report = source.join(stored, same_key, "full").select(
        *[F.coalesce(source[c], stored[c]).alias(c) for c in ("table_name", DAY)],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_count", "warehouse_count")])
    path = f"{layers.root}/_load_counts"
    report.withColumn("same", F.col("source_count") == F.col("warehouse_count")).write.mode("overwrite").parquet(path)
    if differing := layers.spark.read.parquet(path).where("NOT same").orderBy("table_name", DAY).take(10):
        raise LoadIncomplete("source and warehouse differ in "
                             + ", ".join(f"{r.table_name} {r[DAY] or ''}".strip() for r in differing))


def build_warehouse(layers: Layers, sources: dict[str, DataFrame], as_of: str,
                    with_copies: tuple[str, ...] = ()) -> DataFrame:
    """Create the layers and fill every table from the sources; return what the catalog then holds.

    ``sources`` maps source names (``user_info``, ``order_info``, ...) to their tables, which
    have no load days yet. Those named in ``with_copies`` may hold rows more than once. Each layer is built from the stored tables of the one below. A
    second build replaces all of them.
    """
    layers.create()
    load_sources(layers, sources, as_of, with_copies)
    fact = layers.replace(dwd.clean_orders(*map(layers.read, FACT_INPUTS)), "dwd_user_order_clean")

    loaded_days = layers.read("ods_order_info").select(DAY).distinct()
    first, last = loaded_days.agg(F.min(DAY), F.max(DAY)).first()
    snapshots = dws.snapshot_backfill(fact, first or as_of, last or as_of, clustered=True)
    layers.replace(snapshots.join(F.broadcast(loaded_days), DAY, "left_semi"), "dws_user_day_snapshot", clustered=True)

    metrics = checkpointed(dws.user_order_metrics(fact, as_of), "user_metrics")
    wide = layers.replace(dws.user_topic_wide(fact, as_of, metrics=metrics), "dws_user_topic_wide")
    before = dws.user_day_snapshot(fact, dws.shift_day(as_of, -2))
    layers.replace(ads.daily_report(wide, before, as_of), "ads_user_daily_report")
    return layers.contents()
