"""Reading the warehouse's raw (ODS) tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_TABLES = ("ods_order_info", "ods_order_detail")
DIMENSION_TABLES = ("ods_user_info", "ods_product_info", "ods_brand_info",
                    "ods_category_info", "dim_code_value")
CLEAN_INPUTS = ORDER_TABLES + DIMENSION_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, names=CLEAN_INPUTS) -> dict[str, DataFrame]:
    """Read several tables into a name → DataFrame mapping."""
    return {name: read_table(spark, data_dir, name) for name in names}
