"""Readers of the raw warehouse inputs stored as Parquet in one folder.

Each table is read with its declared schema, so a change in the files shows
up as an error instead of as silently different types.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines with their load time (bronze form)."""
    return spark.read.schema(schemas.RAW_LINE).parquet(table_path(folder, "invoice_lines"))


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The eight bronze columns of the raw invoice lines."""
    return read_invoice_lines(spark, folder).select(*schemas.BRONZE_COLUMNS)


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the landed CSV files."""
    return spark.read.schema(schemas.LANDING_LINE).parquet(table_path(folder, "landing_csv"))


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed CSV file."""
    return spark.read.schema(schemas.LANDING_FILE).parquet(table_path(folder, "landing_files"))
