"""Read and write RFC 4180 CSV reports with a header, preserving values exactly on a round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.runtime import check_safe_to_overwrite

# By default, Spark escapes with backslashes and trims whitespace on write, which alters names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV, overwriting any previous report. Nulls are unquoted empty fields; empty strings are ``""``."""
    check_safe_to_overwrite(df.sparkSession, folder, ".csv")
    df.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read a folder written by ``write_csv``, failing if a record or header does not match ``schema``."""
    # Unquoted empty fields are null for any nullValue. A marker that matches no data stops "" being read as null.
    null_marker = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema,
        multiLine=True,
        nullValue=null_marker,
        enforceSchema=False,
        mode="FAILFAST",
    )


def publish_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV and read it back, so downstream actions do not recompute it."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema.toNullable())
