"""Delimited-text sources and sinks with declared schemas.

Reads never infer types: strings and zone-less timestamps come from the declared schema, with
microseconds kept. An empty field reads as NULL. Writes replace the target folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prodlens.sources.schemas import RAW_EVENTS_SCHEMA, USERS_SCHEMA
from prodlens.sources.tables import RawInputs

# Text layout shared by reader and writer: ISO times with microseconds, quotes doubled inside
# quoted values, empty field for NULL, and spaces at either end of a value kept as data.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read a CSV file or folder under ``schema``; a missing path is an error naming it.

    ``multiline`` allows line breaks inside quoted values, at the cost of reading each file in one task.
    """
    try:
        return (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
                .option("multiLine", "true" if multiline else "false").schema(schema).csv(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"missing input: {path}") from exc
        raise


def read_raw_csv(spark: SparkSession, users_path: str, events_path: str, multiline: bool = False) -> RawInputs:
    """The user export and the raw event log from delimited text with headers."""
    return RawInputs(read_csv(spark, users_path, USERS_SCHEMA, multiline),
                     read_csv(spark, events_path, RAW_EVENTS_SCHEMA, multiline))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing whatever the folder held."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
