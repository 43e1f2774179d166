"""Readers for MongoDB JSON Lines exports, which encode IDs as `{"$oid": ...}` and timestamps as `{"$date": ...}`."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.json_text import json_string
from tillhouse.functions.times import parse_utc_time
from tillhouse.storage import files

WRAPPED_ID = "struct<`$oid` variant>"
WRAPPED_TIME = "struct<`$date` string>"


def list_export_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each collection to its folder under `root`, named `<collection>` or `<anything>=<collection>`."""
    names = [
        name
        for name in files.list_names(spark, root)
        if not name.startswith(("_", "."))
    ]
    return {unquote(name.rpartition("=")[2]): f"{root}/{name}" for name in names}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of the files in `folder` into a `json_text` column without parsing it."""
    return spark.read.text(folder, lineSep="\n").toDF("json_text")


def unwrap_id(wrapped: Column) -> Column:
    """Extract the ID from a `WRAPPED_ID`. The result is null unless the ID is a string."""
    return json_string(wrapped["$oid"])


def unwrap_time(wrapped: Column) -> Column:
    """Parse the timestamp in a `WRAPPED_TIME`. The result is null unless the value is valid and ends in Z."""
    return parse_utc_time(wrapped["$date"])
