"""Reader for a live MongoDB database. Requires the MongoDB Spark connector, version 10 or later, on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.open_json import canonicalize_document

# MongoDB nests each document in one field, which the connector serializes as JSON because it is declared a string.
FULL_DOCUMENT_READ_OPTIONS = {
    "aggregation.pipeline": json.dumps(
        [
            {
                "$project": {
                    "object_id": {"$toString": "$_id"},
                    "update_ts": 1,
                    "document": "$$ROOT",
                }
            }
        ]
    ),
    "outputExtendedJson": "true",
}


@dataclass(frozen=True)
class DocumentDatabase:
    """A MongoDB database. `options` are passed to the connector, which also partitions each read."""

    spark: SparkSession
    uri: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def changed_after(self, collection: str, cursor: str) -> DataFrame:
        """Return the documents with `update_ts` after `cursor`, filtered server-side and wrapped for staging.

        No document schema is declared, so every field is preserved. MongoDB stores timestamps as instants.
        They are returned as UTC wall-clock times at every nesting level.
        """
        connection_options = {
            "connection.uri": self.uri,
            "database": self.name,
            "collection": collection,
        }
        reader = self.spark.read.format("mongodb").schema(
            "object_id string, update_ts timestamp_ltz, document string"
        )
        docs = reader.options(
            **connection_options, **FULL_DOCUMENT_READ_OPTIONS, **self.options
        ).load()
        return docs.where(
            col("update_ts") > lit(f"{cursor}Z").cast("timestamp_ltz")
        ).select(
            "object_id",
            canonicalize_document("document", wrapped_numbers=True)[
                "canonical_json"
            ].alias("object_value"),
            # A cast would apply the session time zone.
            expr(
                "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(update_ts) AS update_ts"
            ),
        )
