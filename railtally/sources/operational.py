"""Read the railway tables from the operational database, whose schema differs in a few places.

In that database, wagon types are a separate table, directions may be labelled in Russian, and there
are no queue tables for incoming drafts and changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from railtally.functions.travel import FORWARD, REVERSE
from railtally.sources import jdbc
from railtally.sources.railway import empty_table
from railtally.sources.schemas import QUEUE_TABLES, SCHEMAS, STRING

# Maps the labels of the database's direction type to their canonical values.
DIRECTION_LABELS = {"прямое": FORWARD, "обратное": REVERSE}


def read_operational_table(
    spark: SparkSession, database: jdbc.Database, name: str
) -> DataFrame:
    """Read a table over JDBC and conform it to its declared schema."""
    schema = SCHEMAS[name]
    if name in QUEUE_TABLES and not jdbc.has_table(spark, database, name):
        return empty_table(spark, schema)
    df = jdbc.read_table(spark, database, name, split_by=schema.names[0])
    if name == "wagons":
        wagon_types = jdbc.read_table(spark, database, "wagon_types", split_by="id")
        df = df.join(
            wagon_types.withColumnRenamed("id", "wagon_type_id"),
            "wagon_type_id",
            "left",
        )
    elif name == "ride_info":
        df = df.replace(DIRECTION_LABELS, subset=["direction"])
    elif name == "trains" and df.schema["wagons_ids"].dataType == STRING:
        # Databases without an array type store the list as JSON text.
        df = df.withColumn("wagons_ids", from_json("wagons_ids", "array<bigint>"))
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])
