"""Named Parquet tables in a folder, and the declared schemas of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# For-hire trip files, in file order.  Base numbers are text: codes such as
# B02884 do not parse as integers.
FHV_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("SR_Flag", T.IntegerType()),
    T.StructField("Affiliated_base_number", T.StringType()),
])

FHV_FILE_SCHEMA = T.StructType(FHV_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Housing files: codes and names stay text, measures are numbers.
SALES_TEXT_COLUMNS = ["NISCode", "Fictious", "NameFre", "NameDut", "NameGer",
                      "TransactionType", "ParcelNature"]
SALES_NUMBER_COLUMNS = ["ParcelsNumber", "PriceP25", "PriceP50", "PriceP75",
                        "ParcelsAreaP25", "ParcelsAreaP50", "ParcelsAreaP75"]
LEASES_TEXT_COLUMNS = ["NISCode", "NameFre", "NameDut", "NameGer",
                       "RegistrationType", "LessorType", "TakerType"]
LEASES_NUMBER_COLUMNS = ["RentsNumber", "RentP25", "RentP50", "RentP75",
                         "ChargesP25", "ChargesP50", "ChargesP75",
                         "TotalRentP25", "TotalRentP50", "TotalRentP75"]

# Kafka-shaped record of the purchase topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])
