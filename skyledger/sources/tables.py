"""Readers for input tables, each stored as a Parquet file or dataset named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyledger.schemas import INPUT_TABLE_SCHEMAS, LOCATIONS_SCHEMA
from skyledger.session import repartition_small_scan
from skyledger.settings import DEFAULT_LOCATIONS

BYTES_PER_BATCH = 64 * 2**30

# These keys distribute each raw text table evenly and keep duplicate rows in the same partition.
_REPARTITION_KEYS = {
    "api_responses": ("run_at", "location_id"),
    "raw_files": ("file_name",),
    "raw_readings": ("time",),
    "snapshot_files": ("file_name",),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning small scans so that parsing uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, name), *_REPARTITION_KEYS[name]
    )


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a reader that streams files by modification time in size-limited micro-batches."""
    # By default, the file source skips files over a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream. Row order is not guaranteed."""
    # The file source accepts a single file only through a glob, hence the braces.
    return (
        create_file_stream_reader(spark)
        .schema(INPUT_TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def default_locations(spark: SparkSession) -> DataFrame:
    """Return the built-in locations as a DataFrame."""
    rows = [
        (location_id, *location)
        for location_id, location in enumerate(DEFAULT_LOCATIONS, start=1)
    ]
    return spark.createDataFrame(rows, LOCATIONS_SCHEMA)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from plans."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
