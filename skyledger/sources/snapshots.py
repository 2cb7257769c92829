"""CSV snapshots of cleaned batches, used to recover runs interrupted before the load step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, regexp_extract, translate

from skyledger.functions.naming import run_stamp
from skyledger.schemas import (
    CLEAN_BATCH_SCHEMA,
    READING_KEY,
    MEASURES,
    READING_COLUMNS,
    SNAPSHOT_FILES_SCHEMA,
)
from skyledger.sources.exports import csv_writer, read_csv
from skyledger.sources.files import Folder
from skyledger.sources.tables import empty_table

# Recovery reads each file as a single string, so limit files to a few megabytes.
_ROWS_PER_FILE = 200_000


def write_snapshots(clean_df: DataFrame, root: str) -> None:
    """Write rows to ``<root>/cleaned=<yyyyMMdd_HHmmss>``, partitioned by formatted ``run_at``."""
    flag = expr("if(anomaly_flag, 'True', 'False')").alias("anomaly_flag")
    # A job has a bounded number of runs, so format each label once and broadcast it, not per row.
    runs = clean_df.select(col("run_at").alias("run")).distinct()
    run_labels = broadcast(runs.withColumn("cleaned", run_stamp("run")))
    labeled_df = clean_df.join(run_labels, expr("run_at = run"), "left")
    output_df = labeled_df.select(*READING_KEY, *MEASURES, flag, "cleaned")
    writer = csv_writer(output_df, _ROWS_PER_FILE).partitionBy("cleaned")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(root)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read all snapshots committed by :func:`write_snapshots`."""
    if not Folder(spark, root).exists():
        return empty_table(spark, CLEAN_BATCH_SCHEMA)
    return read_csv(spark, root, CLEAN_BATCH_SCHEMA).select(READING_COLUMNS)


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every CSV file under ``root`` as ``file_name, body``, even if truncated or malformed.

    Names sort by run, even when mixed with unpartitioned ``cleaned_<yyyyMMdd_HHmmss>.csv`` files.
    """
    if not Folder(spark, root).exists():
        return empty_table(spark, SNAPSHOT_FILES_SCHEMA)
    files = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    file_name = regexp_extract("_metadata.file_path", r"(cleaned=[^/]*/)?[^/]*$", 0)
    return files.select(translate(file_name, "=", "_"), "value").toDF(
        "file_name", "body"
    )
