"""Export results as CSV, JSON or Parquet datasets that round-trip losslessly."""

import json
import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType, TimestampType

from skyledger.functions.utc import format_utc_timestamp
from skyledger.sources.files import Folder

FORMATS = ("csv", "json", "parquet")

# Header row, quotes escaped by doubling, LF line endings and no whitespace trimming.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit their size.
_CSV_ROWS_PER_FILE = 2_000_000


def export_path(root: str, name: str, file_format: str) -> str:
    """Return ``<root>/<name>.<format>``, validating the name to prevent path traversal."""
    if file_format not in FORMATS:
        raise ValueError(f"Unknown format {file_format!r}; choose from {FORMATS}")
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(
            f"Export names hold letters, digits, '_' and '-', unlike {name!r}"
        )
    return f"{root}/{name}.{file_format}"


def write_export(df: DataFrame, root: str, name: str, file_format: str) -> None:
    """Overwrite an export. Row order is preserved when the part files are read in name order."""
    path = export_path(root, name, file_format)
    if file_format == "csv":
        writer = csv_writer(df)
    elif file_format == "json":
        writer = (
            _format_timestamps(df)
            .write.format("json")
            .option("ignoreNullFields", False)
        )
    else:
        writer = df.write.format("parquet").option("compression", "snappy")
    writer.mode("overwrite").save(path)
    Folder(df.sparkSession, path).write_note("_schema", df.schema.json())


def read_export(
    spark: SparkSession,
    root: str,
    name: str,
    file_format: str,
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read an export, defaulting to the schema it was written with."""
    path = export_path(root, name, file_format)
    if schema is None:
        if not (schema_json := Folder(spark, path).read_note("_schema")):
            raise FileNotFoundError(f"There is no complete export in {path}")
        schema = StructType.fromJson(json.loads(schema_json))
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.format(file_format).schema(schema).load(path)


def csv_writer(
    df: DataFrame, rows_per_file: int = _CSV_ROWS_PER_FILE
) -> DataFrameWriter:
    """Return a CSV writer that encodes nulls as empty fields and empty strings as ``""``."""
    writer = _format_timestamps(df).write.format("csv")
    return writer.options(maxRecordsPerFile=rows_per_file, **_CSV_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files written by :func:`csv_writer`."""
    # Spark reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    options = {"multiLine": True, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_DIALECT, **options).csv(path)


def _format_timestamps(df: DataFrame) -> DataFrame:
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    return df.withColumns(
        {name: format_utc_timestamp(f"`{name}`") for name in timestamp_columns}
    )
