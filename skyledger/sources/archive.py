"""The archive of raw payloads, from which any day can be replayed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from skyledger.functions.naming import archive_date
from skyledger.schemas import PAYLOAD_FILES_SCHEMA
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.loose_files import LooseFiles


def with_archive_date(files_df: DataFrame) -> DataFrame:
    """Add ``archive_date``, parsed from the file name, and drop files without a valid date."""
    return files_df.withColumn("archive_date", archive_date()).filter(
        "archive_date IS NOT NULL"
    )


class Archive(DatePartitionedTable):
    """One complete payload per city slug and UTC day, stored as JSON Lines partitioned by date.

    Each entry is a line rather than a file, so the file count scales with data volume instead of
    the number of cities. ``writes`` counts how many times an entry has been written.
    """

    file_format = "json"
    file_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{PAYLOAD_FILES_SCHEMA}, archive_date date, writes bigint"
        super().__init__(spark, path, schema, ["file_name"], "archive_date")

    def store(self, files_df: DataFrame, *tiebreakers: str) -> None:
        """Upsert payload files by file name, leaving other entries unchanged.

        Incoming files are deduplicated, keeping the latest by ``saved_at``, then ``tiebreakers``.
        """
        self.create()
        sort_key = struct("saved_at", *tiebreakers)
        incoming_df = with_archive_date(files_df).withColumns(
            {"writes": lit(1), "order": sort_key}
        )
        days = self.days_of(incoming_df)
        # Existing entries have a null ``order``, which sorts first, so incoming files replace them.
        latest_payload = max_by(struct("saved_at", "body"), struct("order"))
        merged_df = (
            self.read(days)
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("archive_date", "file_name")
            .agg(latest_payload.alias("last"), F.sum("writes").alias("writes"))
            .select("file_name", "last.*", "archive_date", "writes")
        )
        self.rewrite(merged_df, days)

    def payloads(self, day: date | None = None) -> DataFrame:
        """Read the payloads for one day or all days. Returns no rows if the archive is missing.

        Standalone ``<slug>_<yyyyMMdd>.json`` files in the archive folder are included, so the
        output of a single-machine collector can be replayed without conversion.
        """
        entries_df = self.read([day.isoformat()] if day else None)
        pattern = f"*_{day:%Y%m%d}.json" if day else "*_*.json"
        loose_files_df = LooseFiles(self.spark, self.path, pattern).read()
        return entries_df.drop("writes").unionByName(with_archive_date(loose_files_df))
