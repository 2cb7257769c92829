"""A content-addressed archive of WARC records, stored in two Parquet tables.

``payloads`` holds deduplicated payloads keyed by SHA-256. ``heads`` holds every record's exact
header bytes and its payload's digest. Joining them reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    sha2,
    when,
)

from skyledger.llm.warc import split_records
from skyledger.operators.skew import salted_join
from skyledger.session import eager_shuffle_cleanup
from skyledger.sources.files import Folder
from skyledger.sources.scratch import IntermediateTables
from skyledger.sources.tables import empty_table

_SCHEMAS = {
    "heads": "digest binary, head binary",
    "payloads": "digest binary, payload binary",
}
_DIGEST = "unhex(sha2(payload, 256))"


@dataclass(frozen=True)
class ContentArchive:
    """A single-writer archive in a folder on any file system that Spark can write to."""

    spark: SparkSession
    folder: str

    def store(self, records: DataFrame) -> None:
        """Append records that are not already archived. Null records are ignored.

        Duplicate records within one call are all kept. Payloads are committed before the headers
        that reference them, so an interrupted call can be safely retried.
        """
        with IntermediateTables() as intermediates:
            digest_expr = f"if(length(payload) > 0, {_DIGEST}, NULL) AS digest"
            record_parts = intermediates.keep(
                split_records(records).selectExpr(digest_expr, "*")
            )
            payloads = record_parts.filter("digest IS NOT NULL").select(
                "digest", "payload"
            )
            # Deduplicate on both digest and payload bytes, so hash collisions are not merged.
            new_rows = payloads.distinct().join(
                self._table("payloads"), "digest", "left_anti"
            )
            self._append("payloads", new_rows)

            record_key = sha2(concat("head", coalesce("digest", lit(b""))), 256).alias(
                "name"
            )
            headers = record_parts.filter("head IS NOT NULL").select(
                "digest", "head", record_key
            )
            new_rows = headers.join(
                self._table("heads").select(record_key), "name", "left_anti"
            )
            self._append("heads", new_rows.drop("name"))

    def records(self) -> DataFrame:
        """Return every stored ``record``. A missing payload or digest mismatch fails the job."""
        headers = self._table("heads")
        payloads = self._table("payloads")
        joined = salted_join(headers, payloads, ["digest"], "head", "left")
        error_message = concat(
            lit("The archived payload is missing or damaged: "), F.hex("digest")
        )
        return joined.select(
            when(col("digest").isNull(), col("head"))
            .when(expr(f"digest = {_DIGEST}"), concat("head", "payload"))
            .otherwise(raise_error(error_message))
            .alias("record")
        )

    def faults(self) -> DataFrame:
        """Return the hex ``digest`` and ``fault`` of each missing, damaged or ambiguous payload."""
        payload_stats = (
            self._table("payloads")
            .groupBy("digest")
            .agg(
                count("*").alias("copies"),
                expr(f"every(digest <=> {_DIGEST}) AS sound"),
            )
        )
        referenced_digests = self._table("heads").select("digest").dropna().distinct()
        fault_expr = """CASE WHEN copies IS NULL THEN 'missing' WHEN NOT sound THEN 'damaged'
            WHEN copies > 1 THEN 'ambiguous' END AS fault"""
        joined = referenced_digests.join(payload_stats, "digest", "full")
        return joined.selectExpr("lower(hex(digest)) AS digest", fault_expr).dropna()

    def _table(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not Folder(self.spark, path).exists():
            return empty_table(self.spark, _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(path)

    def _append(self, name: str, df: DataFrame) -> None:
        with eager_shuffle_cleanup(self.spark):
            df.write.parquet(f"{self.folder}/{name}", mode="append", compression="zstd")
