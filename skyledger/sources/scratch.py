"""Temporary storage in the cluster's shared checkpoint folder."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import eager_shuffle_cleanup
from skyledger.sources.files import ManagedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    return _create_managed_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet to truncate its lineage. The files are deleted on exit.

    The written table survives executor loss and, unlike ``checkpoint()``, gives downstream
    steps column pruning and accurate size statistics for join planning.
    """
    return IntermediateTables().keep(rows)


class IntermediateTables:
    """Context manager that tracks materialized intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write rows to Parquet and read them back, allowing shuffle files to be cleaned up."""
        spark = rows.sparkSession
        folder = _create_managed_folder(spark, "step")
        with eager_shuffle_cleanup(spark):
            rows.write.parquet(f"{folder.path}/rows")
        table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
        self._tables.append((table, folder))
        return table

    def retain(self, table: DataFrame) -> DataFrame:
        """Exclude a result table from cleanup so it can be used after the ``with`` block."""
        self._tables = [entry for entry in self._tables if entry[0] is not table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables immediately, ignoring any that ``keep`` did not write."""
        released_ids = {id(table) for table in tables}
        for table, folder in self._tables:
            if id(table) in released_ids:
                folder.remove()
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in released_ids
        ]


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_folder(spark), f"skyledger-{label}")
    folder.remove_at_exit()
    return folder
