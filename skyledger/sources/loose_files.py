"""Read payloads stored one per file, as written by a single-machine collector."""

from fnmatch import fnmatchcase
from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import PAYLOAD_FILES_SCHEMA
from skyledger.sources.files import Folder
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import (
    BYTES_PER_BATCH,
    empty_table,
    create_file_stream_reader,
)

_TAG_LENGTH = 16


class LooseFiles:
    """Recursive file source that loads matching files as rows of ``file_name, saved_at, body``.

    Spark treats files whose names begin with ``_`` or ``.`` as hidden, which affects cities with a
    leading space, for example. These few files are copied to ``copies`` with a hash prefix and read
    from there. For streaming reads, ``copies`` must be a persistent folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, pattern: str, copies: str | None = None
    ):
        self._spark = spark
        self._pattern = pattern
        self._folder = Folder(spark, path)
        self._copies = Folder(spark, copies or create_scratch_folder(spark, "loose"))

    def read(self) -> DataFrame:
        """Read the files as a batch. Return no rows if the top-level folder has no match."""
        if not self._folder.has_match(self._pattern):
            return empty_table(self._spark, PAYLOAD_FILES_SCHEMA)
        return self._load(self._spark.read)

    def follow(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream the files, oldest first. Call :meth:`copy_hidden` periodically while streaming.

        Each path is read only once, so a refetch of the same city and day needs its own subfolder.
        """
        return self._load(create_file_stream_reader(self._spark, bytes_per_batch))

    def copy_hidden(self) -> None:
        """Copy hidden files to names that Spark can list, skipping those already copied."""
        self._copies.make()
        dir_glob = ""
        while self._folder.has_match(f"{dir_glob}*"):
            for path in self._folder.names(f"{dir_glob}[_.]*"):
                name = path.rpartition("/")[2]
                prefixed_name = sha256(path.encode()).hexdigest()[:_TAG_LENGTH] + name
                if fnmatchcase(name, self._pattern) and not self._copies.exists(
                    prefixed_name
                ):
                    self._folder.copy(path, self._copies, prefixed_name)
            dir_glob += "[!_.]*/"

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        self.copy_hidden()
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=self._pattern)
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        visible_df, copied_df = (
            reader.text(folder.path, wholetext=True).selectExpr(
                f"substr({file_name_expr}, {prefix_length + 1}) AS file_name",
                "_metadata.file_modification_time AS saved_at",
                "value AS body",
            )
            for folder, prefix_length in (
                (self._folder, 0),
                (self._copies, _TAG_LENGTH),
            )
        )
        return visible_df.union(copied_df)
