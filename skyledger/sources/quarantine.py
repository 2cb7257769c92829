"""Quarantine invalid input for later inspection."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """Parquet output path and row count of one quarantined batch."""

    path: str
    count: int


def write_quarantine(
    df: DataFrame, root: str, kind: str, label: str | None = None
) -> QuarantineResult:
    """Write rejected rows to ``<root>/<kind>/batch=<label>``.

    The label defaults to the current time. Streams pass a deterministic label so that a batch
    replayed after a restart is not stored twice.
    """
    path = (
        f"{root}/{kind}/batch={label or datetime.now(UTC).strftime('%Y%m%d_%H%M%S_%f')}"
    )
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    count = observation.get["rows"]
    log.info("Set %d rows aside in %s", count, path)
    return QuarantineResult(path, count)
