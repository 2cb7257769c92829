"""Run corpus pipeline stages with checkpoints so that a later application can resume the job."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import eager_shuffle_cleanup
from skyledger.sources.files import Folder, ManagedFolder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageResult(NamedTuple):
    name: str
    docs: DataFrame
    reused: bool  # Whether the result was loaded from an earlier run's checkpoint.


def resume_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> list[StageResult]:
    """Resume from the first stage with no checkpoint in ``work_dir`` and return all stage results.

    Each attempt writes to a new folder and commits it with a marker file, so partial output is
    never read. Checkpoints persist until the caller deletes them. A work directory is tied to one
    ``data_dir`` and one list of stage names, and does not support concurrent runs. Changes to the
    data or a stage's settings are not detected; use a new work directory in that case.
    """
    spark = docs.sparkSession
    work_folder = Folder(spark, work_dir)
    job_spec = json.dumps(
        {"data_dir": data_dir, "stages": [name for name, _ in stages]}
    )
    if not (saved_spec := work_folder.read_note("_job")):
        work_folder.write_note("_job", job_spec)
    elif saved_spec != job_spec:
        raise ValueError(f"{work_dir} holds the results of another job: {saved_spec}")

    results, reused = [], True
    for stage_number, (name, transform) in enumerate(stages, start=1):
        checkpoint_name = work_folder.read_note(f"_finished-{stage_number}")
        reused = (
            reused and bool(checkpoint_name) and work_folder.exists(checkpoint_name)
        )
        if not reused:
            for stale_stage in range(stage_number, len(stages) + 1):
                work_folder.write_note(f"_finished-{stale_stage}", "")
            attempt = ManagedFolder(spark, work_dir, f"{stage_number}-{name}")
            try:
                output = transform(spark, docs, data_dir)
                with eager_shuffle_cleanup(spark):
                    output.write.parquet(f"{attempt.path}/rows")
            except Exception:
                attempt.remove()
                raise
            work_folder.write_note(
                f"_finished-{stage_number}", checkpoint_name := attempt.name
            )
        docs = spark.read.parquet(f"{work_dir}/{checkpoint_name}/rows")
        results.append(StageResult(name, docs, reused))
    return results
