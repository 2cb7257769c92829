"""Recovery jobs that restore the history table from the archive or from snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skyledger.operators.cleaning import clean, keep_first
from skyledger.operators.payloads import (
    IS_MALFORMED,
    classify_files,
    payload_counts,
    unpack_payloads,
)
from skyledger.operators.snapshot_lines import parse_snapshots
from skyledger.plans.transform import FILE_ORDER, quarantine_payloads
from skyledger.schemas import READING_KEY, READING_COLUMNS
from skyledger.session import cached, run_concurrently
from skyledger.settings import Settings, Workspace
from skyledger.sources.archive import with_archive_date
from skyledger.sources.history import HistoryTable
from skyledger.sources.quarantine import write_quarantine
from skyledger.sources.scratch import materialize


def validate_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Classify every archive file and copy the malformed ones to quarantine."""
    classified_df = materialize(
        classify_files(files).withColumn(
            "body", expr(f"if({IS_MALFORMED}, body, NULL)")
        )
    )
    write_quarantine(classified_df.filter(IS_MALFORMED), workspace.quarantine, "files")
    return classified_df.drop("saved_at", "body")


def rebuild_history(
    files: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> DataFrame:
    """Rebuild the history from the archive and return file and row counts per archive date.

    Duplicate readings resolve to the earliest archive date, so a single load is equivalent to
    replaying each day in order. Rerunning after an interruption inserts the missing rows and
    returns the same report.
    """
    spark = files.sparkSession
    with cached(unpack_payloads(with_archive_date(files))) as parsed_df:
        quarantine_payloads(parsed_df, workspace.quarantine, settings.strict)
        cleaned_df = clean(
            parsed_df, [*FILE_ORDER, "pos"], settings.bounds, ["archive_date"]
        )
        with (
            cached(cleaned_df.select("archive_date", *READING_COLUMNS)) as cleaned_df,
            cached(keep_first(cleaned_df, ["archive_date"])) as deduped_df,
        ):
            report_df, _ = run_concurrently(
                spark,
                lambda: materialize(
                    _summarise_daily_contributions(parsed_df, cleaned_df, deduped_df)
                ),
                lambda: HistoryTable(spark, workspace.history).load(deduped_df),
            )
    return report_df


def _summarise_daily_contributions(
    parsed_df: DataFrame, cleaned_df: DataFrame, deduped_df: DataFrame
) -> DataFrame:
    report_df = parsed_df.groupBy("archive_date").agg(*payload_counts())
    report_df = report_df.toDF("archive_date", "files", "skipped_files")
    for name, df in {"clean_rows": cleaned_df, "inserted_rows": deduped_df}.items():
        counts_df = df.groupBy("archive_date").agg(count("*").alias(name))
        report_df = report_df.join(counts_df, "archive_date", "left")
    # The unpartitioned window is safe because there is only one row per date.
    running_total = F.sum("inserted_rows").over(Window.orderBy("archive_date"))
    return report_df.fillna(0).withColumn("table_rows", running_total)


def resume_from_snapshots(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Insert missing readings from CSV snapshots and return them with their source file name.

    Deduplication keeps the first valid line by file name and position. Invalid lines are
    quarantined.
    """
    history = HistoryTable(files.sparkSession, workspace.history)
    parsed_df = parse_snapshots(files).withColumn(
        "line", expr("if(reason IS NULL, NULL, line)")
    )
    with cached(parsed_df) as lines_df:
        invalid_df = lines_df.filter("reason IS NOT NULL").select(
            "file_name", "pos", "line", "reason"
        )
        write_quarantine(invalid_df, workspace.quarantine, "snapshot_lines")
        deduped_df = keep_first(lines_df.filter("reason IS NULL"), ["file_name", "pos"])
        batch_df = materialize(deduped_df.select(*READING_COLUMNS, "file_name"))
    load = history.load(batch_df.drop("file_name"))
    inserted_df = (
        history.read(load.days).filter(load.is_inserted()).select(READING_COLUMNS)
    )
    return inserted_df.join(batch_df.select(*READING_KEY, "file_name"), READING_KEY)
