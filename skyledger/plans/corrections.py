"""Corrections that delete rows from the history table, quarantining them first.

The quarantine tables are date-partitioned and their inserts are idempotent, so an interrupted
correction can be completed by rerunning it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from skyledger.functions.utc import month_label, utc_date
from skyledger.operators.analyses import monthly_temp_trend
from skyledger.operators.skew import salted_join
from skyledger.operators.spellings import build_canonical_name_map
from skyledger.plans.analyse import export_analyses
from skyledger.schemas import HISTORY_SCHEMA
from skyledger.settings import Settings, Workspace
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.history import HistoryTable
from skyledger.sources.quarantine import write_quarantine
from skyledger.sources.scratch import IntermediateTables


def undo_loads(
    history: HistoryTable,
    workspace: Workspace,
    start: datetime,
    end: datetime,
    settings: Settings = Settings(),
) -> DataFrame:
    """Roll back the rows loaded in ``[start, end)`` and re-export the analyses.

    Returns row counts and the mean temperature before and after, per affected city and month.
    """
    history.create()
    in_period = (col("loaded_at") >= start) & (col("loaded_at") < end)
    undone_table = _get_quarantine_table(history, workspace, "undone", HISTORY_SCHEMA)
    affected_days = undone_table.insert_unseen(history.read().filter(in_period))
    history.rewrite(history.read(affected_days).filter(~in_period), affected_days)
    results = export_analyses(history.read(), workspace.exports, settings)

    original_rows = (
        history.read()
        .union(undone_table.read().filter(in_period))
        .withColumn("date", utc_date())
    )
    join_keys = ["city", "month"]
    previous_trend = monthly_temp_trend(original_rows).selectExpr(
        *join_keys, "avg_temp_c AS old_avg_temp_c"
    )
    return (
        original_rows.groupBy("city", month_label("date").alias("month"))
        .agg(
            count_if(in_period).alias("removed_rows"),
            count_if(~in_period).alias("remaining_rows"),
        )
        .filter("removed_rows > 0")
        .join(previous_trend, join_keys, "left")
        .join(
            results.read("monthly_temp_trend", settings.export_formats[-1]),
            join_keys,
            "left",
        )
    )


def merge_spellings(history: HistoryTable, workspace: Workspace) -> DataFrame:
    """Canonicalise city names and return the history with each row's original ``stored_city``.

    Readings for the same canonical name and timestamp are deduplicated, keeping the lowest id. The
    quarantine records the replaced ``spellings``, the ``displaced`` rows with their ``survivor_id``,
    and the original spelling of each ``renamed`` row. Only affected days are rewritten.
    """
    history.create()
    displaced_table = _get_quarantine_table(
        history, workspace, "displaced", f"{HISTORY_SCHEMA}, survivor_id bigint"
    )
    renamed_table = _get_quarantine_table(
        history,
        workspace,
        "renamed",
        "id bigint, timestamp timestamp, stored_city string",
    )
    with IntermediateTables() as intermediates:
        name_map = intermediates.keep(build_canonical_name_map(history.read()))
        # A city has one row per spelling and timestamp, so each window partition is small.
        survivor_id = F.min("id").over(Window.partitionBy("name", "timestamp"))
        changes = intermediates.keep(
            salted_join(history.read(), name_map, ["city"], "id", sizes=name_map)
            .withColumn("survivor_id", survivor_id)
            .filter("id > survivor_id OR city <> name")
        )
        if affected_days := history.days_of(changes):
            replaced_spellings = name_map.filter("city <> name").select("city", "name")
            write_quarantine(replaced_spellings, workspace.quarantine, "spellings")
            displaced_table.insert_unseen(changes.filter("id > survivor_id"))
            survivors = changes.filter("id = survivor_id")
            renamed_table.insert_unseen(
                survivors.withColumnRenamed("city", "stored_city")
            )
            unchanged_rows = history.read(affected_days).join(
                changes.select("id"), "id", "left_anti"
            )
            survivors = survivors.withColumn("city", col("name")).select(
                history.schema.names
            )
            history.rewrite(unchanged_rows.unionByName(survivors), affected_days)
    merged = history.read().join(renamed_table.read().drop("timestamp"), "id", "left")
    return merged.withColumn("stored_city", coalesce("stored_city", "city"))


def _get_quarantine_table(
    history: HistoryTable, workspace: Workspace, name: str, schema: str
) -> DatePartitionedTable:
    return DatePartitionedTable(
        history.spark, f"{workspace.quarantine}/{name}", schema, ["id"], "timestamp"
    )
