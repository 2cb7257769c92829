"""Naming conventions for archive entries and snapshots."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, expr, translate

from skyledger.functions.utc import utc_date, format_utc_timestamp


def slugify(city: str) -> Column:
    """Lowercase the name and replace spaces with underscores. Different names can share a slug."""
    return expr(f"replace(lower({city}), ' ', '_')")


def archive_file_name(city: str, saved_at: str) -> Column:
    """Build the file name ``<slug>_<yyyyMMdd>.json``, or null if the city is null."""
    return concat(slugify(city), date_format(utc_date(saved_at), "'_'yyyyMMdd'.json'"))


def archive_date(file_name: str = "file_name") -> Column:
    """Parse the date from a ``_yyyyMMdd.json`` suffix. Return null if it is missing or invalid."""
    date_parts = f"substr({file_name}, -13, 4), substr({file_name}, -9, 2), substr({file_name}, -7, 2)"
    return expr(rf"""
        CASE WHEN {file_name} RLIKE r'_(?!0000)\d{{8}}\.json\z'
             THEN try_cast(concat_ws('-', {date_parts}) AS date)
        END""")


def run_stamp(run_at: str = "run_at") -> Column:
    """Format the run timestamp as ``yyyyMMdd_HHmmss`` in UTC."""
    return translate(
        format_utc_timestamp(run_at, suffix="", fraction=False), " -:", "_"
    )
