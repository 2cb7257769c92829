"""Explicit schema definitions. The library never infers a schema from data."""

from skyledger.settings import MEASURE_COLUMNS

# Natural key of a reading: the city name (matched exactly) and the reading's timestamp.
READING_KEY = ["city", "timestamp"]
MEASURES = list(MEASURE_COLUMNS.values())
READING_COLUMNS = [*READING_KEY, *MEASURES, "anomaly_flag"]

# Array fields under ``hourly`` in a payload. The feed has the same fields as string columns.
HOURLY_FIELDS = ["time", *MEASURE_COLUMNS]

_MEASURES_DDL = (
    "temperature_c double, humidity_pct double, wind_speed_kmh double, "
    "precipitation_mm double, weather_code int"
)
_HOURLY_STRINGS_DDL = ", ".join(f"{field} string" for field in HOURLY_FIELDS)
_HOURLY_ARRAYS_DDL = ", ".join(f"{field}: array<string>" for field in HOURLY_FIELDS)

# Array elements are read as strings so that one malformed value does not invalidate the rest.
# ``_city`` is a variant to distinguish the string "7" from the number 7.
PAYLOAD_SCHEMA = f"_city variant, hourly struct<{_HOURLY_ARRAYS_DDL}>"

LOCATIONS_SCHEMA = "location_id bigint, name string, latitude double, longitude double"
RESPONSES_SCHEMA = (
    "response_id bigint, run_at timestamp, location_id bigint, attempt int, "
    "received_at timestamp, http_status int, elapsed_ms int, body string"
)
PAYLOAD_FILES_SCHEMA = "file_name string, saved_at timestamp, body string"
FEED_SCHEMA = f"reading_id bigint, fetch_id bigint, fetched_at timestamp, city string, {_HOURLY_STRINGS_DDL}"
SNAPSHOT_FILES_SCHEMA = "file_name string, body string"
CLEAN_BATCH_SCHEMA = (
    f"city string, timestamp timestamp, {_MEASURES_DDL}, anomaly_flag boolean"
)
CURRENT_CONDITIONS_SCHEMA = (
    f"city string, timestamp timestamp, {_MEASURES_DDL}, fetched_at timestamp"
)
HISTORY_SCHEMA = (
    f"id bigint, city string, timestamp timestamp, {_MEASURES_DDL}, "
    "anomaly_flag int, loaded_at timestamp"
)

INPUT_TABLE_SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "raw_files": PAYLOAD_FILES_SCHEMA,
    "raw_readings": FEED_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "weather_history": HISTORY_SCHEMA,
}
