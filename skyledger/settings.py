"""Job configuration: API requests, validation rules and output paths."""

from dataclasses import dataclass, fields

# Locations to fetch when none are provided, as (name, latitude, longitude).
DEFAULT_LOCATIONS = (
    ("Cairo", 30.0626, 31.2497),
    ("London", 51.5085, -0.1257),
    ("New York", 40.7143, -74.006),
    ("Tokyo", 35.6895, 139.6917),
    ("Sydney", -33.8679, 151.2073),
)

# Public forecast API used by live runs.
DEFAULT_ENDPOINT = "https://api.open-meteo.com/v1/forecast"

# Maps the API's hourly variables to table column names.
MEASURE_COLUMNS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
    "precipitation": "precipitation_mm",
    "weathercode": "weather_code",
}

WIDE_RANGE_C = 10.0
REFRESH_INTERVAL = "6 hours"

# Maximum number of runs one job can catch up on: about 68 years at four runs per day.
MAX_RUNS = 100_000


@dataclass(frozen=True)
class RequestSettings:
    """Hourly variables and date range for each API request."""

    variables: tuple[str, ...] = tuple(MEASURE_COLUMNS)
    past_days: int = 7
    forecast_days: int = 1


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts, exponential backoff and timeout for a request."""

    attempts: int = 3
    backoff_base: float = 2.0
    timeout_seconds: float = 15.0

    def wait_before(self, attempt: int) -> float:
        """Return the backoff delay in seconds before the given attempt (1-based)."""
        return self.backoff_base ** (attempt - 1) if attempt > 1 else 0.0


@dataclass(frozen=True)
class Bounds:
    """Inclusive range of plausible values. Defaults are for temperatures in degrees Celsius."""

    low: float = -90.0
    high: float = 60.0


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    Malformed payloads and timestamps are quarantined. With ``strict``, the batch then fails;
    otherwise the rest of the batch is loaded.
    """

    request: RequestSettings = RequestSettings()
    retry: RetryPolicy = RetryPolicy()
    bounds: Bounds = Bounds()
    wide_range_c: float = WIDE_RANGE_C
    export_formats: tuple[str, ...] = ("csv", "parquet")
    strict: bool = False


@dataclass(frozen=True)
class Workspace:
    """Storage paths for one deployment, on any file system that Spark can write to."""

    archive: str
    snapshots: str
    quarantine: str
    history: str
    exports: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "Workspace":
        """Return a workspace with each path set to ``<root>/<field name>``."""
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})
