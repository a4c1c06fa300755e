"""Run configuration. The run date has no default and is never read from the system clock."""

import json
import os
from dataclasses import asdict, dataclass
from datetime import date

RUN_DATE_ENV_VAR = "HAILSTONE_RUN_DATE"
TRIP_FILE_TEMPLATE = "trips_{month}.parquet"
WEATHER_SITE = "city"


@dataclass(frozen=True)
class TripLimits:
    """Validation thresholds for trip records."""

    earliest_pickup: date = date(2020, 1, 1)
    hours_below: int = 24
    miles_below: float = 200.0
    max_passengers: int = 8


@dataclass(frozen=True)
class Settings:
    """Immutable run settings that keep all relations consistent and make reruns reproducible.

    Pickups after ``run_date`` are rejected. The calendar spans ``calendar_start`` (inclusive) to
    ``calendar_end`` (exclusive). ``weather_site`` and ``time_zone`` identify where the trips take
    place. Only the DST audit uses the time zone; everything else uses local wall-clock time.
    In ``trip_file_names``, ``{month}`` is a placeholder for the ``YYYY-MM`` of a landed file.
    """

    run_date: date
    limits: TripLimits = TripLimits()
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2027, 1, 1)
    trip_file_names: str = TRIP_FILE_TEMPLATE
    weather_site: str = WEATHER_SITE
    time_zone: str = "America/New_York"

    @classmethod
    def from_environment(cls) -> "Settings":
        """Create default settings from the run date environment variable, which the scheduler must set."""
        if RUN_DATE_ENV_VAR not in os.environ:
            raise ValueError(
                f"a run needs a run date: pass settings, or set {RUN_DATE_ENV_VAR}"
            )
        return cls(date.fromisoformat(os.environ[RUN_DATE_ENV_VAR]))

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        values = json.loads(text)
        limits = values.pop("limits")
        limits["earliest_pickup"] = date.fromisoformat(limits["earliest_pickup"])
        for name in ("run_date", "calendar_start", "calendar_end"):
            values[name] = date.fromisoformat(values[name])
        return cls(limits=TripLimits(**limits), **values)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)
