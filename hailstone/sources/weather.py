"""Raw weather archive API responses, whose JSON payloads contain one array per daily measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.reuse import evaluate_once
from hailstone.operators.duplicates import deduplicate
from hailstone.operators.frames import any_of
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.store import Table
from hailstone.sources.tables import WEATHER_RESPONSE_SCHEMA
from hailstone.sources.trip_files import MonthRange

UNUSABLE_RESPONSES = Table("quarantine/weather_responses")

# Maps each measure's API field name to its output column.
MEASURE_ARRAYS = {
    "temperature_2m_max": "temperature_max_c",
    "temperature_2m_min": "temperature_min_c",
    "precipitation_sum": "precipitation_mm",
    "snowfall_sum": "snowfall_cm",
    "wind_speed_10m_max": "wind_speed_max_kmh",
}

DAY_KEY = ("observation_date", "site")

# For each site and day, the row that sorts highest by these columns is the latest revision.
REVISION_ORDER = ("fetched_at", "response_id", "day_index")

_DAILY_SCHEMA = ", ".join(
    ["time array<string>", *(f"{name} array<double>" for name in MEASURE_ARRAYS)]
)
_ENVELOPE_SCHEMA = (
    f"document struct<daily struct<{_DAILY_SCHEMA}>>, closed boolean, unreadable string"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines responses, each with the status of an API call and its raw payload string."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"weather responses have not landed: {path}")
    return spark.read.json(path, schema=WEATHER_RESPONSE_SCHEMA, mode="FAILFAST")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one typed row per day, truncating to its shortest array."""
    arrays = {"observation_date": F.col("daily.time").cast("array<date>")}
    arrays |= {
        column: F.col(f"daily.{name}") for name, column in MEASURE_ARRAYS.items()
    }
    zipped = F.arrays_zip(*(values.alias(name) for name, values in arrays.items()))
    min_length = F.least(
        *(F.size(f"daily.{name}") for name in ("time", *MEASURE_ARRAYS))
    )
    exploded_days = F.posexplode(
        F.when(F.isnull("reason"), F.slice(zipped, 1, min_length))
    )
    return (
        _parse_responses(responses)
        .select(
            "response_id", "site", "fetched_at", exploded_days.alias("day_index", "day")
        )
        .select("response_id", "day_index", "site", "fetched_at", "day.*")
    )


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, with their original columns and a ``reason``."""
    return _parse_responses(responses).filter(F.isnotnull("reason")).drop("daily")


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row for each site and day. All measures come from that row, even if null."""
    return deduplicate(observations, DAY_KEY, [F.desc(name) for name in REVISION_ORDER])


def daily_weather(responses: DataFrame, site: str, months: MonthRange) -> DataFrame:
    """Return the latest observation at ``site`` for each day in ``months``."""
    observations = flatten_responses(responses.filter(F.col("site") == site))
    in_range_df = observations.filter(
        F.col("observation_date").between(months.first_day, months.last_day)
    )
    return get_latest_observations(in_range_df).select(
        "observation_date", *MEASURE_ARRAYS.values()
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Add the payload's ``daily`` arrays, and a rejection ``reason`` if the response is invalid."""
    # Spark's parser ignores trailing text after a JSON document. No trailing text is valid in both
    # an object and a single-element array, so wrap the payload in each to detect it.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    ).eqNullSafe(1)
    envelope = F.concat(
        F.lit('{"document":'), F.col("payload"), F.lit(',"closed":true}')
    )
    parsed = evaluate_once(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON))
    daily = F.col("parsed.document.daily")
    has_valid_dates = F.forall(
        daily["time"],
        lambda day: day.rlike(_DATE_PATTERN) & day.try_cast("date").isNotNull(),
    )
    is_parseable = F.isnull("parsed.unreadable") & F.isnotnull("parsed.closed")
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "failed call")
        .when(F.isnull("payload"), "no payload")
        .when(~is_parseable | ~is_single_value, "malformed document")
        .when(
            any_of(daily[name].isNull() for name in ("time", *MEASURE_ARRAYS)),
            "missing array",
        )
        .when(~has_valid_dates, "impossible date")
    )
    return responses.select("*", parsed.alias("parsed")).select(
        *responses.columns, daily.alias("daily"), reason.alias("reason")
    )
