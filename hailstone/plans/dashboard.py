"""Publishing the dashboard's data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.models import marts
from hailstone.models.catalog import Relations
from hailstone.quality.checks import require_reconciled
from hailstone.reports import dashboard
from hailstone.runtime import run_concurrently
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore

HEADLINES = Table("dashboard/headlines")


def publish_dashboard(run: Relations, store: TableStore) -> DataFrame:
    """Replace the five data sets and the headline figures in one commit; return the latter.

    ``run`` should have a stored fact, which all of them then read. Nothing is published unless
    heatmap and weather comparison both add up to the fact's trips within the calendar.
    """
    fact = run["fct_trips"]
    hourly = run["hourly_demand_patterns"]
    reports = {
        dashboard.demand_heatmap: [hourly],
        dashboard.weather_effects: [run["daily_weather_trip_summary"]],
        dashboard.zone_rankings: [run["daily_zone_performance"], run["dim_zones"]],
        dashboard.speed_patterns: [fact],
        dashboard.tipping_patterns: [fact],
    }

    def write(report, inputs: list[DataFrame]) -> DataFrame:
        return store.replace(Table(f"dashboard/{report.__name__}"), report(*inputs))

    in_calendar = marts.join_calendar(fact, run["dim_dates"], "left_semi")
    with store.transaction():
        actions = [
            in_calendar.count,
            *(partial(write, *each) for each in reports.items()),
        ]
        trips, heatmap, effects, rankings, *_ = run_concurrently(run.spark, actions)
        require_reconciled(
            heatmap.select(F.col("day_total").alias("trip_count")), trips
        )
        require_reconciled(effects, trips)
        return store.replace(
            HEADLINES, dashboard.headline_metrics(fact, hourly, rankings, effects)
        )


def publish_dashboard_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Derive the fact once from a folder of source tables, and publish the dashboard from it."""
    run = Relations.over(spark, source, settings)
    run.share_fact(*dashboard.SPEED_INPUTS, *dashboard.TIPPING_INPUTS)
    return publish_dashboard(run, TableStore(spark, target))
