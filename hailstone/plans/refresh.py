"""Full refresh pipeline, from landed files to tested marts."""

from hailstone.models.catalog import Relations
from hailstone.plans.build import GatedBuildResult, publish_tested_layers
from hailstone.plans.ingest import load_raw_sources, load_zones
from hailstone.settings import Settings
from hailstone.sources.store import TableStore


def refresh(
    store: TableStore,
    landing_dir: str,
    start_month: str,
    end_month: str,
    settings: Settings,
) -> GatedBuildResult:
    """Load a range of months and the zone seed, then build and test every layer.

    Each step fully overwrites its tables, so an interrupted run can be retried with the same call.
    """
    load_raw_sources(
        store,
        landing_dir,
        start_month,
        end_month,
        settings.trip_file_names,
        settings.weather_site,
    )
    load_zones(store, landing_dir)
    return publish_tested_layers(Relations.over_loaded(store, settings), store)
