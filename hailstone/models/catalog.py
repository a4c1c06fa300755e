"""Catalog of the twelve warehouse models, with their layers, dependencies and build functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hailstone.models import marts, staging, star, validation
from hailstone.runtime import materialize, tune_parallelism
from hailstone.settings import Settings
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.store import (
    Table,
    TableStore,
    day_partition_expr,
    month_partition_expr,
)
from hailstone.sources.tables import read_table

VIEW_LAYERS = ("staging", "intermediate")
UNTESTED = "untested"

# Locations of the source tables once they are loaded into a store.
RAW_TRIPS = Table("raw/yellow_trips")
RAW_WEATHER = Table("raw/weather_daily")
ZONE_SEED = Table("seeds/zone_lookup")
LOADED_SOURCES = {
    "yellow_trips": RAW_TRIPS,
    "weather_daily": RAW_WEATHER,
    "zone_lookup": ZONE_SEED,
}

# State kept between incremental updates. A full overwrite of the raw trips invalidates the
# metadata entry, and a full overwrite of the fact table invalidates the totals table.
RAW_CHANGES = "raw_changes"
HOURLY_TOTALS = Table("incremental/hourly_trip_totals")


@dataclass(frozen=True)
class Model:
    """A relation definition. ``derive`` takes the run's ``Relations``, then one DataFrame per input."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    partitions: dict[str, str] = field(default_factory=dict)
    compact: bool = False
    unlisted: tuple[str, ...] = ()

    @property
    def is_view(self) -> bool:
        return self.layer in VIEW_LAYERS

    @property
    def table(self) -> Table:
        return Table(
            f"{self.layer}/{self.name}", self.partitions, self.compact, self.unlisted
        )

    @property
    def sql_name(self) -> str:
        """The name of the published relation in Spark SQL."""
        return f"{self.layer}__{self.name}"


def _build_dim_dates(run: "Relations") -> DataFrame:
    bounds = run.settings.calendar_start, run.settings.calendar_end
    return star.dim_dates(star.date_spine(run.spark, *bounds))


# Models are listed in topological order: each comes after its inputs.
MODELS = {
    model.name: model
    for model in (
        Model("zone_lookup", "seeds", (), lambda run: run.source("zone_lookup")),
        Model(
            "stage_trips",
            "staging",
            (),
            lambda run: staging.stage_trips(run.source("yellow_trips")),
        ),
        Model(
            "stage_zones",
            "staging",
            ("zone_lookup",),
            lambda _, seed_df: staging.stage_zones(seed_df),
        ),
        Model(
            "stage_weather",
            "staging",
            (),
            lambda run: staging.stage_weather(run.source("weather_daily")),
        ),
        Model(
            "validated_trips",
            "intermediate",
            ("stage_trips",),
            lambda run, staged_df: validation.validated_trips(staged_df, run.settings),
        ),
        Model(
            "enriched_trips",
            "intermediate",
            ("validated_trips", "stage_zones"),
            lambda _, trips, zones: star.enrich_with_zones(trips, zones),
        ),
        Model(
            "dim_zones",
            "marts",
            ("stage_zones",),
            lambda _, zones: star.dim_zones(zones),
        ),
        Model("dim_dates", "marts", (), _build_dim_dates),
        Model(
            "fct_trips",
            "marts",
            ("enriched_trips",),
            lambda _, enriched_df: star.fct_trips(enriched_df),
            partitions={"day": day_partition_expr("pickup_date")},
            compact=True,
            unlisted=(star.SOURCE_FILE_COLUMN,),
        ),
        Model(
            "daily_zone_performance",
            "marts",
            ("fct_trips", "dim_zones"),
            lambda _, fact_df, zones: marts.daily_zone_performance(fact_df, zones),
            partitions={"month": month_partition_expr("pickup_date")},
            compact=True,
        ),
        Model(
            "daily_weather_trip_summary",
            "marts",
            ("fct_trips", "stage_weather", "dim_dates"),
            lambda _, fact_df, weather, dates: marts.daily_weather_trip_summary(
                fact_df, weather, dates
            ),
        ),
        Model(
            "hourly_demand_patterns",
            "marts",
            ("fct_trips", "dim_dates"),
            lambda _, fact_df, dates: marts.hourly_demand_patterns(fact_df, dates),
        ),
    )
}


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a table store and no raw trips source alongside it."""
    raw_trips_path = f"{folder}/yellow_trips.parquet"
    return TableStore.exists(spark, folder) and not FileSystem(spark, folder).exists(
        raw_trips_path
    )


def mark_untested(store: TableStore) -> None:
    """Reset the data quality results. Call this when tables change so stale results don't apply to new rows."""
    store.notes.update(
        verdict=UNTESTED, contract_verdict=UNTESTED, currency_verdict=UNTESTED
    )


class Relations:
    """The relations of a single run, keyed by name. Each is a lazy plan built on first access.

    ``source`` reads a source table from ``store`` if it is listed in ``loaded``, and from ``folder``
    otherwise. Assigning a stored table to a relation's name makes all downstream relations read
    from that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings | None,
        folder: str | None,
        store: TableStore | None = None,
        loaded: Sequence[str] = (),
    ):
        self.spark = spark
        self.source = cache(self._read_source)
        self._settings = settings
        self._folder = folder
        self._store = store
        self._loaded = list(loaded)
        self._is_opened = False
        self._stored: dict[str, DataFrame] = {}
        self._plans: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> "Relations":
        """Build relations from the source tables in ``folder``, or open it if it is a warehouse."""
        if not is_warehouse(spark, folder):
            return cls(spark, settings, folder)
        run = cls.as_stored(TableStore(spark, folder))
        if settings not in (None, run.settings):
            raise ValueError(f"the warehouse in {folder} was built with other settings")
        return run

    @classmethod
    def over_loaded(cls, store: TableStore, settings: Settings) -> "Relations":
        """Rebuild relations from the raw and seed tables already loaded into ``store``."""
        return cls(store.spark, settings, None, store, LOADED_SOURCES)

    @classmethod
    def as_stored(cls, store: TableStore) -> "Relations":
        """Open an existing warehouse, reading its tables and building its views with the last run's settings."""
        if "settings" not in store.notes:
            raise FileNotFoundError(f"no warehouse has been built in {store.root}")
        metadata = store.notes
        run = cls(
            store.spark,
            Settings.from_json(metadata["settings"]),
            metadata["folder"],
            store,
            metadata["loaded"],
        )
        run._is_opened = True
        return run

    @cached_property
    def settings(self) -> Settings:
        return self._settings or Settings.from_environment()

    def record(self, store: TableStore) -> None:
        """Save the metadata ``as_stored`` needs. Call this in the transaction that publishes the run's tables."""
        store.notes.update(
            settings=self.settings.to_json(), folder=self._folder, loaded=self._loaded
        )
        mark_untested(store)
        store.forget(HOURLY_TOTALS)
        if "yellow_trips" not in self._loaded:
            store.notes.pop(RAW_CHANGES, None)

    def unpublished(self) -> set[str]:
        """Return the tables missing from an opened warehouse. Accessing one builds it without storing it."""
        table_names = [
            name
            for name, model in MODELS.items()
            if self._is_opened and not model.is_view
        ]
        return {name for name in table_names if not self._is_published(name)}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._stored and self._is_published(name):
            self._stored[name] = self._store.read(MODELS[name].table)
        if name in self._stored:
            return self._stored[name]
        if name not in self._plans:
            model = MODELS[name]
            self._plans[name] = model.derive(
                self, *(self[input_name] for input_name in model.inputs)
            )
        return self._plans[name]

    def __setitem__(self, name: str, stored_df: DataFrame) -> None:
        self._stored[name] = stored_df
        stale_names = {name}
        for model in MODELS.values():
            if stale_names.intersection(model.inputs):
                stale_names.add(model.name)
                self._plans.pop(model.name, None)

    def __contains__(self, name: str) -> bool:
        return name in MODELS or name in self._stored

    def fact(self, *columns: str) -> DataFrame:
        """Select ``columns`` from ``fct_trips``, using the stored table if available or else the cheapest plan."""
        if "fct_trips" in self._stored or self._is_published("fct_trips"):
            return self["fct_trips"].select(*columns)
        get_zones = partial(self.__getitem__, "stage_zones")
        return star.build_fact_projection(
            self["stage_trips"], get_zones, self.settings, columns
        )

    def for_storing(self, name: str) -> tuple[Table, DataFrame]:
        """Return a relation's target table and the rows to write. Rebuilding the fact table takes one shuffle."""
        table = MODELS[name].table
        from_staging = self._stored.keys().isdisjoint(
            ("validated_trips", "enriched_trips", "fct_trips")
        )
        if name == "fct_trips" and from_staging and not self._is_published(name):
            return table.as_grouped, star.build_fact_by_day(
                self["stage_trips"], self["stage_zones"], self.settings
            )
        return table, self[name]

    def share_fact(self, *extra_columns: str) -> None:
        """Materialize the fact columns the marts read, plus ``extra_columns``, so deduplication runs once."""
        required_columns = dict.fromkeys(
            [*marts.ZONE_MART_INPUTS, *marts.HOURLY_MART_INPUTS, *extra_columns]
        )
        if not self._is_published("fct_trips"):
            self["fct_trips"] = materialize(self.fact(*required_columns))

    def _is_published(self, name: str) -> bool:
        return self._is_opened and name in MODELS and MODELS[name].table in self._store

    def _read_source(self, name: str) -> DataFrame:
        if name in self._loaded:
            if (table := LOADED_SOURCES[name]) == RAW_TRIPS:
                tune_parallelism(
                    self.spark,
                    sum(map(self._store.folder_size, self._store.folders(table))),
                )
            return self._store.read(table)
        if not self._folder:
            raise FileNotFoundError(f"the warehouse has no source table {name}")
        return read_table(self.spark, self._folder, name)
