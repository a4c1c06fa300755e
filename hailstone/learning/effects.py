"""An additive model for groupings too high-cardinality for a coefficient vector, such as routes.

Fitting starts from the global mean. At each level, a group's effect is its mean residual, shrunk
toward zero for small groups. A rare or unseen route therefore falls back on its zone and borough
effects. The model is stored as a table, and scoring is a join.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.operators.frames import union_by_name
from hailstone.runtime import checkpoint, materialize


class GroupingLevel(NamedTuple):
    """Grouping columns, and the group size at which an effect is shrunk by half."""

    columns: list[Column | str]
    prior_rows: float

    @property
    def group(self) -> Column:
        return F.struct(*self.columns).cast("string")


@dataclass(frozen=True)
class GroupEffects:
    """An additive model defined by a label and named grouping levels, ordered from coarse to fine."""

    label: Column
    levels: Mapping[str, GroupingLevel]

    def fit(self, df: DataFrame) -> DataFrame:
        """Fit one ``effect`` per ``level`` and ``group``. Empty input produces an empty model."""
        levels = {"overall": GroupingLevel([F.lit("all")], prior_rows=0), **self.levels}
        residuals = materialize(
            df.filter(self.label.isNotNull())
            .groupBy(*(level.group.alias(name) for name, level in levels.items()))
            .agg(F.sum(self.label).alias("unexplained"), F.count("*").alias("rows"))
        )
        effect_dfs = []
        for name, level in levels.items():
            effect = F.sum("unexplained") / (F.sum("rows") + level.prior_rows)
            effects = checkpoint(residuals.groupBy(name).agg(effect.alias("effect")))
            effect_dfs.append(
                effects.select(
                    F.lit(name).alias("level"), F.col(name).alias("group"), "effect"
                )
            )
            updated_residual = F.col("unexplained") - F.col("rows") * F.col("effect")
            residuals = (
                residuals.join(effects, name)
                .withColumn("unexplained", updated_residual)
                .drop("effect")
            )
        return union_by_name(effect_dfs)

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Add the sum of each row's effects as ``prediction``, which is null if the model is empty."""
        scored_df = df
        for name, level in self.levels.items():
            effects = model.filter(F.col("level") == name).select(
                "group", F.col("effect").alias(f"_{name}")
            )
            scored_df = scored_df.join(
                effects, level.group == F.col("group"), "left"
            ).drop("group")
        global_mean = (
            model.filter(F.col("level") == "overall").select("effect").scalar()
        )
        prediction = sum(
            (F.zeroifnull(f"_{name}") for name in self.levels), global_mean
        )
        return scored_df.select(*df.columns, prediction.alias("prediction"))
