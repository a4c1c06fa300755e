"""Ridge regression with Spark ML, trained on weighted aggregates instead of individual rows.

Numeric features are binned, and rows with identical features are aggregated into one weighted row.
The fact table is therefore scanned once, and solver iterations cost no more for a longer history.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.numbers import finite_or_null, is_finite
from hailstone.runtime import checkpoint

# Numeric features are log-scaled and, for training, rounded to this many bins per unit.
_STEPS_PER_UNIT = 10


@dataclass(frozen=True)
class Regression:
    """Specification of a regression model: its label and its categorical and numeric features.

    ``family`` is 'gaussian', 'binomial' or 'poisson'. A null or unseen category has no effect
    of its own, and missing numeric values are imputed as zero. ``prior_rows`` is the ridge penalty:
    roughly the row count at which a category's observed effect is shrunk by half.
    """

    label: Column
    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    family: str = "gaussian"
    prior_rows: float = 10.0

    def fit(self, df: DataFrame, weight: Column | None = None) -> PipelineModel | None:
        """Fit the model on rows with a finite label, or return None if there are none."""
        weight = F.lit(1.0) if weight is None else weight
        binned_cols = {
            name: F.rint(F.col(name) * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
            for name in self._named("number")
        }
        aggregated_df = checkpoint(
            df.filter(is_finite(self.label))
            .select(
                *self._features(),
                (self.label * weight).alias("total"),
                weight.alias("weight"),
            )
            .withColumns(binned_cols)
            .groupBy(*self._named("category"), *binned_cols)
            .agg(
                (F.sum("total") / F.sum("weight")).alias("label"),
                F.sum("weight").alias("weight"),
            )
        )
        total_weight = aggregated_df.agg(F.sum("weight")).first()[0]
        if not total_weight:
            return None
        category_cols, index_cols, one_hot_cols = (
            self._named(prefix) for prefix in ("category", "index", "flags")
        )
        stages = [
            StringIndexer(
                inputCols=category_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*binned_cols, *one_hot_cols], outputCol="features"
            ),
            self._estimator(penalty=self.prior_rows / total_weight),
        ]
        return Pipeline(stages=stages).fit(aggregated_df)

    def predict(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add the expected label as a ``prediction`` column, which is null if ``model`` is None."""
        if model is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        return model.transform(df.select("*", *self._features())).select(
            *df.columns, "prediction"
        )

    def _named(self, prefix: str) -> list[str]:
        return [
            f"{prefix}_{name}"
            for name in (self.numbers if prefix == "number" else self.categories)
        ]

    def _features(self) -> list[Column]:
        string_cols = [
            F.coalesce(col.cast("string"), F.lit("null"))
            for col in self.categories.values()
        ]
        # Add a prefix because Spark ML rejects an empty string as a category.
        features = [F.concat(F.lit("="), col) for col in string_cols]
        features += [
            F.zeroifnull(finite_or_null(col.cast("double")))
            for col in self.numbers.values()
        ]
        names = self._named("category") + self._named("number")
        return [col.alias(name) for name, col in zip(names, features)]

    def _estimator(self, penalty: float) -> Estimator:
        if self.family == "gaussian":
            return LinearRegression(
                weightCol="weight", regParam=penalty, standardization=False
            )
        return GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=penalty
        )
