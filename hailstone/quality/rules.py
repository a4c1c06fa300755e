"""Rule types used by the data test suite and the model contracts.

A rule defines which rows violate it and how its failures are counted. ``relations`` is any mapping
from relation name to DataFrame, such as a dict or a ``Relations`` instance.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.money import USD, get_currency
from hailstone.models.validation import TRIP_KEY
from hailstone.quality import checks
from hailstone.quality.currency import has_fractional_cents

Frames = Mapping[str, DataFrame]

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on one or more columns of a relation. A single column may be passed as a string."""

    kind: ClassVar[str]
    relation: str
    columns: str | tuple[str, ...]
    _: KW_ONLY
    severity: str = ERROR

    def __post_init__(self):
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity is {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )
        if isinstance(self.columns, str):
            object.__setattr__(self, "columns", (self.columns,))

    def __str__(self) -> str:
        return f"{self.kind} on {self.relation}({', '.join(self.columns) if len(self.columns) <= 3 else '*'})"

    @property
    def column_name(self) -> str:
        """The column the rule applies to, or '*' for a multi-column rule."""
        return self.columns[0] if len(self.columns) == 1 else "*"

    def reads(self) -> list[tuple[str, str]]:
        """Return every (relation, column) pair the rule references."""
        return [(self.relation, name) for name in self.columns]

    @abstractmethod
    def violations(self, relations: Frames) -> DataFrame:
        """Return the rows or values that violate the rule."""

    def failures(self) -> Column:
        """Return the failure count for each row of ``violations``."""
        return F.lit(1)


class RowRule(Rule):
    """A rule evaluated independently on each row. All row rules on a relation share one scan."""

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows of ``df`` that violate the rule."""

    def violations(self, relations: Frames) -> DataFrame:
        df = relations[self.relation]
        return df.filter(self.is_broken(df))


class NotNull(RowRule):
    """The column must not be null."""

    kind = "not_null"

    def is_broken(self, df: DataFrame) -> Column:
        return F.isnull(self.column_name)


class NonNegative(RowRule):
    """The columns must not contain negative values."""

    kind = "non_negative"

    def is_broken(self, df: DataFrame) -> Column:
        return checks.any_negative(self.columns)


@dataclass(frozen=True)
class Range(RowRule):
    """Non-null values must be within ``bounds``."""

    kind = "range"
    bounds: checks.Bounds

    def is_broken(self, df: DataFrame) -> Column:
        return self.bounds.exclude(F.col(self.column_name))


@dataclass(frozen=True)
class Money(RowRule):
    """Amounts must be whole cents, and the column must not be tagged with a different currency."""

    kind = "money"
    currency: str = USD

    def is_broken(self, df: DataFrame) -> Column:
        if get_currency(df, self.column_name) not in (None, self.currency):
            return F.isnotnull(self.column_name)
        return has_fractional_cents(df, self.column_name)


class Unique(Rule):
    """Non-null values must be unique. Each duplicated value is one failure."""

    kind = "unique"

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_unique(relations[self.relation], self.column_name)


class UniqueCombination(Rule):
    """The combination of columns must be unique. Each duplicated combination is one failure."""

    kind = "unique_combination"

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_unique_combination(relations[self.relation], self.columns)


class Grain(Rule):
    """The relation must have one row per combination of the columns."""

    kind = "grain"

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_grain(relations[self.relation], self.columns)


class PrimaryKey(Rule):
    """The key must be unique and non-null. Each duplicated key and each row with a null in its key is a failure."""

    kind = "primary_key"

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_primary_key(relations[self.relation], self.columns)

    def failures(self) -> Column:
        row_count = F.col("row_count")
        return F.when(F.col("has_null"), row_count).otherwise(0) + (row_count > 1).cast(
            "bigint"
        )


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """The column must be null or one of ``values``. Each distinct invalid value is one failure."""

    kind = "accepted_values"
    values: tuple

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_accepted_values(
            relations[self.relation], {self.column_name: self.values}
        )


@dataclass(frozen=True)
class Relationship(Rule):
    """Non-null values must exist in the parent column. Each orphan row is one failure."""

    kind = "relationships"
    parent: str
    parent_column: str

    def reads(self) -> list[tuple[str, str]]:
        return [*super().reads(), (self.parent, self.parent_column)]

    def violations(self, relations: Frames) -> DataFrame:
        child_df = relations[self.relation]
        parent_df = relations[self.parent]
        return checks.check_relationships(
            child_df, self.column_name, parent_df, self.parent_column
        )

    def failures(self) -> Column:
        return F.col("orphan_rows")


class ForeignKey(Relationship):
    """A ``Relationship`` declared as a foreign key in a model contract."""

    kind = "foreign_key"


class Dependency(Rule):
    """The first column must functionally determine the second. Each violating determinant value is one failure."""

    kind = "dependency"

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_functional_dependency(
            relations[self.relation], *self.columns
        )


@dataclass(frozen=True)
class Reconciles(Rule):
    """The mart's trip counts must sum to the fact table's row count."""

    kind = "reconciles"
    column_name = "*"
    columns: tuple[str, ...] = ("trip_count",)
    fact: str = "fct_trips"

    def reads(self) -> list[tuple[str, str]]:
        return [*super().reads(), (self.fact, "total_amount")]

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_reconciles(
            relations[self.fact], {self.relation: relations[self.relation]}
        )


@dataclass(frozen=True)
class NoDuplicateConflicts(Rule):
    """Duplicate staged records of a trip must not conflict. Each trip with conflicts is one failure."""

    kind = "duplicate_conflicts"
    columns: tuple[str, ...] = (*TRIP_KEY, *checks.CONFLICT_ATTRIBUTES)

    def violations(self, relations: Frames) -> DataFrame:
        return checks.check_duplicate_conflicts(relations[self.relation])
