"""Helpers that avoid rebuilding or re-evaluating large or expensive column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the expressions returned by ``build``, keyed by its arguments and the Spark context.

    Building each expression node takes several JVM calls. For staging and validation that adds up
    to half a second, which would otherwise be repeated for every job and streaming micro-batch.
    """

    @lru_cache
    def cached_build(spark_context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however many expressions reference it.

    The optimizer inlines a regular column's expression into every filter that uses it, but a
    generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
