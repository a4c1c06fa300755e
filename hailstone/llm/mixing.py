"""Temperature-based mixing: sample each source in proportion to a power of its token share.

An exponent of 1 keeps the natural distribution, and 0 weights all sources equally. Lowering the
exponent increases the mixture's entropy and upsamples small sources.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.documents import restore_columns, stash_columns
from hailstone.operators.skew import skew_join, prefix_scan
from hailstone.runtime import materialize

BISECTION_ITERATIONS = 60


@dataclass(frozen=True)
class MixingPolicy:
    """Entropy target, token budget and epoch limit for a mixture.

    The entropy of the weights is raised to ``entropy_bits`` or, if that is unset, by the fraction
    ``flattening`` of the gap between the natural and uniform distributions. ``budget`` is the mixture
    size as a multiple of the corpus. No source is read more than ``max_epochs`` times; the exponent is
    raised if needed to enforce this. Without a budget, the mixture ends when the smallest source reaches
    the limit, regardless of how little of the other sources has been sampled.

    If ``min_budget`` is set, sources are capped at the limit instead and the exponent is unchanged. The
    mixture may then fall short of ``budget``, but not of ``min_budget`` times the corpus: any shortfall
    below that is redistributed to the uncapped sources in proportion to their weights.
    """

    entropy_bits: float | None = None
    flattening: float = 0.8
    budget: float | None = 1.0
    max_epochs: float = 4.0
    block_tokens: int = 1 << 16
    seed: int = 0
    min_budget: float | None = None

    def __post_init__(self):
        if self.max_epochs <= 0 or not 0 <= self.flattening <= 1:
            raise ValueError(
                "max_epochs must be positive, and flattening between 0 and 1"
            )
        if self.budget is not None and not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within max_epochs times the corpus"
            )
        if self.min_budget is not None and not 0 < self.min_budget <= (
            self.budget or 0
        ):
            raise ValueError(
                "min_budget must be positive, and needs a budget that is at least as large"
            )


def sample_mixture(
    docs: DataFrame,
    token_count: Column,
    source: str = "source",
    policy: MixingPolicy = MixingPolicy(),
) -> DataFrame:
    """Return one row for each time a document is sampled. ``token_count`` gives the tokens per row.

    Each source's documents are hashed into blocks of about ``block_tokens``. Each ``epoch`` reads the
    blocks in a new permutation until the source's ``budget_tokens`` is met, to the nearest document.
    ``position``, from 0 to 1, is the fraction of that budget already consumed; sorting by it interleaves
    the sources so that any contiguous range reflects their ``weight``. Sampling is deterministic given
    the seed and the input rows.

    Rows with a null source count as one source. Rows with the same source and ``doc_id``, including a
    null one, are sampled together as one document. Null counts are treated as 0, and sources without
    tokens are never sampled. Other columns are ignored. Empty input returns no rows.
    """
    row_sizes = docs.select(
        "doc_id",
        F.col(source).alias("source"),
        F.coalesce(token_count, F.lit(0)).alias("n"),
    )
    doc_sizes = materialize(
        row_sizes.groupBy("doc_id", "source").agg(
            F.sum("n").cast("long").alias("n_tokens")
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("n")
    )
    weights = compute_source_weights(
        materialize(sources.filter(F.col("source_tokens") > 0)), policy
    )

    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source")
    seed = F.lit(policy.seed)
    weighted_docs = skew_join(
        doc_sizes.withColumn("origin", join_key),
        weights.withColumn("origin", join_key).drop("source"),
        "origin",
        "n",
    )
    n_epochs = F.greatest(
        F.ceil(F.col("budget_tokens") / F.col("source_tokens")), F.lit(1)
    )
    n_blocks = F.ceil(F.col("source_tokens") / policy.block_tokens)
    candidates = (
        weighted_docs.withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("block", F.pmod(F.xxhash64(seed, "doc_id"), n_blocks))
        .withColumn("block_lot", F.xxhash64(seed, "source", "epoch", "block"))
        .withColumn("doc_lot", F.xxhash64(seed, "epoch", "doc_id"))
    )
    sort_keys = ["epoch", "block_lot", "doc_lot", "doc_id"]
    cumulative = prefix_scan(
        candidates.drop("origin"),
        sort_keys,
        {"before": (F.sum, "n_tokens")},
        groups=["source"],
    )
    sampled = cumulative.filter(
        2 * F.col("before") + F.col("n_tokens") <= 2 * F.col("budget_tokens")
    )
    position = (F.col("before") / F.greatest("budget_tokens", F.lit(1))).alias(
        "position"
    )
    source_columns = ["weight", "budget_tokens", "exponent"]
    return sampled.select(
        "doc_id", "source", "epoch", "block", "n_tokens", position, *source_columns
    )


def compute_source_weights(sources: DataFrame, policy: MixingPolicy) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget_tokens`` to sources with positive ``source_tokens``.

    The solver only needs a histogram of source sizes. Regardless of the number of sources, a corpus
    of ``n`` tokens has fewer than ``sqrt(2 n)`` distinct sizes.
    """
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    if not len(sizes):
        sizes = counts = np.ones(1)
    exponent, budget = solve_exponent(sizes, counts, policy)
    weight = F.pow("source_tokens", F.lit(exponent)) / float(counts @ sizes**exponent)
    if policy.min_budget is not None:
        shares = sizes**exponent / (counts @ sizes**exponent)
        caps = policy.max_epochs * sizes
        raw_budget = max(
            budget,
            _solve_capped_allocation(
                shares, caps, counts, policy.min_budget * (counts @ sizes)
            ),
        )
        budget = float(counts @ np.minimum(shares * raw_budget, caps))
        weight = (
            F.least(weight * raw_budget, policy.max_epochs * F.col("source_tokens"))
            / budget
        )
    budget_tokens = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget_tokens": budget_tokens}
    )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, policy: MixingPolicy
) -> tuple[float, float]:
    """Return the exponent and token budget, given ``counts[i]`` sources of size ``sizes[i]``."""
    total_tokens = float(counts @ sizes)

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -float(counts @ (weights(exponent) * np.log2(weights(exponent))))

    def max_budget(exponent: float) -> float:
        return policy.max_epochs * float((sizes / weights(exponent)).min())

    target_entropy = policy.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + policy.flattening * (entropy(0) - entropy(1))
    exponent = _bisect_min_exponent(
        lambda candidate: entropy(candidate) <= target_entropy
    )
    if policy.budget is None:
        return exponent, max_budget(exponent)
    budget = policy.budget * total_tokens
    if policy.min_budget is not None:
        return exponent, budget
    return (
        max(
            exponent,
            _bisect_min_exponent(lambda candidate: max_budget(candidate) >= budget),
        ),
        budget,
    )


def select_sampled_documents(
    docs: DataFrame, samples: DataFrame, source: str = "source"
) -> DataFrame:
    """Return each row of ``docs`` once for every time it was sampled."""
    rows = stash_columns(docs, key=F.struct("doc_id", F.col(source).alias("source")))
    return restore_columns(
        rows.join(samples.select(F.struct("doc_id", "source").alias("key")), "key"),
        docs,
    )


def _solve_capped_allocation(
    shares: np.ndarray, caps: np.ndarray, counts: np.ndarray, target_tokens: float
) -> float:
    """Return the budget that, when split by ``shares`` and clipped to ``caps``, totals ``target_tokens``.

    Sources are sorted by size, which is the order in which they reach their caps. For every prefix of
    capped sources, the budget must be large enough for the remaining sources to cover the shortfall.
    """
    capped_tokens = np.cumsum(counts * caps) - counts * caps
    remaining_share = np.cumsum((counts * shares)[::-1])[::-1]
    return float(((target_tokens - capped_tokens) / remaining_share).max())


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies ``predicate``; return 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
