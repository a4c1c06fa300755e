"""Tests that the mixing exponent meets its entropy target and sampling meets each source's token budget."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailstone.llm import jobs
from hailstone.llm.mixing import (
    MixingPolicy,
    sample_mixture,
    solve_exponent,
    select_sampled_documents,
)
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_clashing_columns,
)

# With an exponent of 0.5, these sources have weights 3/4 and 1/4.
SIZES = np.array([9000.0, 1000.0])
ONE_EACH = np.ones(2)
ENTROPY_AT_HALF = -0.75 * np.log2(0.75) - 0.25 * np.log2(0.25)


@pytest.mark.parametrize(
    ("policy", "exponent", "budget"),
    [
        (MixingPolicy(entropy_bits=ENTROPY_AT_HALF), 0.5, 10_000),
        (MixingPolicy(flattening=1, max_epochs=2.5), 0.5, 10_000),
        (
            MixingPolicy(entropy_bits=ENTROPY_AT_HALF, budget=None, max_epochs=1),
            0.5,
            4000,
        ),
        (MixingPolicy(entropy_bits=5, max_epochs=9), 0, 10_000),
        (MixingPolicy(entropy_bits=0.1), 1, 10_000),
        (MixingPolicy(max_epochs=1), 1, 10_000),
    ],
)
def test_exponent_meets_entropy_target_unless_limited_by_max_epochs(
    policy, exponent, budget
):
    assert solve_exponent(SIZES, ONE_EACH, policy) == pytest.approx((exponent, budget))


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixingPolicy(budget=3, max_epochs=2)


@pytest.mark.parametrize("budget", [None, 0.5])
def test_rejects_min_budget_when_budget_is_lower_or_unset(budget):
    with pytest.raises(ValueError, match="min_budget"):
        MixingPolicy(budget=budget, min_budget=0.9)


def test_redistributes_unused_budget_of_exhausted_sources(spark):
    sources = ["a"] * 50 + ["b"] * 40 + ["c"] * 5 + [None] * 5
    docs_df = create_documents_df(
        spark, [(n, "x" * 10, source) for n, source in enumerate(sources)]
    )
    policy = MixingPolicy(flattening=1, min_budget=0.8, max_epochs=1)
    samples = sample_mixture(docs_df, F.length("text"), policy=policy).collect()
    source_counts = Counter(sample.source for sample in samples)
    assert source_counts == {"a": 35, "b": 35, "c": 5, None: 5}
    assert all(
        sample.epoch == 0
        and sample.weight == pytest.approx(source_counts[sample.source] / 80)
        for sample in samples
    )


def test_fills_budgets_with_whole_blocks_reshuffled_each_epoch(spark):
    docs_df = create_documents_df(
        spark, [(n, "x" * 10, "large" if n < 900 else "small") for n in range(1000)]
    )
    policy = MixingPolicy(entropy_bits=ENTROPY_AT_HALF, block_tokens=100)
    columns = "source", "position", "epoch", "block", "doc_id"
    samples = rows(sample_mixture(docs_df, F.length("text"), policy=policy), *columns)
    assert Counter((source, epoch) for source, _, epoch, _, _ in samples) == {
        ("large", 0): 750,
        ("small", 0): 100,
        ("small", 1): 100,
        ("small", 2): 50,
    }
    assert len({(epoch, doc_id) for _, _, epoch, _, doc_id in samples}) == len(samples)
    blocks = [
        key
        for key, _ in groupby(
            (source, epoch, block) for source, _, epoch, block, _ in samples
        )
    ]
    assert len(set(blocks)) == len(blocks)
    first_order, second_order = (
        [block for *source_epoch, block in blocks if source_epoch == ["small", epoch]]
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)
    assert (
        rows(
            sample_mixture(docs_df.repartition(5), F.length("text"), policy=policy),
            *columns,
        )
        == samples
    )


def test_handles_edge_case_rows(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice", None)] * 2,
        (None, "no id", None),
        (51, "", "hollow"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, records))
    samples_df = sample_mixture(
        docs_df, F.length("text"), policy=MixingPolicy(flattening=0, budget=2)
    )
    sampled_docs_df = select_sampled_documents(docs_df, samples_df)
    assert sampled_docs_df.columns == docs_df.columns
    assert Counter(rows(sampled_docs_df, "doc_id")) == {
        **dict.fromkeys(range(len(EDGE_CASE_TEXTS)), 2),
        50: 4,
        None: 2,
    }


def test_empty_input_returns_no_samples(spark, vocabulary):
    assert sample_mixture(
        create_documents_df(spark, []), vocabulary.count(F.col("text"))
    ).isEmpty()


def test_job_meets_source_token_budgets(spark, small):
    by_source = jobs.sample_temperature_mixture(spark, small).groupBy(
        "source", "weight", "budget_tokens"
    )
    source_stats = by_source.agg(
        F.sum("n_tokens").alias("tokens"), F.max("epoch").alias("epoch")
    ).collect()
    assert len(source_stats) == 20 and sum(
        source.weight for source in source_stats
    ) == pytest.approx(1)
    assert all(
        source.epoch < 4 and abs(source.tokens - source.budget_tokens) < 4000
        for source in source_stats
    )
