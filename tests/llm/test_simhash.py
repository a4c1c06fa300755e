"""Test SimHash fingerprints and groups against brute force across sharding and broadcast settings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailstone.llm import jobs
from hailstone.llm.bk_trees import Forest, hamming_distance
from hailstone.llm.documents import row_key
from hailstone.llm.simhash import (
    find_fingerprint_edges,
    keep_representatives,
    find_near_duplicate_groups,
    build_blocking_masks,
)
from hailstone.runtime import materialize, create_small_df
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_table_rows,
    with_clashing_columns,
)


def generate_near_duplicate_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate fingerprints by flipping up to four bits of earlier ones, about a third from the first."""
    rng = np.random.default_rng(seed)
    values = [int(value) for value in rng.integers(0, 2**64, 10, dtype=np.uint64)] + [
        0,
        2**64 - 1,
    ]
    while len(values) < count:
        parent = values[0 if rng.random() < 1 / 3 else rng.integers(len(values))]
        values.append(
            parent
            ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 5), False))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("mask", [0, 0xFF, -1 << 48])
def test_search_returns_exactly_the_nodes_within_radius(mask):
    fingerprints = generate_near_duplicate_fingerprints(1, 900)
    forest = Forest.grow(fingerprints[::2], mask)
    probes = fingerprints[::3]
    actual = sorted(
        pair for probe, node in forest.search(probes, 3) for pair in zip(probe, node)
    )
    is_match = (hamming_distance(probes[:, None], forest.nodes) <= 3) & (
        (probes[:, None] ^ forest.nodes) & mask == 0
    )
    assert actual == list(zip(*np.nonzero(is_match)))
    parents, distances = np.divmod(forest.edges, 65)
    assert (
        hamming_distance(forest.nodes[parents], forest.nodes[-len(parents) :])
        == distances
    ).all()


@pytest.mark.parametrize(("count", "n_masks"), [(10**3, 4), (10**8, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_a_blocking_key_unchanged(count, n_masks):
    masks = np.array(build_blocking_masks(3, count)).view(np.uint64)
    bits = 1 << np.arange(64, dtype=np.uint64)
    flipped = (bits[:, None, None] | bits[:, None] | bits).ravel()
    assert len(masks) == n_masks and (flipped[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize(
    ("shard_size", "broadcast_nodes"), [(1 << 16, 0), (60, 0), (60, 1 << 18)]
)
def test_sharding_preserves_connected_components(spark, shard_size, broadcast_nodes):
    values = generate_near_duplicate_fingerprints(2, 700).tolist()
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    groups = {value: {value} for value in values}
    for a, b in find_fingerprint_edges(
        fingerprints_df, 3, shard_size, broadcast_nodes
    ).collect():
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    expected = brute_force.hamming_components({value: value for value in values}, 3)
    assert {value: min(group) for value, group in groups.items()} == expected


def test_near_duplicate_grouping_handles_edge_case_rows(spark):
    base_words = generate_random_text(1, 2000).split()
    variants = [
        " ".join(["changed"] * (8 * step) + base_words[8 * step :]) for step in range(4)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "two words",
                "École",
                "école",
                *variants,
                *["Same thing"] * 100,
            ]
        )
    )
    records = [*texts.items(), (3, "one"), (None, "one"), (None, "nameless")]
    docs_df = with_clashing_columns(create_documents_df(spark, records[::-1]))
    groups_df = find_near_duplicate_groups(docs_df)

    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.hamming_components(fingerprints, 3)
    expected = sorted(
        (doc_id, component_ids[doc_id], fingerprints[doc_id]) for doc_id in [*texts, 3]
    )
    expected += [
        (None, 3, fingerprints[3]),
        (None, None, brute_force.simhash("nameless")),
    ]
    actual = rows(groups_df, "doc_id", "component_id", "fingerprint")
    assert [
        (doc_id, component_id, fingerprint % 2**64)
        for doc_id, component_id, fingerprint in actual
    ] == expected
    deduped_df = keep_representatives(docs_df, groups_df)
    assert deduped_df.columns == docs_df.columns and rows(deduped_df, "doc_id") == [
        *sorted(set(component_ids.values())),
        None,
    ]


def test_keep_representatives_shuffles_texts_once(spark, small, capsys):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = no_broadcast_session.read.parquet(f"{small}/documents.parquet")
    groups_df = materialize(
        docs_df.select(row_key().alias("key"), F.lit(True).alias("is_representative"))
    )
    keep_representatives(docs_df, groups_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert (
        "WindowGroupLimit" in plan.split("Exchange")[1]
    ), "repeats of a row must go before the shuffle"


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_simhash_job_matches_brute_force(spark, small):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in read_table_rows(small)
    }
    component_ids = brute_force.hamming_components(fingerprints, 3)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert rows(jobs.find_simhash_components(spark, small)) == expected
