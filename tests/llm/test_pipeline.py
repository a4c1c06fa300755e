"""Tests that each corpus pipeline stage applies its transformation without modifying clean documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hailstone.runtime import materialize
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)


def test_each_stage_produces_expected_output(spark, vocabulary):
    menu = generate_random_text(500, 60)
    licence = "All of this is made up and free to use."
    clean_texts = {n: generate_random_text(n, 80) for n in range(150)}
    records = [(n, f"{menu}\n{clean_texts[n]}", "hot") for n in range(90)]
    records += [
        (n, clean_texts[n] + f"\n{licence}" * (n < 102), f"site {n % 12}")
        for n in range(90, 150)
    ]
    records += [
        (200, menu, "hot"),
        (201, "too short", "hot"),
        (202, None, None),
        (203, "la " * 99, "hot"),
    ]
    records += [
        (204, clean_texts[120].title().replace("É", "é"), "site 1"),
        records[130],
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, records).withColumn("n_chars", F.length("text"))
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    filtered, cleaned, deduplicated, mixed = (
        rows(df, "doc_id", "text", "n_chars") for df in stage_dfs[1:5]
    )

    expected = [(n, text, len(text)) for n, text in clean_texts.items()]
    assert filtered[:90] == expected[:90] and filtered[90][1].endswith(licence)
    assert (
        [row[0] for row in filtered]
        == [row[0] for row in cleaned]
        == sorted([*clean_texts, 130, 204])
    )
    assert deduplicated == expected
    assert len(set(mixed)) == len(mixed) and set(mixed) < set(expected)
    # Mixing drops 10% of the 150 documents, all from the overrepresented "hot" source.
    assert len(mixed) == 135 and mixed[75:] == expected[90:]
    packed_token_counts = Counter()
    for doc_id, length in rows(stage_dfs[5], "doc_id", "length"):
        packed_token_counts[doc_id] += length
    encoded_texts = brute_force.encode_texts(vocabulary, [text for _, text, _ in mixed])
    assert packed_token_counts == {
        row[0]: len(token_ids) for row, token_ids in zip(mixed, encoded_texts)
    }


@pytest.mark.parametrize(
    ("sizes", "rare", "n_kept"),
    [([50] * 20, "rare", 1000), ([300] + [35] * 20, None, 900)],
)
def test_single_document_source_has_little_effect_on_sample_size(
    spark, sizes, rare, n_kept
):
    # All documents have the same text, so document count is a proxy for token count.
    text = generate_random_text(0, 20)
    sources = [f"site {n}" for n, size in enumerate(sizes) for _ in range(size)]
    records = [(n, text, source) for n, source in enumerate(sources)]
    baseline_ids, ids_with_rare = (
        rows(
            corpus_pipeline.mix_sources(
                spark, create_documents_df(spark, records + extra_records), ""
            ),
            "doc_id",
        )
        for extra_records in ([], [(1000, text, rare)])
    )
    assert len(ids_with_rare) == pytest.approx(len(baseline_ids), rel=0.025)
    assert len(baseline_ids) == n_kept
    assert (
        len(set(ids_with_rare)) == len(ids_with_rare) >= 900 and 1000 in ids_with_rare
    )


@pytest.mark.parametrize(
    ("texts", "survivors"), [([], set()), (EDGE_CASE_TEXTS, {len(EDGE_CASE_TEXTS) - 1})]
)
def test_pipeline_handles_empty_and_edge_case_inputs(spark, tmp_path, texts, survivors):
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == survivors
