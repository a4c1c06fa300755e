"""Tests that per-host template lines and cross-site boilerplate are removed and other lines are preserved."""

import re

import pytest
from pyspark.sql import functions as F

from hailstone.definitions import build_sql_definition
from hailstone.llm import jobs
from hailstone.llm.line_spread import remove_cross_site_lines, find_cross_site_lines
from hailstone.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityLimits,
    apply_quality_rules,
)
from tests.builders import rows
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)


def test_quality_metrics_match_brute_force_on_edge_cases(spark):
    records = [*enumerate([*EDGE_CASE_TEXTS, "a b c d a b c", "a a a a", "a b a b\na"])]
    records += [(None, generate_random_text(1, 60))] * 2
    result_df = apply_quality_rules(
        with_clashing_columns(create_documents_df(spark, records))
    )
    assert rows(result_df, "doc_id", *METRIC_COLUMNS, "clean_text", "words") == [
        (doc_id, *brute_force.compute_quality_metrics(text), text, "mine")
        for doc_id, text in records
    ]
    assert [name for name in result_df.columns if name.lower() == "kept"] == ["kept"]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = f"{generate_random_text(1, 25)} {generate_random_text(1, 25)}"
    texts = [
        generate_random_text(2, 49),
        generate_random_text(3, 50),
        f"{repeated_text} {generate_random_text(4, 49)}",
        f"{repeated_text} {generate_random_text(5, 50)}",
    ]
    actual = rows(
        apply_quality_rules(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


@pytest.mark.parametrize("host", ["shop", None])
def test_template_lines_require_min_document_frequency_per_host(spark, host):
    menu = generate_random_text(100, 60)
    slogan = "three documents say this"
    records = [
        (
            0,
            f"{menu}\n{generate_random_text(0, 50)}\nPage 1 of 7\n{slogan}\n{slogan}",
            host,
        ),
        *[
            (
                1,
                f"{menu.upper()}\n\n{generate_random_text(1, 50)}\n page  22 of 7\r\n{slogan}",
                host,
            )
        ]
        * 2,
        (2, f"{menu}\n{generate_random_text(2, 5)}\nPage 3 of 7\n{slogan}", host),
        (3, f"{menu}\nPage 4 of 7", host),
        (4, f"{menu}\nPage 5 of 7", "elsewhere"),
    ]
    result_df = apply_quality_rules(create_documents_df(spark, records))
    assert rows(
        result_df, "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
    ) == [
        (0, f"{generate_random_text(0, 50)}\n{slogan}\n{slogan}", 2, 64, True),
        *[(1, f"\n{generate_random_text(1, 50)}\n{slogan}", 2, 64, True)] * 2,
        (2, f"{generate_random_text(2, 5)}\n{slogan}", 2, 64, False),
        (3, "", 2, 64, False),
        (4, records[-1][1], 0, 0, True),
    ]


def test_template_lines_must_exceed_share_threshold_on_large_hosts(spark):
    clean_texts = [
        generate_random_text(n, 3) + "\nat the limit" * (n < 10) for n in range(200)
    ]
    texts = [
        text + "\neverywhere" + "\nover it" * (n < 11)
        for n, text in enumerate(clean_texts)
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, enumerate(texts)),
        limits=QualityLimits(line_share=0.05),
    )
    assert rows(result_df, "doc_id", "clean_text") == list(enumerate(clean_texts))


def test_removes_lines_above_frequency_cap_but_preserves_duplicate_bodies(spark):
    # The share threshold alone would require a line to appear in more than 20 of these 4,000 documents.
    body = generate_random_text(5000, 80)
    duplicate_text = generate_random_text(5001, 80)
    clean_texts = [
        generate_random_text(n, 50) + "\nat the ceiling" * (n < 10) for n in range(3970)
    ]
    clean_texts += [duplicate_text] * 15 + [
        f"{body}\n{generate_random_text(6000 + n, 5)}" for n in range(15)
    ]
    texts = [
        text + "\neverywhere" + "\nover it" * (n < 11)
        for n, text in enumerate(clean_texts)
    ]
    result_df = apply_quality_rules(create_documents_df(spark, enumerate(texts)))
    assert rows(
        result_df, "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
    ) == [
        (n, text, *((2, 3) if n < 11 else (1, 1)), True)
        for n, text in enumerate(clean_texts)
    ]


def test_quality_filter_plan_has_no_python_udfs_and_computes_metrics_once(
    spark, small, capsys
):
    apply_quality_rules(spark.read.parquet(f"{small}/documents.parquet")).where(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("sort_array") == 1


def test_removes_lines_that_reach_distinct_site_threshold(spark):
    records = [
        (0, "Cookies 2024\nown\ntwo sites\n\ncookies 1", "a"),
        (1, "two sites\n COOKIES\t7 ", "b"),
        *[(2, "cookies 3", None)] * 2,
        (None, "first\ncookies 4", "a"),
        (None, "cookies 5\nsecond", "a"),
        *(
            (10 + n, text, "a")
            for n, text in enumerate(["two sites"] * 100 + EDGE_CASE_TEXTS)
        ),
    ]
    cleaned_df = remove_cross_site_lines(
        with_clashing_columns(create_documents_df(spark, records)), min_sites=3
    )
    assert rows(
        cleaned_df, "doc_id", "clean_text", "n_removed_lines", "n_removed_words"
    ) == [
        (0, "own\ntwo sites\n", 2, 4),
        (1, "two sites", 1, 2),
        *[(2, "", 1, 2)] * 2,
        *((doc_id, text, 0, 0) for doc_id, text, _ in records[6:]),
        (None, "first", 1, 2),
        (None, "second", 1, 2),
    ]


def test_uses_sketch_estimates_only_far_from_threshold(spark):
    line = F.col("id").alias("line")
    lines_df = spark.range(1, 700).select(
        line, F.explode(F.sequence(F.lit(1), "id")).alias("site")
    )
    hashed_df = lines_df.withColumn("host", F.xxhash64("line", "site"))
    result_df = find_cross_site_lines(hashed_df, min_sites=200, sketch_bits=6)
    site_counts = rows(result_df, "line", "n_sites", "is_exact")
    assert [line for line, _, _ in site_counts] == list(range(200, 700))
    assert all(n_sites == line for line, n_sites, is_exact in site_counts if is_exact)
    assert site_counts[0][2] and not site_counts[-1][2]


@pytest.mark.parametrize("operator", [apply_quality_rules, remove_cross_site_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.cross_site_lines])
def test_jobs_match_sql_definitions(spark, small, job):
    source_dir = small.replace("sf0.001", "sf0.01")
    result_df = job(spark, source_dir)
    assert_matches_sql(result_df, source_dir, build_sql_definition(job.__name__))
    assert not result_df.where("n_removed_lines > 0").isEmpty()
