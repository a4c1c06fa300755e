"""Tests that suffix array deduplication matches the brute-force maximal repeats and removed bytes."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hailstone.llm import jobs, repeat_sieve
from hailstone.llm.interval_tree import lcp_intervals
from hailstone.llm.repeats import find_repeats, remove_repeats
from hailstone.llm.tasks import map_batches, materialize_step
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_table_rows,
    with_clashing_columns,
)


def collect_removal_results(docs_df, repeats) -> list[tuple]:
    results = rows(
        remove_repeats(docs_df, repeats), "doc_id", "removed_spans", "kept_bytes"
    )
    return [
        (doc_id, ([tuple(span) for span in spans], bytes(kept_bytes)))
        for doc_id, spans, kept_bytes in results
    ]


def test_lcp_intervals_are_yielded_in_post_order():
    # The suffixes of "banana": a, ana, anana, banana, na, nana.
    assert list(lcp_intervals([1, 3, 0, 0, 2], min_length=1)) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
    ]
    assert list(lcp_intervals([1, 3, 0, 0, 2], min_length=3)) == [(3, 1, 3)]


@pytest.mark.parametrize(("block_bytes", "page_size"), [(1 << 20, 1 << 14), (150, 7)])
def test_groups_include_all_occurrences_across_page_boundaries(
    spark, block_bytes, page_size
):
    rng = random.Random(page_size)
    texts = {
        doc_id: "".join(rng.choices("abé", k=rng.randint(0, 70)))
        for doc_id in range(25)
    }
    passage = generate_random_text(1, 12)
    texts |= {
        30 + n: f"{texts[n][:5]}{passage[n % 4 :]}{texts[n][5:9]}" for n in range(20)
    }
    texts |= {
        -1: "a" * 60,
        60: "a" * 25,
        61: "ab" * 20,
        62: "b" + "ab" * 30,
        63: texts[3],
    }
    docs_df = create_documents_df(spark, texts.items())
    repeats = find_repeats(
        docs_df, min_length=6, depth=20, block_bytes=block_bytes, page_size=page_size
    )

    expected = brute_force.find_maximal_repeats(texts, 6)
    actual = defaultdict(list)
    assert max(map(len, expected)) > 60
    for repeat, doc_id, start in rows(
        repeats.occurrences(), "repeat", "doc_id", "start"
    ):
        actual[bytes(repeat)].append((doc_id, start))
    assert actual == expected
    groups = rows(repeats.groups(), "repeat", "first_doc_id", "n_occurrences")
    assert groups == sorted(
        (repeat, occurrences[0][0], len(occurrences))
        for repeat, occurrences in expected.items()
    )
    assert dict(
        collect_removal_results(docs_df, repeats)
    ) == brute_force.remove_repeated_spans(texts, 6)


def test_repeats_longer_than_depth_are_not_truncated(spark):
    text = generate_random_text(3, 4000, "abcdefgh")
    edited = f"{text[:2048]}!{text[2049:]}"
    records = [
        (1, text),
        (2, f"<{text}>"),
        *[(3, edited)] * 2,
        (3, "another text"),
        (4, None),
        (None, text),
    ]
    repeats = find_repeats(with_clashing_columns(create_documents_df(spark, records)))
    full_text = text.encode()
    prefix = text[:2048].encode()
    suffix = text[2049:].encode()
    assert rows(repeats.groups()) == sorted(
        [(full_text, 1, 2), (prefix, 1, 4), (suffix, 1, 4)]
    )
    expected = {
        full_text: [(1, 0), (2, 1)],
        prefix: [(1, 0), (2, 1), (3, 0), (3, 0)],
        suffix: [(1, 2049), (2, 2050), (3, 2049), (3, 2049)],
    }
    assert rows(repeats.occurrences()) == sorted(
        (repeat, *occurrence) for repeat in expected for occurrence in expected[repeat]
    )


def test_handles_edge_case_rows(spark):
    passage = generate_random_text(7, 30, "abcdefgh")[:50]
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:49]})",
        passage[:25],
        passage[25:],
    ]
    texts += [
        f"{long_text[:200_000]}!{long_text[200_001:]}",
        generate_random_text(99_999, 20) * 3,
    ]
    texts = {2**62 + i: text for i, text in enumerate(texts)}
    duplicates = [(2**62 + 8, texts[2**62 + 8]), (2**62 + 23, f"[{passage}]")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*texts.items(), *duplicates, (None, passage)])
    )

    expected = brute_force.remove_repeated_spans(texts, 50)
    assert expected[2**62 + 23] == ([(1, 51)], b"[]")
    expected_rows = sorted(
        [*expected.items(), *((doc_id, expected[doc_id]) for doc_id, _ in duplicates)]
    )
    assert collect_removal_results(docs_df, find_repeats(docs_df)) == [
        *expected_rows,
        (None, ([], passage.encode())),
    ]


@pytest.mark.parametrize(
    "texts", [[], [generate_random_text(1, 40), generate_random_text(2, 40)]]
)
def test_corpus_without_repeats_is_unchanged(spark, texts):
    docs_df = create_documents_df(spark, enumerate(texts))
    repeats = find_repeats(docs_df)
    assert collect_removal_results(docs_df, repeats) == [
        (n, ([], text.encode())) for n, text in enumerate(texts)
    ]
    assert repeats.groups().isEmpty()


def test_large_rows_use_small_row_groups_and_arrow_batches(spark):
    def generate_large_rows(batches):
        for seed in range(24):
            yield pa.record_batch({"data": [random.Random(seed).randbytes(2**20)]})

    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [batch.num_rows]})

    session = spark.newSession()
    session.conf.set("parquet.block.size", 2**28)
    original_conf = session.conf.getAll
    large_rows_df = materialize_step(
        session,
        lambda: map_batches(
            session.range(0, 1, 1, 1), generate_large_rows, "data binary"
        ),
    )
    batch_sizes_df = materialize_step(
        session,
        lambda: map_batches(large_rows_df.coalesce(1), count_batch_rows, "n_rows long"),
    )
    batch_sizes = rows(batch_sizes_df, "n_rows")
    assert sum(batch_sizes) == 24 and max(batch_sizes) <= 2
    (metadata,) = map(pq.read_metadata, large_rows_df.inputFiles())
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)) <= 4
    )
    assert session.conf.getAll == original_conf


def test_fills_blocks_across_arrow_batch_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    text = F.format_string("%010d", "id").cast("binary")
    spans_df = (
        session.range(0, 23, 1, 1)
        .select("id", "id", text)
        .toDF("doc_id", "start", "text")
    )
    ids_per_block = [list(range(23))[start : start + 5] for start in range(0, 23, 5)]
    expected = [
        (ids, ids, b"".join(b"%010d" % doc_id for doc_id in ids))
        for ids in ids_per_block
    ]
    assert (
        rows(repeat_sieve._build_blocks(spans_df, 50), "doc_ids", "starts", "data")
        == expected
    )


def test_job_matches_brute_force(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small)}
    assert rows(jobs.find_repeated_passages(spark, small)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
            texts, 50
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
