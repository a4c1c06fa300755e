"""Tests for language identification on synthetic languages, including saturated filters and noisy labels."""

import zlib

import pytest
from pyspark.sql import functions as F

from hailstone.llm import jobs
from hailstone.llm.language_id import fit_language_filters, identify_languages
from hailstone.runtime import create_small_df
from tests.builders import rows
from tests.llm.corpora import (
    create_documents_df,
    generate_random_text,
    read_table_rows,
    with_clashing_columns,
)

# Eleven languages require two bytes per filter slot. Each alphabet shares half of its letters with the next.
ALPHABETS = {
    f"l{n:02d}": "abcdefghijklmnopqrstuvwxyzαβγδεζ語言文字"[3 * n : 3 * n + 6]
    for n in range(11)
}


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (generate_random_text(n, 150, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(12)
    ]
    records += [
        (generate_random_text(99, 150, ALPHABETS["l05"]), "l00"),
        (None, "ghost"),
        ("unlabelled", None),
        ("", "l01"),
    ]
    return create_small_df(spark, records, "text string, lang string")


@pytest.fixture(scope="module")
def filters(labelled):
    return fit_language_filters(with_clashing_columns(labelled))


def unseen_texts(spark):
    texts = [
        generate_random_text(100 + n, 80, alphabet).upper()
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    return create_documents_df(spark, enumerate(texts))


def test_identifies_language_of_unseen_texts(spark, filters):
    predictions = rows(
        identify_languages(unseen_texts(spark), filters), "doc_id", "lang_pred", "score"
    )
    assert [language for _, language, _ in predictions] == list(ALPHABETS)
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_corrects_for_false_positives_in_saturated_filters(spark, labelled):
    saturated_filters = fit_language_filters(
        labelled, sample_documents=8, max_bytes=1 << 14
    )
    assert (
        saturated_filters.slots.nbytes == 1 << 14
        and saturated_filters.false_positive_rates.min() > 0.2
    )
    predictions = rows(
        identify_languages(unseen_texts(spark), saturated_filters),
        "doc_id",
        "lang_pred",
    )
    assert predictions == list(enumerate(ALPHABETS))
    unknown_lang_df = create_documents_df(
        spark,
        [(1, generate_random_text(1, 3000, "".join(map(chr, range(0x4E00, 0x5200)))))],
    )
    assert (
        rows(identify_languages(unknown_lang_df, saturated_filters), "score")[0] < 0.1
    )


def test_handles_edge_case_rows(spark, filters):
    mixed_lang_text = f"{generate_random_text(1, 30_000, ALPHABETS['l00'])} {generate_random_text(2, 90_000, ALPHABETS['l07'])}"
    texts = [None, "", " \n", "12 + 3 = 🚕", "́", mixed_lang_text, "ЖЖЖ"]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*enumerate(texts), *[(None, "abc cab bac")] * 2])
    )
    result_df = identify_languages(docs_df, filters)
    predictions = rows(result_df, "doc_id", "lang_pred", "score")
    assert [row[1:] for row in predictions[:5]] == [("und", 0.0)] * 5
    assert (
        predictions[5][1] == "l07"
        and predictions[6][1] in ALPHABETS
        and predictions[7] == predictions[8]
    )
    assert result_df.columns.count("score") == 1 and set(
        rows(result_df, "verdict")
    ) == {"mine"}


def test_predicts_undetermined_without_training_labels(spark, labelled, filters):
    empty_filters = fit_language_filters(labelled.filter(F.isnull("lang")))
    result_df = identify_languages(
        create_documents_df(spark, [(1, "abc")]), empty_filters
    )
    assert rows(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(create_documents_df(spark, []), filters).isEmpty()


def test_training_texts_without_letters_contribute_only_labels(spark):
    filters = fit_language_filters(
        create_small_df(spark, [("1", "b"), ("2", "a")], "text string, lang string")
    )
    result_df = identify_languages(create_documents_df(spark, [(1, "abc")]), filters)
    assert rows(result_df, "lang_pred", "score") == [("a", 0.0)]


def test_job_classifies_held_out_documents_without_label_leakage(
    spark, small, tmp_path
):
    true_labels = {row["doc_id"]: row["lang"] for row in read_table_rows(small)}
    held_out_ids = sorted(
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    docs_df = spark.read.parquet(f"{small}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = rows(
        jobs.predict_languages(spark, str(tmp_path)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert predictions == [(doc_id, true_labels[doc_id]) for doc_id in held_out_ids]
