"""Helpers shared by all operators on document tables, which have ``doc_id`` and ``text`` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key(*extra_cols: str) -> Column:
    """Build a join key that identifies a row even if its ``doc_id`` is null or shared with another text."""
    digest = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct(F.col("doc_id").alias("doc_id"), digest.alias("digest"))


def stash_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Append ``working_cols``, renaming the columns of ``docs`` to ``input_<i>`` to avoid name collisions."""
    temp_names = [f"input_{i}" for i in range(len(docs.columns))]
    return docs.select("*", *working_cols.values()).toDF(*temp_names, *working_cols)


def restore_columns(df: DataFrame, docs: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the stashed columns and append ``result_cols``, which replace any columns of the same name."""
    original_names = {
        f"input_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    }
    return df.select(*original_names, *result_cols.values()).toDF(
        *original_names.values(), *result_cols
    )


def with_clean_text(
    docs: DataFrame, clean_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``clean_fn`` and return its rows with the columns of ``docs``, using ``clean_text`` as ``text``.

    ``clean_fn`` receives ``doc_id``, ``text`` and ``source``. ``n_chars`` is recomputed where the text changes.
    """
    cleaned_df = clean_fn(
        stash_columns(
            docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
        )
    )
    columns = {name: F.col(f"input_{i}") for i, name in enumerate(docs.columns)}
    columns["text"] = F.col("clean_text")
    if "n_chars" in columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed_lines") > 0, length).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))
