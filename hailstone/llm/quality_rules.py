"""Document quality filtering based on text metrics and per-host template (boilerplate) lines.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.documents import (
    WORD_PATTERN,
    restore_columns,
    row_key,
    stash_columns,
    text_or_empty,
    split_words,
)
from hailstone.llm.lines import hash_lines, without_lines
from hailstone.operators.skew import skew_join
from hailstone.runtime import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for detecting template lines and short, repetitive or depleted documents.

    A template line appears in more than ``line_documents`` of a host's documents and in more than
    ``line_share`` of them. A document is depleted if removing its template lines leaves fewer than
    ``min_words_left`` words, or less than ``min_share_left`` of its original word count.

    For large hosts, the share threshold is capped at ``line_ceiling`` documents. Lines that qualify
    only because of this cap are retained if the document would otherwise be depleted: they are body
    text shared with its duplicates, and deduplication should still be able to keep one copy.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 3
    line_share: float = 0.005
    min_words_left: int = 20
    min_share_left: float = 0.3
    line_ceiling: int = 10


def apply_quality_rules(
    docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add quality metrics, text with template lines removed, and filter flags to every row of ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and markup characters.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the document.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the document.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``clean_text``, ``n_removed_lines``, ``n_removed_words``, ``depleted``: see ``QualityLimits``.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Null text is measured as empty, fails the checks, and stays null. Rows with a null host are grouped
    as one host. Rows with the same ``doc_id`` (including null) count as one document but are evaluated
    individually. Input columns that share a name with an output column are overwritten; all others
    pass through. Empty input returns no rows.
    """
    lines = hash_lines(docs, host).withColumn("host_line", F.struct("host", "line"))
    metrics_df = _with_quality_metrics(
        stash_columns(docs, key=row_key(host), text=F.col("text"))
    )
    cleaned_df = _remove_template_lines(
        metrics_df, lines, _find_template_lines(docs, lines, host, limits), limits
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_depleted = _has_too_few_words_left(F.col("n_removed_words"), limits)
    columns = {
        name: F.col(name)
        for name in (
            *METRIC_COLUMNS,
            "clean_text",
            "n_removed_lines",
            "n_removed_words",
        )
    }
    flags = {
        "base_failed": base_failed,
        "depleted": is_depleted,
        "kept": ~base_failed & ~is_depleted,
    }
    return restore_columns(cleaned_df, docs, **columns, **flags)


def _find_template_lines(
    docs: DataFrame, lines: DataFrame, host: str, limits: QualityLimits
) -> DataFrame:
    host_docs = docs.select(F.xxhash64(host).alias("host"), "doc_id").distinct()
    host_counts = materialize(
        host_docs.groupBy("host").agg(F.count("*").alias("host_documents"))
    )
    line_docs = lines.select("host", "line", "key.doc_id").distinct()
    line_counts = line_docs.groupBy("host", "line").agg(
        F.count("*").alias("occurrences")
    )
    frequent_lines = materialize(
        line_counts.filter(F.col("occurrences") > limits.line_documents)
    )
    return materialize(
        skew_join(frequent_lines, host_counts, "host", "host_documents")
        .withColumn(
            "over_share",
            F.col("occurrences") > limits.line_share * F.col("host_documents"),
        )
        .filter(F.col("over_share") | (F.col("occurrences") > limits.line_ceiling))
        .select(
            F.struct("host", "line").alias("host_line"), "occurrences", "over_share"
        )
    )


def _remove_template_lines(
    metrics_df: DataFrame,
    lines: DataFrame,
    template_lines: DataFrame,
    limits: QualityLimits,
) -> DataFrame:
    def aggregate_removals(should_remove: Column) -> Column:
        line_numbers, n_words = (
            F.when(should_remove, F.col(name)) for name in ("line_no", "n_words")
        )
        return F.struct(
            F.collect_list(line_numbers).alias("lines"), F.sum(n_words).alias("words")
        )

    removals_df = materialize(
        skew_join(lines, template_lines, "host_line", "occurrences")
        .select("key", "line_no", "n_words", "over_share")
        .distinct()
        .groupBy("key")
        .agg(
            aggregate_removals(F.lit(True)).alias("whole"),
            aggregate_removals(F.col("over_share")).alias("by_share"),
        )
    )
    removed = F.when(
        _has_too_few_words_left(F.col("whole.words"), limits), F.col("by_share")
    ).otherwise(F.col("whole"))
    return metrics_df.join(removals_df, "key", "left").withColumns(
        {
            "clean_text": F.coalesce(
                without_lines(F.col("text"), removed["lines"]), "text"
            ),
            "n_removed_lines": F.coalesce(
                F.array_size(removed["lines"]), F.lit(0)
            ).cast("long"),
            "n_removed_words": F.coalesce(removed["words"], F.lit(0)),
        }
    )


def _has_too_few_words_left(n_removed_words: Column, limits: QualityLimits) -> Column:
    n_words = F.col("n_words")
    min_remaining = F.greatest(
        F.lit(limits.min_words_left), limits.min_share_left * n_words
    )
    return (n_removed_words > 0) & (n_words - n_removed_words < min_remaining)


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    text = text_or_empty()
    tokens = F.col("words")
    lines = F.col("worded_lines")
    tokenized_df = df.withColumns(
        {
            "words": split_words(text),
            "worded_lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    ).withColumn("windows", _sorted_windows(tokens))
    metric_exprs = (
        F.size(tokens),
        F.length(F.concat_ws("", tokens)),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _count_repeated_words(F.col("windows")),
    )
    metrics = F.struct(
        *(
            expr.cast("long").alias(name)
            for name, expr in zip(METRIC_COLUMNS, metric_exprs)
        )
    )
    # The generator blocks predicate pushdown, so downstream filters can't make Spark recompute the metrics.
    return tokenized_df.select(*df.columns, F.inline(F.array(metrics)))


def _sorted_windows(tokens: Column) -> Column:
    """Return each word trigram with its position, sorted so that identical trigrams are adjacent."""
    n_windows = F.greatest(F.size(tokens) - (WINDOW_WORDS - 1), F.lit(0))
    shifted_tokens = [
        F.slice(tokens, shift + 1, n_windows).alias(f"word_{shift}")
        for shift in range(WINDOW_WORDS)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows).alias("place")
    return F.sort_array(F.arrays_zip(*shifted_tokens, positions))


def _count_repeated_words(windows: Column) -> Column:
    def get_repeated_positions(window: Column, index: Column) -> Column:
        next_window = F.get(windows, index + 1)
        is_duplicate = F.lit(True)
        for shift in reversed(range(WINDOW_WORDS)):
            is_duplicate &= window[f"word_{shift}"] == next_window[f"word_{shift}"]
        positions = [
            ngram["place"] + shift
            for ngram in (window, next_window)
            for shift in range(WINDOW_WORDS)
        ]
        return F.when(is_duplicate, F.array(*positions))

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(windows, get_repeated_positions)))
        )
    )
