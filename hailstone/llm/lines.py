"""Hashing the lines of documents, and taking chosen lines out again, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.documents import row_key, text_or_empty
from hailstone.operators.skew import skew_join
from hailstone.runtime import materialize


def hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """A stored row for each line with a word: ``key``, ``host``, ``line_no``, ``line``, ``n_words``.

    ``host`` and ``line`` are hashes, so no text is shuffled. Lines hash alike if they differ only in
    case, spacing or the value of numbers, as a dated footer does from one page to the next.
    """
    spaced = F.regexp_replace(
        F.lower(text_or_empty()), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " "
    )
    lines = docs.select(
        row_key(host).alias("key"),
        F.xxhash64(host).alias("host"),
        F.split(F.regexp_replace(spaced, "[0-9]+", "0"), "\n").alias("lines"),
    ).select("key", "host", F.posexplode("lines").alias("line_no", "line"))
    line = F.trim("line")
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return materialize(
        lines.filter(line != "").select(
            "key",
            "host",
            "line_no",
            F.xxhash64(line).alias("line"),
            (spaces + 1).alias("n_words"),
        )
    )


def remove_lines(
    frame: DataFrame, lines: DataFrame, unwanted: DataFrame, on: str
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines`` and ``n_removed_words`` to rows of ``key`` and ``text``.

    ``unwanted`` is a stored table of values of the column ``on`` of ``lines``, with the number of
    ``occurrences`` of each.
    """
    removed = (
        skew_join(lines, unwanted.select(on, "occurrences"), on, "occurrences")
        .select("key", "line_no", "n_words")
        .distinct()
        .groupBy("key")
        .agg(
            F.collect_list("line_no").alias("removed"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )
    return frame.join(materialize(removed), "key", "left").withColumns(
        {
            "clean_text": F.coalesce(
                without_lines(F.col("text"), F.col("removed")), "text"
            ),
            "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
        }
    )


def without_lines(text: Column, numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(staying, lambda number: lines[number]), "\n")

    # Passing the lines through a lambda splits the text once, not once for each line.
    return F.when(
        numbers.isNotNull(), F.transform(F.array(F.split(text, "\n")), rejoin)[0]
    )
