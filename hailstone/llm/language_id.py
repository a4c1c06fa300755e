"""Language identification using bit-sliced Bloom filters of character n-grams, one per language.

Slot ``i`` of every filter is stored in a single row, with one bit per language. ANDing the few rows
an n-gram hashes to therefore gives a bitmask of the languages that contain it. A language's score
is its hit rate over a text's n-grams, corrected for the filter's false positive rate.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.arrays import lengths_to_offsets, struct_array, text_slices
from hailstone.llm.documents import restore_columns, stash_columns
from hailstone.llm.tasks import Batches, map_batches, map_column
from hailstone.runtime import materialize

UNDETERMINED = "und"
N_GRAM_ORDERS = (1, 3, 5)
NUM_PROBES = 2
SLICE_CHARACTERS = 1 << 17
MAX_LANGUAGES = 4096

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``slots`` has a power-of-two number of rows, each with one bit per language."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and its score. Ties go to the language listed first."""
        hits = np.zeros((len(texts), len(self.languages) + 1))
        n_grams, n_letters = np.zeros((2, len(texts)))
        for rows, starts, is_letter, grams in _iter_n_grams(texts):
            n_letters[rows] += np.add.reduceat(is_letter, starts, dtype=np.int32)
            for hashes, is_valid in grams:
                n_grams[rows] += np.add.reduceat(is_valid, starts, dtype=np.int32)
                masks = np.bitwise_and.reduce(
                    self.slots.take(_hashes_to_slots(hashes, len(self.slots)), axis=0)
                )
                masks *= is_valid[:, None]
                for language in range(len(self.languages)):
                    is_hit = masks[:, language // 8] >> (language % 8) & 1
                    hits[rows, language] += np.add.reduceat(
                        is_hit, starts, dtype=np.int32
                    )
        # The last column represents the undetermined language. It scores 0 and loses every tie.
        fp_rates = np.append(self.false_positive_rates, 0)
        scores = (
            (hits / n_grams.clip(min=1)[:, None] - fp_rates)
            / (1 - fp_rates).clip(min=1e-9)
        ).clip(0, 1)
        best = np.where(n_letters > 0, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            lang_pred=labels.take(best), score=scores[np.arange(len(texts)), best]
        )


def fit_language_filters(
    labelled: DataFrame,
    sample_documents: int = 3000,
    min_share_of_peak: float = 0.25,
    slots_per_n_gram: int = 16,
    max_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the rows with non-null ``text`` and ``lang``.

    About ``sample_documents`` distinct texts per language are sampled by hash. An n-gram is added to
    a language's filter if its frequency there is at least ``min_share_of_peak`` of its maximum in any
    language, which keeps quotations and mislabelled rows from polluting the filters. The filters use
    at most ``max_bytes``; if that limit makes them denser, the false positive correction increases.
    Languages are ordered by descending text count, then by name.
    """
    valid_rows = (
        labelled.select("text", "lang")
        .dropna()
        .withColumn("digest", F.xxhash64("text"))
    )
    language_sizes = valid_rows.groupBy("lang").agg(
        F.count_distinct("digest").alias("texts")
    )
    text_counts = dict(
        language_sizes.orderBy(F.desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return LanguageFilters((), np.zeros((1, 0), np.uint8), np.zeros(0))

    language = (F.array_position(F.lit(list(text_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    hash_bucket = F.pmod(
        "digest", F.lit(np.array(list(text_counts.values())))[language]
    )
    sample = (
        valid_rows.filter(hash_bucket < sample_documents)
        .select("text", language.alias("language"))
        .distinct()
    )
    typical_n_grams = materialize(_select_typical_n_grams(sample, min_share_of_peak))

    row_bytes = math.ceil(len(text_counts) / 8)
    max_n_grams = (
        typical_n_grams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    )
    n_slots = 1 << min(
        (max_n_grams * slots_per_n_gram).bit_length(),
        (max_bytes // row_bytes).bit_length() - 1,
    )
    slots = _fill_slots(typical_n_grams, n_slots, row_bytes)
    fill_ratios = np.array(
        [(slots[:, i // 8] >> (i % 8) & 1).mean() for i in range(len(text_counts))]
    )
    return LanguageFilters(tuple(text_counts), slots, fill_ratios**NUM_PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, based only on its full ``text``.

    The score estimates the fraction of the text's n-grams that are typical of the language. Null
    texts and texts without letters get ``und`` and 0, as do all texts if the filters are empty.
    Existing columns with an output name are replaced; others pass through. Empty input returns no rows.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_filters.value.predict(texts)

    rows = stash_columns(
        docs,
        verdict=map_column(predict, F.col("text"), "lang_pred string, score double"),
    )
    return restore_columns(
        rows, docs, lang_pred=F.col("verdict.lang_pred"), score=F.col("verdict.score")
    )


def _select_typical_n_grams(sample: DataFrame, min_share_of_peak: float) -> DataFrame:
    def count_n_grams(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for rows in text_slices(texts, 8 * SLICE_CHARACTERS):
                    orders = (
                        order
                        for *_, grams in _iter_n_grams(texts[rows])
                        for order in grams
                    )
                    valid_hashes = [hashes[is_valid] for hashes, is_valid in orders]
                    unique_hashes, n = np.unique(
                        np.concatenate(valid_hashes).view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(n)),
                            "n_gram": unique_hashes,
                            "n": n,
                        }
                    )

    partial_counts = map_batches(
        sample, count_n_grams, "language int, n_gram long, n long"
    )
    n_gram_counts = materialize(
        partial_counts.groupBy("language", "n_gram").agg(F.sum("n").alias("n"))
    )
    totals = n_gram_counts.groupBy("language").agg(F.sum("n").alias("total"))
    frequency = F.col("n") / F.col("total")
    return (
        n_gram_counts.join(F.broadcast(totals), "language")
        .withColumn("peak", F.max(frequency).over(Window.partitionBy("n_gram")))
        .filter(frequency >= min_share_of_peak * F.col("peak"))
        .select("language", "n_gram")
    )


def _fill_slots(typical_n_grams: DataFrame, n_slots: int, row_bytes: int) -> np.ndarray:
    """Build the slot table by OR-aggregating the n-grams' bits into 64-bit words and collecting them."""

    def compute_bit_positions(batches: Batches) -> Batches:
        for batch in batches:
            slots = _hashes_to_slots(
                batch["n_gram"].to_numpy().view(np.uint64), n_slots
            )
            yield pa.record_batch(
                {"bit": (slots * 8 * row_bytes + batch["language"].to_numpy()).ravel()}
            )

    set_bits = map_batches(typical_n_grams, compute_bit_positions, "bit long")
    words = set_bits.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    word_indices, values = (column.to_numpy() for column in words.toArrow().columns)
    table = np.zeros(math.ceil(n_slots * row_bytes / 8), "<i8")
    table[word_indices] = values
    return table.view(np.uint8)[: n_slots * row_bytes].reshape(n_slots, row_bytes)


def _hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Return one row of slot indices per probe, using the top bits of successively remixed hashes."""
    probes = [
        hashes * np.uint64(pow(int(_HASH_MULTIPLIER), probe + 1, 1 << 64))
        for probe in range(NUM_PROBES)
    ]
    return (np.stack(probes) >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def _iter_n_grams(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list]]:
    """Hash the n-grams of the space-padded texts in chunks of bounded size.

    Yields the rows in the chunk, their start offsets within it, a letter mask, and for each n-gram
    order the hash at every position with a validity mask. An n-gram is valid if it lies within a
    single text and is not all spaces.
    """
    fold_table, letter_table = _case_folding_tables()
    for text_slice in text_slices(texts, SLICE_CHARACTERS):
        padded = [f" {text or ''} " for text in texts[text_slice].to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            ("".join(padded) + " " * max(N_GRAM_ORDERS)).encode("utf-32-le"), "<u4"
        )
        for begin in range(0, offsets[-1], 2 * SLICE_CHARACTERS):
            size = min(2 * SLICE_CHARACTERS, offsets[-1] - begin)
            first_row = np.searchsorted(offsets, begin, "right") - 1
            end_row = np.searchsorted(offsets, begin + size)
            boundaries = offsets[first_row : end_row + 1] - begin
            chars_remaining = np.repeat(
                boundaries[1:], np.diff(boundaries.clip(0, size))
            ) - np.arange(size)
            characters = fold_table[
                code_points[begin : begin + size + max(N_GRAM_ORDERS)]
            ]
            hashes = np.zeros(size, np.uint64)
            has_content = np.zeros(size, bool)
            grams = []
            for order in range(1, max(N_GRAM_ORDERS) + 1):
                next_chars = characters[order - 1 : order - 1 + size]
                hashes = (hashes + next_chars) * _HASH_MULTIPLIER
                has_content |= next_chars != _SPACE
                if order in N_GRAM_ORDERS:
                    grams.append(
                        (
                            hashes ^ (hashes >> np.uint64(32)),
                            has_content & (chars_remaining >= order),
                        )
                    )
            rows = slice(text_slice.start + first_row, text_slice.start + end_row)
            yield rows, boundaries[:-1].clip(min=0), letter_table[
                code_points[begin : begin + size]
            ], grams


@cache
def _case_folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: lowercase form (a space unless a letter or mark) and a letter flag."""
    fold_table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letter_table = np.zeros(sys.maxunicode + 1, bool)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    ):
        if category[0] in "LM":
            fold_table[code_point], letter_table[code_point] = (
                ord(chr(code_point).lower()[0]),
                category[0] == "L",
            )
    return fold_table, letter_table
