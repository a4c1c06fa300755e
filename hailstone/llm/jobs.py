"""Jobs that apply each operator to a full table in the ``source`` folder and summarise the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.bit_packing import read_packed_tokens, write_packed_tokens
from hailstone.llm.documents import text_or_empty
from hailstone.llm.language_id import fit_language_filters, identify_languages
from hailstone.llm.line_spread import remove_cross_site_lines
from hailstone.llm.mixing import sample_mixture
from hailstone.llm.neighbours import build_index, search_index
from hailstone.llm.packing import pack_documents
from hailstone.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from hailstone.llm.repeats import find_repeats, remove_repeats
from hailstone.llm.simhash import find_near_duplicate_groups
from hailstone.llm.tokens import Vocabulary
from hailstone.runtime import create_scratch_folder
from hailstone.sources.tables import read_table


def get_training_vocabulary() -> Vocabulary:
    """Return the default vocabulary that the jobs use to count, pack and store tokens."""
    return Vocabulary.named("word_bpe_49k.json", end_id=1)


def find_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and return per-document statistics."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(docs, find_repeats(docs, min_length=50)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pack_corpus(
    spark: SparkSession, source: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Pack documents into cost-balanced 2,048-token sequences and return the segments with token id checksums."""
    segments = pack_documents(
        read_table(spark, source, "documents"), vocabulary or get_training_vocabulary()
    )
    return with_checksums(segments).drop("ids")


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed segment's token ids so that readers can verify them."""
    leading_cols = ["doc_id", "start", "length"]
    return segments.select(
        *leading_cols,
        F.crc32("ids").alias("ids_crc32"),
        *segments.drop(*leading_cols).columns
    )


def sample_temperature_mixture(
    spark: SparkSession, source: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Sample a corpus-sized mixture with a flatter source distribution and at most four epochs."""
    token_count = (vocabulary or get_training_vocabulary()).count(F.col("text"))
    return sample_mixture(read_table(spark, source, "documents"), token_count)


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, filter outcome and counts of removed source boilerplate."""
    quality_df = apply_quality_rules(read_table(spark, source, "documents"))
    outcome_cols = ["base_failed", "kept", "depleted"]
    return quality_df.select(
        "doc_id", *METRIC_COLUMNS, *outcome_cols, "n_removed_lines", "n_removed_words"
    )


def export_bit_packed_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Write all token ids to ``target`` or a scratch folder, then read them back and summarise each document."""
    target = target or create_scratch_folder(spark)
    write_packed_tokens(
        read_table(spark, source, "documents"),
        vocabulary or get_training_vocabulary(),
        target,
    )
    stored_df = read_packed_tokens(spark, target)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def cross_site_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines found in ten or more sources, and return each document's cleaned text and removal counts."""
    cleaned_df = remove_cross_site_lines(read_table(spark, source, "documents"))
    return cleaned_df.select(
        "doc_id", "n_removed_lines", "n_removed_words", "clean_text"
    )


def find_nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def find_simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, radius=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
