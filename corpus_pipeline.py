"""Build packed training sequences from raw documents: filter, clean, deduplicate, mix and pack.

Each stage consumes the previous stage's output. Results are materialized between stages, so losing
an executor recomputes at most part of one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.documents import with_clean_text
from hailstone.llm.jobs import get_training_vocabulary, with_checksums
from hailstone.llm.line_spread import remove_cross_site_lines
from hailstone.llm.mixing import MixingPolicy, sample_mixture, select_sampled_documents
from hailstone.llm.packing import pack_documents
from hailstone.llm.quality_rules import apply_quality_rules
from hailstone.llm.simhash import keep_representatives, find_near_duplicate_groups
from hailstone.runtime import materialize_result
from hailstone.sources.tables import read_table

# Upsampling would undo the deduplication, so large sources are downsampled instead. Only sources
# above their weight are reduced, by at most 10% of all tokens, however small the other sources are.
SINGLE_EPOCH = MixingPolicy(budget=1.0, min_budget=0.9, max_epochs=1.0)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's template lines; drop documents that are short, repetitive or lose too much text."""
    return with_clean_text(docs, lambda df: apply_quality_rules(df).filter("kept"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear across many sources."""
    return with_clean_text(docs, remove_cross_site_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return keep_representatives(
        docs, find_near_duplicate_groups(docs, shingle_words=3, radius=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance token shares across sources, keeping at least 90% of tokens and never upsampling."""
    token_count = get_training_vocabulary().count(F.col("text"))
    return select_sampled_documents(
        docs, sample_mixture(docs, token_count, policy=SINGLE_EPOCH)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2,048, returned as segments with their ids."""
    return with_checksums(pack_documents(docs, get_training_vocabulary()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
