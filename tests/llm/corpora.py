"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.runtime import create_small_df

# Names of the operators' intermediate and output columns, plus two names that need quoting.
CLASHING_NAMES = (
    *"key words lines line host pool lot digest spans verdict fingerprint input_0 block start".split(),
    *"n_words Kept clean_text score kept_bytes n_tokens epoch part dimension".split(),
    "a.b",
    "a b",
)


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "Two  WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́x no break line\x85next\x1cfile\x00nul",
    '"quoted" <|endoftext|> a<|startoftext|>b 12345 it\'s 語言 🚕🚕',
    "# a | b <c> $5 & 10% *\r\n# a | b <c> $5 & 10% *\r\n\n\nend\n",
    "la " * 3000,
    "x" * 5000,
    "\n".join(generate_random_text(line, 12) for line in range(5000)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return create_small_df(
        spark,
        [(*row, "site")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def read_table_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
