"""Count tokens per document in flat, unindexed token files.

The files in a folder, sorted by path, form one stream of little-endian unsigned token ids with an
end id after each document. Tasks scan fixed-size blocks, so files of any size are read in parallel,
and a prefix scan over the blocks resolves documents that cross block boundaries.
"""

from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.arrays import single_row_list_array, iter_rows
from hailstone.llm.tasks import Batches, map_batches, open_file, get_shuffle_partitions
from hailstone.operators.skew import prefix_scan
from hailstone.runtime import materialize


def scan_token_files(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return each document's zero-based ``ordinal`` and ``start`` offset, and ``n_tokens`` including the end id.

    An end id directly after another is an empty document of one token. Tokens after the last end id
    form a final document with ``terminated`` set to false. A document may span any number of blocks
    and files. Empty files and folders produce no rows; a file truncated mid-id raises ``ValueError``.
    """
    if id_bytes not in (1, 2, 4) or not 0 <= end_id < 256**id_bytes:
        raise ValueError("ids take 1, 2 or 4 bytes, and the end id must fit in them")

    def find_document_ends(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            with open_file(unquote(block["path"])) as file:
                data = file.read_at(
                    block["n_tokens"] * id_bytes, block["skipped"] * id_bytes
                )
            ends = (
                np.flatnonzero(np.frombuffer(data, f"<u{id_bytes}") == end_id)
                + block["start"]
                + 1
            )
            yield pa.record_batch(
                {
                    "stop": [block["start"] + block["n_tokens"]],
                    "ends": single_row_list_array(ends),
                }
            )

    blocks_df, total_tokens = _build_token_blocks(spark, folder, id_bytes, block_tokens)
    ends_df = map_batches(
        blocks_df.repartition(get_shuffle_partitions(spark)),
        find_document_ends,
        "stop long, ends array<long>",
    )
    block_stats_df = materialize(
        ends_df.withColumns({"n_ends": F.size("ends"), "last_end": F.array_max("ends")})
    )
    cumulative_df = prefix_scan(
        block_stats_df,
        ["stop"],
        {"ended": (F.sum, "n_ends"), "open_since": (F.max, "last_end")},
    )

    is_unterminated = (F.col("stop") == total_tokens) & (
        F.coalesce("last_end", "open_since") < total_tokens
    )
    ends = F.when(is_unterminated, F.array_append("ends", F.col("stop"))).otherwise(
        F.col("ends")
    )
    starts = F.slice(F.array_prepend(ends, F.col("open_since")), 1, F.size(ends))
    spans = F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias(
        "place", "span"
    )
    return cumulative_df.select("ended", "n_ends", spans).select(
        (F.col("ended") + F.col("place")).alias("ordinal"),
        "span.start",
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (F.col("place") < F.col("n_ends")).alias("terminated"),
    )


def _build_token_blocks(
    spark: SparkSession, folder: str, id_bytes: int, block_tokens: int
) -> tuple[DataFrame, int]:
    """Return all blocks with their file and stream offsets, and the total token count."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    files_df = materialize(
        listing_df.select("path", "length").filter(F.col("length") > 0)
    )
    path_if_truncated = F.when(F.col("length") % id_bytes > 0, F.col("path"))
    total_bytes, truncated_path = files_df.agg(
        F.sum("length"), F.min(path_if_truncated)
    ).first()
    if truncated_path:
        raise ValueError(
            f"{truncated_path} does not hold whole ids of {id_bytes} bytes"
        )
    file_sizes_df = files_df.select(
        "path", F.expr(f"length div {id_bytes}").alias("file_tokens")
    )
    block_offset = F.explode(
        F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    )
    file_offsets_df = prefix_scan(
        file_sizes_df, ["path"], {"file_start": (F.sum, "file_tokens")}
    )
    blocks_df = file_offsets_df.withColumn("skipped", block_offset).select(
        "path",
        "skipped",
        (F.col("file_start") + F.col("skipped")).alias("start"),
        F.least(F.col("file_tokens") - F.col("skipped"), F.lit(block_tokens)).alias(
            "n_tokens"
        ),
    )
    return blocks_df, (total_bytes or 0) // id_bytes
