"""Bit-packed token files that store each id in the minimum bit width for the vocabulary.

A dataset is a folder of shard files and a Parquet ``index`` listing them. Each shard is
little-endian and contains, in order:

- blocks of ids, with ``bits`` bits per id, least significant bit first, each block padded to a
  multiple of 64 ids;
- 64-bit tables: block token offsets, block byte offsets, document ids and document token offsets,
  with each offset table followed by its end offset;
- a trailer: ``bits``, the block count and the document count (64 bits each), and ``MAGIC``.

Each task attempt writes its own files, and only those from the attempt that Spark commits are
indexed. A lost executor can therefore leave an orphan file behind, but readers never see it.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.arrays import (
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    iter_rows,
)
from hailstone.llm.documents import select_id_and_text
from hailstone.llm.tasks import (
    Batches,
    create_file,
    map_batches,
    open_file,
    get_shuffle_partitions,
)
from hailstone.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from hailstone.operators.skew import prefix_scan
from hailstone.runtime import materialize
from hailstone.sources.filesystem import FileSystem

MAGIC = b"BITPACK1"
TRAILER = struct.Struct("<qqq8s")
LANES = 64
READ_TOKENS = 1 << 21


def write_packed_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    block_tokens: int = 1 << 18,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Encode ``docs`` and write their token ids to ``folder`` in ascending ``doc_id`` order.

    Returns the index: each shard's ``file``, ``n_documents``, ``n_tokens`` and global token offset
    ``start``. A null or empty text is stored as just the end token. Every row is stored: null ids
    sort first, and rows with duplicate ids are ordered by text hash. Other columns are ignored.
    An empty input produces an empty index. An existing dataset is never overwritten.
    """
    spark = docs.sparkSession
    folder = FileSystem(spark, folder).qualified(folder)
    if FileSystem(spark, folder).exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds a data set")
    bits = max(1, vocabulary.largest_id().bit_length())

    def write_shards(batches: Batches) -> Batches:
        chunks = (
            (batch["doc_id"][rows], ids, lengths)
            for batch in batches
            for rows, ids, lengths in vocabulary.encode(batch["text"])
        )
        for shard_idx, first_chunk in enumerate(chunks):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_idx:05d}-{uuid4().hex}.tokens"
            with create_file(f"{folder}/{name}") as file:
                doc_lengths = _write_shard(
                    file, chain([first_chunk], chunks), bits, block_tokens, shard_tokens
                )
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [len(doc_lengths)],
                    "n_tokens": [doc_lengths.sum()],
                }
            )

    # The last sort key lets range partitioning split a heavily duplicated row across partitions.
    sort_keys = ["doc_id", "digest", "origin"]
    keyed_df = select_id_and_text(docs).withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = materialize(
        map_batches(
            sorted_df, write_shards, "file string, n_documents long, n_tokens long"
        )
    )
    prefix_scan(shards, ["file"], {"start": (F.sum, "n_tokens")}).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def read_packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_shards(batches: Batches) -> Batches:
        for entry in iter_rows(batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                shard = Shard(file)
                for rows in bounded_slices(np.diff(shard.document_starts), READ_TOKENS):
                    offsets = shard.document_starts[rows.start : rows.stop + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                shard.doc_ids[rows],
                                mask=shard.doc_ids[rows] == Shard.NO_ID,
                            ),
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": binary_array(
                                shard.tokens(offsets[0], offsets[-1]),
                                offsets - offsets[0],
                            ),
                        }
                    )

    index = spark.read.parquet(f"{folder}/index").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        index, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Random-access reader for an open shard file. ``NO_ID`` is the null sentinel in ``doc_ids``."""

    NO_ID = np.iinfo(np.int64).min

    def __init__(self, file: pa.NativeFile):
        self._file = file
        tables_end = file.size() - TRAILER.size
        trailer = file.read_at(TRAILER.size, max(tables_end, 0))
        if tables_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete shard of packed tokens")
        self.bits, n_blocks, n_documents, _ = TRAILER.unpack(trailer)
        bounds = lengths_to_offsets(
            np.array([n_blocks + 1, n_blocks + 1, n_documents, n_documents + 1])
        )
        tables = np.split(
            np.frombuffer(
                file.read_at(8 * bounds[-1], tables_end - 8 * bounds[-1]), "<i8"
            ),
            bounds[1:-1],
        )
        self.block_starts, self.block_offsets, self.doc_ids, self.document_starts = (
            tables
        )

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the zero-based ``index`` in this shard."""
        return self.tokens(*self.document_starts[index : index + 2])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the packed groups that contain them."""
        if not 0 <= start <= stop <= self.block_starts[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        first_block = np.searchsorted(self.block_starts, start, "right") - 1
        for block in range(first_block, np.searchsorted(self.block_starts, stop)):
            block_start, block_end = self.block_starts[block : block + 2]
            group, n_skipped = divmod(max(start - block_start, 0), LANES)
            count = min(stop, block_end) - block_start - group * LANES
            group_bytes = 8 * self.bits
            offset = self.block_offsets[block] + group * group_bytes
            packed = self._file.read_at(-(-count // LANES) * group_bytes, offset)
            parts.append(unpack_bits(packed, self.bits)[n_skipped:count])
        return np.concatenate(parts)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack each group of 64 ids into ``bits`` 64-bit words, zero-padding the last group."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype(np.uint64, order="C")
    )
    packed = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        packed[word] |= values << shift
        if shift + bits > 64:
            packed[word + 1] |= values >> (64 - shift)
    return packed.T.tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the ids encoded by ``pack_bits``, including the padding."""
    packed = np.frombuffer(data, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((LANES, packed.shape[1]), TOKEN_ID_DTYPE)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        values = packed[word] >> shift
        if shift + bits > 64:
            values |= packed[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


def _write_shard(
    file: pa.NativeFile,
    chunks: Iterator[tuple],
    bits: int,
    block_tokens: int,
    shard_tokens: int,
) -> np.ndarray:
    """Write encoded documents from ``chunks`` until the shard is full, and return their token counts."""
    block_sizes = []
    block_bytes = []
    doc_ids = []
    lengths = []
    tokens_written = 0
    for chunk_doc_ids, tokens, chunk_lengths in chunks:
        # Copy, because a view would keep the whole text batch in memory until the shard is full.
        doc_ids.append(chunk_doc_ids.fill_null(Shard.NO_ID).to_numpy().copy())
        lengths.append(chunk_lengths)
        for block in np.split(tokens, range(block_tokens, len(tokens), block_tokens)):
            block_sizes.append(len(block))
            block_bytes.append(file.write(pack_bits(block, bits)))
        tokens_written += len(tokens)
        if tokens_written >= shard_tokens:
            break
    lengths = np.concatenate(lengths)
    tables = [
        lengths_to_offsets(block_sizes),
        lengths_to_offsets(block_bytes),
        *doc_ids,
        lengths_to_offsets(lengths),
    ]
    file.write(np.concatenate(tables).astype("<i8").tobytes())
    file.write(TRAILER.pack(bits, len(block_sizes), len(lengths), MAGIC))
    return lengths
