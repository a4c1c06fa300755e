"""Test token ids against the tokenizer, bit-packing round trips, and token counts in flat files."""

import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from hailstone.llm import jobs
from hailstone.llm.bit_packing import (
    Shard,
    pack_bits,
    read_packed_tokens,
    unpack_bits,
    write_packed_tokens,
)
from hailstone.llm.tasks import open_file
from hailstone.llm.token_counts import scan_token_files
from hailstone.llm.tokens import Vocabulary
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_table_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(name, specials_as_text):
    vocabulary = Vocabulary.named(name, end_id=1, specials_as_text=specials_as_text)
    encoded = vocabulary.encode(pa.array(["skipped", *EDGE_CASE_TEXTS]).slice(1))
    actual = [
        doc_tokens.tolist()
        for _, ids, sizes in encoded
        for doc_tokens in np.split(ids, sizes.cumsum()[:-1])
    ]
    assert actual == brute_force.encode_texts(vocabulary, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 129), 2**bits - 1
    ).astype(np.uint32)
    packed = pack_bits(ids, bits)
    assert len(packed) == 3 * 8 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    )
    assert unpack_bits(packed, bits)[:130].tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=70_000)
    output_dir = str(tmp_path / "a b%")
    records = [(None, "no id"), (-5, "same"), (-5, "same"), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_clashing_columns(create_documents_df(spark, records[::-1]))
    write_packed_tokens(
        docs_df, vocabulary, f"file://{output_dir}", block_tokens=1000, shard_tokens=10
    )

    expected = brute_force.encode_texts(vocabulary, [text for _, text in records])
    actual = rows(read_packed_tokens(spark, output_dir), "start", "doc_id", "ids")
    assert [np.frombuffer(ids, "<u4").tolist() for _, _, ids in actual] == expected
    offsets = accumulate(map(len, expected), initial=0)
    assert [row[:2] for row in actual] == [
        (start, doc_id) for start, (doc_id, _) in zip(offsets, records)
    ]
    with pytest.raises(FileExistsError):
        write_packed_tokens(docs_df, vocabulary, output_dir)


def test_shard_supports_arbitrary_range_reads(spark, vocabulary, tmp_path):
    text = generate_random_text(3, 400)
    (entry,) = write_packed_tokens(
        create_documents_df(spark, [(4, text)]), vocabulary, str(tmp_path), 100
    ).collect()
    (ids,) = brute_force.encode_texts(vocabulary, [text])
    with open_file(str(tmp_path / entry.file)) as file:
        shard = Shard(file)
        assert (shard.bits, shard.doc_ids.tolist(), shard.document(0).tolist()) == (
            16,
            [4],
            ids,
        )
        for start, stop in combinations_with_replacement(
            [0, 1, 63, 65, 99, 100, 165, 200, 731, len(ids)], 2
        ):
            assert shard.tokens(start, stop).tolist() == ids[start:stop]
        with pytest.raises(IndexError):
            shard.tokens(0, len(ids) + 1)

    # Simulate the truncated shard a task leaves behind if its executor is lost mid-write.
    (tmp_path / "shard-stray.tokens").write_bytes(
        (tmp_path / entry.file).read_bytes()[:-3]
    )
    assert rows(read_packed_tokens(spark, str(tmp_path)), "doc_id") == [4]
    with pytest.raises(ValueError, match="not a complete shard"):
        Shard(open_file(str(tmp_path / "shard-stray.tokens")))


def test_empty_table_writes_empty_dataset(spark, vocabulary, tmp_path):
    assert write_packed_tokens(
        create_documents_df(spark, []), vocabulary, str(tmp_path)
    ).isEmpty()
    assert read_packed_tokens(spark, str(tmp_path)).isEmpty()


def test_export_job_matches_brute_force(spark, small, vocabulary):
    texts = dict(sorted((row["doc_id"], row["text"]) for row in read_table_rows(small)))
    encoded = brute_force.encode_texts(vocabulary, list(texts.values()))
    assert rows(jobs.export_bit_packed_tokens(spark, small)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            texts, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens", "tail"), [(2, 4, 0), (4, 3, 11), (2, 1000, 1)]
)
def test_scan_handles_documents_spanning_blocks_and_files(
    spark, tmp_path, id_bytes, block_tokens, tail
):
    # The filler id contains the end id's bytes, shifted by one byte.
    end_id = 1
    filler_id = 256
    lengths = [1, 1, 2, 4, 30, 1, 3, 9, 4]
    stream = [
        token_id
        for length in lengths
        for token_id in [filler_id] * (length - 1) + [end_id]
    ] + [filler_id] * tail
    for file_index, part in enumerate(
        np.split(np.array(stream, f"<u{id_bytes}"), [4, 4, 13, 20])
    ):
        part.tofile(tmp_path / f"part {file_index}%.bin")
    expected = [(i, sum(lengths[:i]), length, True) for i, length in enumerate(lengths)]
    expected += [(len(lengths), sum(lengths), tail, False)] * bool(tail)
    assert (
        rows(scan_token_files(spark, str(tmp_path), end_id, id_bytes, block_tokens))
        == expected
    )


def test_scan_is_empty_without_files_and_rejects_truncated_file(spark, tmp_path):
    assert scan_token_files(spark, str(tmp_path), end_id=1).isEmpty()
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x01")
    with pytest.raises(ValueError, match="cut.bin"):
        scan_token_files(spark, str(tmp_path), end_id=1)
