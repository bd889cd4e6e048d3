"""Tests for encoding, ORC token files and packed sequences against the reference tokenizer."""

import json
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketloom.llm import packing, token_files, tokens
from marketloom.llm.tokens import Encoder, ids_crc32, vocabulary_file
from marketloom.session import using_settings
from tests.llm.corpora import token_ids_crc32, reference_token_ids

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

FRAGMENTS = [*" \n\t.,!|'aZ1éÿµßÉ😀Σ\u0301\u00a0\u2003\u3000\u0085\u1680\x1c"]
FRAGMENTS += ["'s", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_splitting_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(Path(vocabulary_file(name)).read_text(), end_id=2)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        expected = [reference_token_ids(name, text, 2) for text in texts]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_matches_reference()


def test_prefix_space_tokenizer_skips_word_splitting():
    config = json.loads(Path(vocabulary_file(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "One, two.\nThree"
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert Encoder(tokenizer_json, 0).encode(pa.array([text])).to_pylist() == [
        [*expected, 0]
    ]


def test_token_files_round_trip_in_doc_id_order(spark, odd_docs, odd_rows, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path), vocabulary_file(BYTES), 2)
    stored_df = token_files.read_token_files(spark, str(tmp_path))
    rows = stored_df.withColumn("crc", ids_crc32("ids")).orderBy("start").collect()

    expected = Counter(
        (row[0], tuple(reference_token_ids(BYTES, row[1], 2))) for row in odd_rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert all(
        (row.n_tokens, row.crc) == (len(row.ids), token_ids_crc32(row.ids))
        for row in rows
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids[:-3]) + [None] * 3
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


def test_stripes_are_read_in_parallel_and_pruned_by_metadata(spark, tmp_path):
    num_rows = 5000 * spark.sparkContext.defaultParallelism
    docs = spark.range(num_rows).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    layout = token_files.OrcLayout(stripe_bytes=2**12)
    token_files.write_token_files(
        docs, str(tmp_path), vocabulary_file(BYTES), 2, layout
    )
    files = [orc.ORCFile(file) for file in (tmp_path / "tokens").glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }

    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        stored_df = token_files.read_token_files(spark, str(tmp_path))
        partition_counts = stored_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > len(files)
        and sum(row["count"] for row in partition_counts) == num_rows
    )

    def count_scanned_rows(doc_id: int) -> int:
        query = spark.read.orc(f"{tmp_path}/tokens").filter(F.col("doc_id") == doc_id)
        query.collect()
        scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # Odd IDs fall within a row group's min/max range, so only a Bloom filter can rule them out.
    assert sum(count_scanned_rows(doc_id) for doc_id in (1001, 5001, 9001)) <= 1000
    lookup_plan = (
        stored_df.filter("doc_id = 5000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,5000)" in lookup_plan


def test_lengths_split_into_powers_of_two():
    doc_indices, lengths = packing.split_power_of_two_pieces(
        np.array([1, 8, 23]), max_length=8
    )
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 2]
    assert lengths.tolist() == [1, 8, 8, 8, 4, 2, 1]


def test_each_token_is_packed_into_exactly_one_sequence(
    spark, odd_docs, odd_rows, tmp_path
):
    packing.write_sequences(
        odd_docs, str(tmp_path), vocabulary_file(WORDS), 1, max_length=64
    )
    pieces_df = packing.list_pieces(packing.read_sequences(spark, str(tmp_path)))
    rows = pieces_df.orderBy("sequence_id").collect()

    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = reference_token_ids(WORDS, text, 1)
        start = 0
        while start < len(ids):
            piece = ids[
                start : start + min(64, 2 ** ((len(ids) - start).bit_length() - 1))
            ]
            expected[
                doc_id,
                start,
                len(piece),
                token_ids_crc32(piece),
                len(ids),
                tuple(piece),
            ] += 1
            start += len(piece)
    assert (
        Counter((*row[:5], tuple(np.frombuffer(row.ids, "<u4"))) for row in rows)
        == expected
    )
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    sort_keys = [(row.length, row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert len(list((tmp_path / "sequences").glob("length=*"))) == 7


def test_sequence_length_must_be_a_power_of_two(no_docs, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        packing.write_sequences(
            no_docs, str(tmp_path), vocabulary_file(WORDS), 1, max_length=100
        )


def test_empty_tables_round_trip(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, f"{tmp_path}/a", vocabulary_file(BYTES), 2)
    packing.write_sequences(no_docs, f"{tmp_path}/b", vocabulary_file(WORDS), 1)
    assert token_files.read_token_files(spark, f"{tmp_path}/a").collect() == []
    assert packing.read_sequences(spark, f"{tmp_path}/b").collect() == []
