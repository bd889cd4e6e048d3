"""Test the jobs and pipeline end to end on the sample corpus with edge-case rows added."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketloom.llm import jobs, recipe
from marketloom.llm.__main__ import JOBS, main
from marketloom.llm.corpus import TABLES
from marketloom.llm.vector_search import TOP_INNER_PRODUCTS_SQL
from tests.llm.corpora import reference_token_ids
from tests.llm.test_secrets import rule_spans
from tests.llm.test_simhash import reference_duplicate_groups, reference_simhash
from tests.support import assert_rows_equal


def stored(folder: Path) -> list[dict]:
    return [
        row
        for f in sorted(folder.glob("*.parquet"))
        for row in pq.read_table(f).to_pylist()
    ]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, odd_rows, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name == "documents":
            rekeyed_rows = [
                (doc_id and doc_id + 10_000, *rest) for doc_id, *rest in odd_rows[1:]
            ]
            records = [
                dict(zip(table.column_names, row, strict=True)) for row in rekeyed_rows
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(records, table.schema)]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(corpus_dir) -> list[dict]:
    return pq.read_table(corpus_dir / "documents.parquet").to_pylist()


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, docs, tmp_path):
    corpus_pipeline.run(spark, str(corpus_dir), str(tmp_path))
    filtered, deduped, redacted, mixed, segments = (
        stored(tmp_path / n) for n, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(rows[0]) == list(docs[0]) for rows in (filtered, deduped, redacted, mixed)
    )

    scores = jobs.score_toxicity(spark, str(corpus_dir)).collect()
    accepted_ids = Counter(row.doc_id for row in scores if not row.rejected)
    assert Counter(row["doc_id"] for row in filtered) == accepted_ids and len(
        filtered
    ) < len(docs)

    groups = reference_duplicate_groups(
        [reference_simhash(row["text"]) for row in filtered]
    )
    assert sorted(groups[filtered.index(row)] for row in deduped) == sorted(set(groups))

    secret_rows = [row for row in deduped if rule_spans(row["text"])]
    assert secret_rows and not any(rule_spans(row["text"]) for row in redacted)
    assert (
        len(redacted) == len(deduped)
        and [row for row in deduped if row not in redacted] == secret_rows
    )

    sample_counts = Counter(redacted.index(row) for row in mixed)
    assert set(sample_counts.values()) == {1, 2}

    token_counts = [
        len(reference_token_ids(recipe.TRAINING_VOCABULARY, row["text"], 1))
        for row in mixed
    ]
    assert sum(segment["length"] for segment in segments) == sum(token_counts)
    one_token_keys = sorted(
        (s["sequence_id"], s["doc_id"]) for s in segments if s["length"] == 1
    )
    expected_doc_ids = [
        row["doc_id"] for row, count in zip(mixed, token_counts) if count % 2
    ]
    assert [doc_id for _, doc_id in one_token_keys] == expected_doc_ids


def test_held_out_labels_are_excluded_from_training(spark, corpus_dir, tmp_path):
    labels = pq.read_table(corpus_dir / "labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(corpus_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    rows = jobs.score_toxicity(spark, str(corpus_dir)).collect()
    assert rows == jobs.score_toxicity(spark, str(tmp_path)).collect()
    for row in rows:
        held_out = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        )
        assert (row.held_out, row.predicted) == (held_out, row.score >= 0.7)


def test_extracted_text_matches_article_element(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split()) for text in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    actual = jobs.extract_articles(spark, sample_dir).collect()
    assert {row.page_id: row[1:] for row in actual} == expected


def test_document_digests_match_reference(spark, corpus_dir, docs):
    def run_job(job, *columns: str) -> Counter:
        return Counter(
            map(tuple, job(spark, str(corpus_dir)).select("doc_id", *columns).collect())
        )

    def build_expected(digest_fn) -> Counter:
        return Counter((row["doc_id"], *digest_fn(row["text"] or "")) for row in docs)

    def summarize_secrets(text: str) -> tuple:
        spans = rule_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return serialized_spans.count("assign"), serialized_spans.count("hex"), digest

    assert run_job(jobs.shard_documents, "size", "text_crc32") == build_expected(
        lambda text: (len(text.encode()) + 1, zlib.crc32(text.encode()))
    )
    assert run_job(jobs.group_near_duplicates, "fingerprint") == build_expected(
        lambda text: [f"{reference_simhash(text) % 2**64:016x}"]
    )
    assert run_job(
        jobs.scan_secrets, "n_assign", "n_hex", "base_sha256"
    ) == build_expected(summarize_secrets)
    assert run_job(jobs.mix_sources, "size") == build_expected(
        lambda text: [len(text.encode().split())]
    )


def test_search_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall()
    assert expected
    assert_rows_equal(jobs.search_embeddings(spark, sample_dir), expected)


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(["scan_secrets", "--data-dir", sample_dir, "--save-as", f"{tmp_path}/secrets"])
    assert any(row["spans"] for row in stored(tmp_path / "secrets"))


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, sample_dir, tmp_path, job):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
