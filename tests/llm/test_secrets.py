"""Tests for secret spans against Python's `re` module, and for the Markov model on unseen tokens.

All keys and passwords in this file are fake test data.
"""

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm import jobs, markov, recipe
from marketloom.llm.secret_scan import PLACEHOLDER, SecretScanner
from tests.llm.corpora import make_document, documents, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
FRAGMENTS = [
    *"""token PassWord api_key APIKEY secret ſecret toKen = = : " ' AKIA AKIAZ7Q9X2 0123abcd
    deadbeefcafe ABCDEFGH x é 😀 . /""".split(),
    *(" ", "  ", "\n", "\ufeff"),
]
IDENTIFIERS = (
    """getElementsByTagName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS
    internationalization com/blog/2019/05/summer-holidays Donaudampfschifffahrt XMLHttpRequestUpload
    test_parses_quoted_headers convertUtf8ToLatin1 mother-of-pearl-buttons src/main/resources
    ________________________ ------------------------ ReactDOMServerRendering""".split()
)


def rule_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, (pattern, group, min_length) in RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_redact(text: str, spans: list) -> str:
    parts, offset = [], 0
    for start, end, _ in spans:
        parts += [text[offset:start], PLACEHOLDER] if start >= offset else []
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


@pytest.fixture(scope="module")
def scanner(odd_docs):
    return recipe.train_secret_scanner(odd_docs)


@pytest.fixture(scope="module")
def leaky_docs(spark, odd_rows):
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(600)]
    texts += [
        "token:secret: abcdefghijklmnop",
        "é 0123456789abcdef " * 20_000,
        "a" * 300_000,
    ]
    rows = [make_document(10_000 + n, text) for n, text in enumerate(texts)]
    return documents(spark, rows + odd_rows, clashing=True)


def test_rule_spans_match_python_regex(scanner, leaky_docs):
    rows = scanner.scan(leaky_docs).collect()
    kind_counts = Counter(span.kind for row in rows for span in row.spans)
    assert (
        len(rows) == leaky_docs.count()
        and min(kind_counts[kind] for kind in RULES) > 20
    )
    for doc, spans in rows:
        assert [tuple(span) for span in spans if span.kind in RULES] == rule_spans(
            doc.text
        )


def test_report_counts_and_hashes_full_matches(spark, leaky_docs, tmp_path):
    leaky_docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc in leaky_docs.collect():
        spans = rule_spans(doc.text, whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in RULES]
        expected[
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ] += 1
    actual = Counter(
        (
            *row[:5],
            ",".join(
                span for span in row.spans.split(",") if span.split(":")[0] in RULES
            ),
        )
        for row in jobs.scan_secrets(spark, str(tmp_path)).collect()
    )
    assert actual == expected


def test_redaction_replaces_only_detected_spans(scanner, leaky_docs):
    expected = Counter()
    for doc, spans in scanner.scan(leaky_docs).collect():
        text = reference_redact(doc.text, spans) if spans else doc.text
        expected[*make_document(doc.doc_id, text, doc.lang, doc.source), *doc[5:]] += 1
    assert Counter(map(tuple, scanner.redact(leaky_docs).collect())) == expected


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, scanner, odd_docs):
    rng = random.Random(9)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "09AF3C",
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=32)) for n in range(300)]
    docs = documents(
        spark, [make_document(0, f"see {token}.") for token in keys + IDENTIFIERS]
    )
    spans = [
        [tuple(span) for span in row.spans] for row in scanner.scan(docs).collect()
    ]
    assert spans[: len(keys)].count([(4, 36, "random")]) >= 0.95 * len(keys)
    assert spans[len(keys) :] == [[]] * len(IDENTIFIERS)
    assert (
        scanner.scan(odd_docs).where("size(spans) > 0").select("doc.doc_id").collect()
        == []
    )


def test_model_flags_only_random_looking_assigned_values(spark, scanner):
    text = "token = 'Zq8Lw3Xv7Tn1Kd9Rb5Hs2' password=replace_this_value"
    spans = scanner.scan(documents(spark, [make_document(0, text)])).first().spans
    assert list(map(tuple, spans)) == [
        (9, 30, "assign"),
        (9, 30, "random"),
        (41, 59, "assign"),
    ]


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("ababab", True),
        ("cdcdcd", False),
        (None, True),
        ("é", False),
        ("ab", None),
    ]
    model = markov.train_model(
        table(spark, samples * 50, "token string, is_random boolean")
    )
    score_cols = [
        model.log_likelihood_ratio(F.lit(token)) for token in ("abab", "cdcd", "a", "")
    ]
    random_score, non_random_score, *short_token_scores = (
        spark.range(1).select(score_cols).first()
    )
    assert random_score > 3 and non_random_score < -3 and short_token_scores == [0, 0]


def test_plans_have_no_python_udfs_or_exchanges(scanner: SecretScanner, odd_docs):
    for df in (scanner.redact(odd_docs), markov.build_labelled_samples(odd_docs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_input_returns_no_rows(no_docs):
    assert recipe.train_secret_scanner(no_docs).redact(no_docs).collect() == []
