"""Tests for SimHash fingerprints, Hamming pairs and duplicate groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from marketloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.llm.corpora import make_document, documents, generate_text, table


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_duplicate_groups(fingerprints: list[int]) -> list[int]:
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            old_group, new_group = groups[j], groups[i]
            groups = [new_group if group == old_group else group for group in groups]
    return groups


@pytest.fixture(scope="module")
def corpus(odd_rows):
    """Build a corpus of edge cases, exact duplicates and cumulative one-word edits of a text.

    Return the rows, plus each row's expected fingerprint, group and minimum ID in that group.
    """
    rng = random.Random(3)
    words = generate_text(rng, 600).split()
    edited_rows = []
    for n in range(60):
        words[rng.randrange(len(words))] = f"edit{n}"
        edited_rows.append(make_document(3000 - n, " ".join(words)))
    duplicates = [
        make_document(4000 + n, "The SAME few\twords again") for n in range(80)
    ]
    rows = (
        odd_rows
        + edited_rows
        + duplicates
        + [make_document(5000, "the same  few words AGAIN ")]
    )
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = reference_duplicate_groups(fingerprints)
    member_ids = [
        [row[0] for row, g in zip(rows, groups) if g == group] for group in groups
    ]
    min_ids = [
        min((n for n in ids if n is not None), default=None) for ids in member_ids
    ]
    return rows, fingerprints, groups, min_ids


def test_groups_match_brute_force(spark, corpus, no_broadcasts):
    rows, fingerprints, groups, min_ids = corpus
    assert len(set(groups)) < len(set(fingerprints)) - 20
    actual = near_duplicate_groups(documents(spark, rows, clashing=True)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        zip((row[0] for row in rows), fingerprints, min_ids)
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, groups, min_ids = corpus
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    row_indices = [rows.index(tuple(row[:5])) for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs.columns
    assert sorted(groups[i] for i in row_indices) == sorted(set(groups))
    assert all(rows[i][0] == min_ids[i] for i in row_indices)


@pytest.mark.parametrize(
    ("reach", "segments", "max_bucket"),
    [(2, 2, None), (2, 2, 3), (1, 3, None), (5, 3, None)],
)
def test_hamming_pairs_match_brute_force(spark, reach, segments, max_bucket):
    rng, values = random.Random(4), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        candidate_bits = [0, 31, 32, 63, *rng.sample(range(64), 8)]
        for _ in range(120):
            flip_masks = {
                1 << bit for bit in rng.sample(candidate_bits, rng.randint(0, 4))
            }
            values.add(to_signed_int64(centre ^ sum(flip_masks)))
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint long")
    actual = find_hamming_pairs(fingerprints_df, reach, segments, max_bucket).collect()
    expected = {
        pair for pair in combinations(sorted(values), 2) if distance(*pair) <= reach
    }
    assert {tuple(sorted(pair)) for pair in actual} == expected


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
    assert drop_near_duplicates(no_docs).collect() == []
