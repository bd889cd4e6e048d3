"""Synthetic documents for tests."""

import random
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketloom.llm.tokens import vocabulary_file
from marketloom.sources.inputs import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_COLUMNS = """doc row key key_0 size lot place part ids start length score spans cleaned fingerprint
    identity position positions target segment language threshold stratum host page""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + rng.choice([""] * 8 + [".", ",\n"])
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_dataframe(spark, rows, StructType.fromDDL(schema))


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    """Build one row of the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame, optionally adding columns that collide with internal names."""
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    return with_clashing_columns(docs) if clashing else docs


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CLASHING_COLUMNS`."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def edge_case_documents() -> list[tuple]:
    """Return typical documents plus nulls, duplicates, special characters and extreme lengths."""
    rng = random.Random(1)
    sources = ["web"] * 4 + ["books", "Zines", "école", ""]
    rows = [
        make_document(
            3 * n, generate_text(rng, rng.randint(1, 120)), source=rng.choice(sources)
        )
        for n in range(120)
    ]
    return [
        *rows,
        rows[5],
        rows[5],
        make_document(18, "Another text under an id that is taken."),
        make_document(1000, rows[7][1]),
        make_document(None, "A text without an id."),
        make_document(None, "One more of these, in other words."),
        make_document(None, None, None, None),
        make_document(-4, None),
        make_document(1001, ""),
        make_document(1002, " \t\n\x0b\x0c\r "),
        make_document(1003, "solo", None, None),
        make_document(
            1004, "ÉCOLE İstanbul ΟΔΟΣ 日本語 😀 e\u0301 a\u00a0 b\u2003 \nc\u0085 "
        ),
        make_document(1006, "it's <|endoftext|> ."),
        make_document(1005, generate_text(rng, 40_000), source="books"),
        make_document(2**62, "x" * 30_000),
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(name))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def token_ids_crc32(token_ids: list[int]) -> int:
    """Return the CRC-32 of token IDs encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
