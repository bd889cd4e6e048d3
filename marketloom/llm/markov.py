"""Telling random strings from ordinary identifiers by two character Markov chains.

Both chains are of first order. They are counted and applied by built-in functions; only the counts,
at most one per label and pair of characters, are collected.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import text_or_empty
from marketloom.llm.spans import let

CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(CLASSES)

# Common words of identifiers. They stand in for the corpus where that is small or holds no code.
_IDENTIFIER_WORDS = """
    access account address application array authentication buffer builder cache callback check
    client config connection content context controller count create data default delete document
    element error event exception factory field file format function get group handler header index
    input instance item job key length list load manager max message method model name network
    number object option output page parameter path process property query read request response
    result server service session set size source start state string system table test time type
    update user value version view window with write
""".split()

# The share of each transition that is left to the classes of its characters, to cover unseen words.
_BACKOFF = 0.2


@dataclass(frozen=True)
class RandomnessModel:
    """For each ordered pair of `ALPHABET`, the log of its odds of being random over ordinary."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """In nats; above 0 the token is likelier to be random. Other characters are passed over."""
        listed = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios)
        table = F.split(F.lit(listed), ",").cast("array<double>")
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda total, n: total + table[n]
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains on all rows of `token` and `is_random`. Rows with a null are ignored."""
    pairs = samples.select(
        "is_random", F.explode(_transitions(F.col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in (
        pairs.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(pair, len(ALPHABET))] = count
    chains = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(math.log(random / ordinary) for random, ordinary in chains)
    )


def build_labelled_samples(docs: DataFrame, generated: int = 8192) -> DataFrame:
    """Samples for `train_model` that need no labelling by hand.

    Ordinary ones are all long words of the corpus and pairs of common words, spelled in the usual
    styles of identifiers. Random ones are `generated` digests in the usual encodings of keys.
    """
    long_words = F.regexp_extract_all(
        text_or_empty(), F.lit(r"\b[A-Za-z][a-z]{11,}+\b"), 0
    )
    halves = docs.select(F.explode(long_words).alias("word")).selectExpr(
        "left(word, length(word) DIV 2) AS head",
        "substr(word, length(word) DIV 2 + 1) AS tail",
    )
    numbers = docs.sparkSession.range(generated, numPartitions=1)
    common = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    pairs = numbers.select(
        [common[F.pmod(F.hash("id", F.lit(side)), F.size(common))] for side in (0, 1)]
    )
    ordinary = halves.union(pairs).select(
        _generate_identifier(F.col("head"), F.col("tail")).alias("token"),
        F.lit(False).alias("is_random"),
    )
    return ordinary.union(
        numbers.select(_generate_random_key(F.col("id")), F.lit(True))
    )


def _transitions(token: Column) -> Column:
    """The number of each pair of neighbouring characters."""
    known = F.regexp_replace(token, f"[^{ALPHABET}]", "")
    codes = F.transform(
        F.split(known, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
    )
    return let(
        codes,
        lambda chars: F.transform(
            F.slice(chars, 2, F.size(chars)),
            lambda code, n: chars[n] * len(ALPHABET) + code,
        ),
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """P(next | previous) for all pairs, interpolated with a chain over the character classes."""
    class_of = [kind for kind in CLASSES for _ in kind]
    after = Counter()
    class_pairs = Counter()
    after_class = Counter()
    for (one, other), count in counts.items():
        after[one] += count
        class_pairs[class_of[one], class_of[other]] += count
        after_class[class_of[one]] += count

    def probability(one: int, other: int) -> float:
        kinds = class_of[one], class_of[other]
        coarse = (class_pairs[kinds] / len(kinds[1]) + 1) / (
            after_class[kinds[0]] + len(ALPHABET)
        )
        fine = (counts[one, other] + coarse) / (after[one] + 1)
        return (1 - _BACKOFF) * fine + _BACKOFF * coarse

    codes = range(len(ALPHABET))
    return [probability(one, other) for one in codes for other in codes]


def _generate_identifier(head: Column, tail: Column) -> Column:
    lot = F.xxhash64(head, tail)
    number = F.pmod(lot, F.lit(97))
    year = 1990 + F.pmod(lot, F.lit(41))
    word = F.concat(head, tail)
    styles = [
        word,
        F.initcap(word),
        F.upper(word),
        F.concat(head, F.initcap(tail)),
        F.concat(F.initcap(head), F.initcap(tail), F.initcap(head)),
        F.concat(head, F.initcap(tail), number.cast("string")),
        F.concat(F.upper(F.substring(head, 1, 3)), F.initcap(tail)),
        F.concat_ws("_", head, tail),
        F.upper(F.concat_ws("_", head, tail)),
        F.concat_ws("-", head, tail, year, number),
        F.concat_ws("/", head, year, number, tail),
    ]
    return _choose_by_index(styles, lot)


def _generate_random_key(number: Column) -> Column:
    digest = F.sha2(number.cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.regexp_replace(base64, "[+/]", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    return _choose_by_index(encodings, number)


def _choose_by_index(choices: list[Column], lot: Column) -> Column:
    return F.elt((F.pmod(lot, F.lit(len(choices))) + 1).cast("int"), *choices)
