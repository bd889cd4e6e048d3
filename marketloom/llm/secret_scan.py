"""Finding and redacting credentials, with built-in functions only.

Three rules catch well-known shapes. Any long token is a secret of kind `random` if a Markov
model of random strings explains it much better than a model of ordinary identifiers does.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import text_or_empty
from marketloom.llm.markov import RandomnessModel
from marketloom.llm.spans import find_spans, replace_spans

RANDOM = "random"
PLACEHOLDER = "[SECRET]"

_TOKEN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the `group` of a match, if that has `least` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Where the rule finds secrets in a text, or with `whole_matches` the matches they end."""
        return find_spans(
            text,
            self.pattern,
            lambda key: F.length(key) >= self.least,
            self.group,
            whole_matches,
        )


RULES = (
    Rule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}+", least=16),
)


@dataclass(frozen=True)
class SecretScanner:
    """The rules and a model. A random token needs this much evidence in all and per character."""

    model: RandomnessModel
    least_nats: float = 10.0
    least_nats_per_char: float = 0.5

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """A non-null text's secrets as (`start`, `end`, `kind`), by start and then as in `RULES`.

        Spans of different kinds may overlap, which shows where the model confirms a rule. An
        assignment's span is its value, or with `whole_matches` all from its name on.
        """
        found = {rule.kind: rule.spans(text, whole_matches) for rule in RULES}
        found[RANDOM] = find_spans(text, _TOKEN, self._is_random)
        tagged = (
            _tag_spans(spans, n, kind) for n, (kind, spans) in enumerate(found.items())
        )
        return F.transform(
            F.sort_array(F.concat(*tagged)), lambda span: span.dropFields("order")
        )

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Per row: `doc` (all its columns) and the `spans` of its whole text.

        A null or empty text has no spans. Each row is scanned by itself, so null ids and repeated
        rows are kept, and an empty table stays empty.
        """
        spans = self.spans(text_or_empty(), whole_matches)
        return docs.select(F.struct("*").alias("doc"), spans.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """All rows, with `PLACEHOLDER` for each secret. Rows without secrets are unchanged.

        If there is a column `n_chars`, it is recounted where the text changes.
        """
        cleaned = replace_spans(F.col("doc.text"), F.col("spans"), PLACEHOLDER)
        doc = F.col("doc").withField("text", F.col("cleaned"))
        if "n_chars" in docs.columns:
            length = F.when(F.size("spans") > 0, F.length("cleaned")).otherwise(
                doc["n_chars"]
            )
            doc = doc.withField("n_chars", length)
        redacted = self.scan(docs).withColumn("cleaned", cleaned)
        return redacted.select(doc.alias("doc")).select("doc.*")

    def _is_random(self, token: Column) -> Column:
        # A ruler such as "------" is unlike any identifier, but not random: runs count once.
        squeezed = F.regexp_replace(token, r"(.)\1++", "$1")
        needed = F.greatest(
            F.lit(self.least_nats), self.least_nats_per_char * F.length(token)
        )
        return self.model.log_likelihood_ratio(squeezed) >= needed


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    each = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(each, ",")


def _tag_spans(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(order).alias("order"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )
