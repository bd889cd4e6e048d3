"""Escape and sanitise symbols and other names for use in SQL expressions and as column names."""

import re
from collections.abc import Iterable


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", text)
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(quoted, values))


def slug(name: str) -> str:
    """Convert a name to lowercase with underscores, e.g. '^VIX' to `vix` and 'A/B' to `a_b`."""
    return "_".join(re.findall(r"\w+", name.lower()))


def column_names(names: Iterable[str]) -> dict[str, str]:
    """Map each `slug` to its original name. Raise ValueError on empty or colliding slugs."""
    unique_names = list(dict.fromkeys(names))
    names_by_slug = {slug(name): name for name in unique_names}
    if "" in names_by_slug or len(names_by_slug) < len(unique_names):
        raise ValueError(
            f"these names do not give distinct column names: {unique_names}"
        )
    return names_by_slug
