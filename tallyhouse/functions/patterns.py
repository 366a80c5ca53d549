"""LIKE-style patterns: `%` matches zero or more characters, `_` matches one, and `\\` escapes the next.

A trailing backslash is treated as a literal. Patterns must match the entire name, normalized with `fold`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold

_ESCAPED = r"(?s)\\(.)"
_LITERAL_RUN = r"(?:\\.|[^%_])++"


def has_literal(pattern: Column) -> Column:
    """Check whether the pattern has a literal character. If not, matching depends only on name length."""
    return pattern.rlike("[^%_]")


def _normalize_pattern(pattern: Column) -> Column:
    """Give wildcard-only patterns with the same minimum length one canonical form. Assumes a leading `%`."""
    return F.when(has_literal(pattern), pattern).otherwise(
        F.concat(F.lit("%"), F.replace(pattern, F.lit("%")))
    )


def contains_pattern(term: Column | str) -> Column:
    """Build a pattern matching names that contain `term`. Wildcards in the term are not escaped."""
    return _normalize_pattern(F.concat(F.lit("%"), fold(term), F.lit("%")))


def ends_with_pattern(term: Column | str) -> Column:
    """Build a pattern matching names that end with `term`."""
    return _normalize_pattern(F.concat(F.lit("%"), fold(term)))


def extract_literals(pattern: Column) -> Column:
    """Extract the unescaped literals between wildcards. A matching name must contain all of them."""
    literals = F.regexp_extract_all(pattern, F.lit(f"(?s){_LITERAL_RUN}"), 0)
    return F.transform(
        literals, lambda literal: F.regexp_replace(literal, _ESCAPED, "$1")
    )


def is_substring_pattern(pattern: Column) -> Column:
    """Check whether the pattern has the form `%text%`, which only needs a substring test."""
    return pattern.rlike(rf"(?s)\A%++{_LITERAL_RUN}%++\z")


def to_regex(pattern: Column) -> Column:
    """Convert the pattern to a regular expression.

    Each segment after a `%` becomes an atomic group that commits to its first match. This is
    equivalent to `LIKE`, but avoids catastrophic backtracking on terms with many wildcards.
    """

    def translate_token(token: Column) -> Column:
        literal = F.regexp_replace(
            F.regexp_replace(token, _ESCAPED, "$1"), r"\p{Punct}", r"\\$0"
        )
        return (
            F.when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(literal)
        )

    tokens = F.regexp_extract_all(pattern, F.lit(f"(?s)%++|_|{_LITERAL_RUN}"), 0)
    return F.concat(
        F.lit(r"(?s)\A(?>"),
        F.array_join(F.transform(tokens, translate_token), ""),
        F.lit(r"\z)"),
    )
