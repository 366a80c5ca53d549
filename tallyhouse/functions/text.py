"""Text normalization, email validation and numeric parsing, following the store's rules."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-up validates emails with a prefix match on this pattern, so trailing text is allowed.
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b"

# The behavior of \b differs between Java versions, so define a Unicode-aware word boundary explicitly.
_WORD = r"[\p{L}\p{N}_]"
_WORD_BOUNDARY = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"

# Numbers use ASCII digits, with optional single-underscore separators and surrounding whitespace.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_INTEGER = rf"\A\s*+[+-]?{_DIGITS}\s*+\z"
_DECIMAL = rf"\A\s*+[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\s*+\z"


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each lowercase character that decomposes into one base character and combining marks to that base."""
    unaccent_map = {"ς": "σ"}  # Final sigma and sigma share the same uppercase letter.
    for character in map(chr, range(0x80, 0x3100)):
        base_chars = [
            part
            for part in unicodedata.normalize("NFD", character)
            if unicodedata.category(part) != "Mn"
        ]
        if (
            len(base_chars) == 1
            and base_chars[0] != character
            and character == character.lower()
        ):
            unaccent_map[character] = base_chars[0]
    return unaccent_map


def fold(text: Column | str) -> Column:
    """Lowercase the text and strip accents, matching the store's case- and accent-insensitive comparison."""
    unaccent_map = _build_unaccent_map()
    lowered = F.lower(text)
    unaccented = F.translate(
        lowered, "".join(unaccent_map), "".join(unaccent_map.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(
        F.regexp_replace(unaccented, r"\p{Mn}", "")
    )


def is_email(text: Column) -> Column:
    """Check whether the text starts with an email address."""
    return text.rlike(r"\A" + EMAIL_PATTERN.replace(r"\b", _WORD_BOUNDARY))


def extract_integer_digits(text: Column) -> Column:
    """Return the sign and digits of an integer string of any length, or null if it is invalid."""
    return F.when(text.rlike(_INTEGER), F.regexp_replace(text, r"[\s_]", ""))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string such as `1_250`, `.75` or `2.5e1` as a double, or return null if it is invalid."""
    return F.when(
        text.rlike(_DECIMAL), F.regexp_replace(text, r"[\s_]", "").try_cast("double")
    )
