"""Find identifiers in free text. A token is a maximal run of ASCII letters, digits and hyphens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Alnum class is ASCII only, and matches faster than three character ranges.
_TOKEN_CHARACTERS = r"\p{Alnum}-"


def distinct_tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract the distinct tokens with at least ``min_length`` characters."""
    pattern = f"[{_TOKEN_CHARACTERS}]{{{min_length},}}"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))


def is_token(text_col: str) -> Column:
    """Check whether the entire string is a single token."""
    return F.col(text_col).rlike(rf"\A[{_TOKEN_CHARACTERS}]+\z")


def replace_tokens(
    text: Column | str, tokens: Column | str, replacement: str
) -> Column:
    """Replace each whole token found in the ``tokens`` array, leaving all other text unchanged."""
    segments = F.regexp_extract_all(
        text, F.lit(f"[{_TOKEN_CHARACTERS}]+|[^{_TOKEN_CHARACTERS}]+"), 0
    )
    masked = F.transform(
        segments,
        lambda x: F.when(F.array_contains(tokens, x), replacement).otherwise(x),
    )
    return F.array_join(masked, "")


def bytes_as_text(data: Column | str) -> Column:
    """Decode one character per byte, so that ASCII searches also work on invalid UTF-8."""
    return F.decode(data, "ISO-8859-1")
