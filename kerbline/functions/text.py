"""Text cleanup. The feed has non-ASCII whitespace, which Spark's `trim` and `\\s` do not match."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F.
_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    *(0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _SPACE_CODE_POINTS))
# The same characters as a regex character class.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # The pattern skips single ASCII spaces, so most strings need no replacement.
    return F.trim(F.regexp_replace(text, f"{_SPACE}(?:{_SPACE}++|(?<! ))", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return F.isnull(text) | F.regexp_like(text, F.lit(rf"\A{_SPACE}*+\z"))


def extract_full_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full match of `pattern`, ignoring surrounding whitespace.

    Returns an empty string if there is no match.
    """
    anchored_pattern = rf"\A{_SPACE}*+(?:{pattern}){_SPACE}*+\z"
    return F.regexp_extract(text, anchored_pattern, group)


def concat_true_flags(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags, in order, or an empty string if none."""
    return F.concat_ws(",", *(F.when(flag, name) for name, flag in flags.items()))


def words(text: Column | str) -> Column:
    """Tokenize a string into distinct lowercase words; return an empty array for null."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}]+"), 0)
    )
