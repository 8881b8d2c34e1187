"""Text cleaning and tokenization. Every regex runs in time linear in the length of the text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_TAG_PATTERN = r"<[^>\n\r\x{85}\x{2028}\x{2029}]*+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_markup(text: Column | str) -> Column:
    """Remove every ``<...>`` tag that opens and closes on one line, without inserting a space."""
    # Match and restore unclosed tags so the regex does not rescan from each '<' inside them.
    return F.regexp_replace(text, f"{_OPEN_TAG_PATTERN}>|({_OPEN_TAG_PATTERN})", "$1")


def strip_punctuation(text: Column | str, unicode: bool = False) -> Column:
    """Keep only letters, digits, underscores and whitespace (ASCII unless ``unicode`` is set)."""
    allowed_chars = r"\p{L}\p{M}\p{Nd}_\p{IsWhite_Space}" if unicode else r"\w\s"
    return F.regexp_replace(text, f"[^{allowed_chars}]++", "")


def split_unicode_words(text: Column | str) -> Column:
    """Lowercase the text and split it on Unicode whitespace into non-empty tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\P{IsWhite_Space}++"), 0)
