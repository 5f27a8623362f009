"""Tokenizing post text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore, taken after
# full Unicode lower-casing; everything else (non-ASCII letters included)
# separates words.
word_pattern = "[a-z0-9_]+"


def tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of the words of a text, in order; empty for no words, NULL for NULL text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(word_pattern), 0)
