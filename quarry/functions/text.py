"""Text expressions shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return and form feed only.
WHITESPACE = "[ \\t\\n\\r\\f]+"


def split_words(text: Column) -> Column:
    """The text split on separator runs; may hold empty strings at either end.

    Callers explode it and drop empty strings with a plain filter, which
    stays inside whole-stage code generation.
    """
    return F.split(text, WHITESPACE, -1)


def tokens(text: Column) -> Column:
    """Maximal runs of non-separator characters, in order, repeats kept.

    Case, punctuation and Unicode are left as given; a no-break space is not a
    separator. A null text gives a null array, which ``explode`` skips.
    """
    return F.filter(split_words(text), lambda t: t != F.lit(""))


def letters(text: Column) -> Column:
    """Number of Unicode code points other than U+0020."""
    return F.length(F.replace(text, F.lit(" "), F.lit("")))
