"""Column expressions for cleaning and tokenising statement text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    upper,
    when,
)

# Unicode whitespace, plus the ASCII separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Shorter words are too ambiguous to identify a merchant in a rule.
MIN_WORD_LENGTH = 4


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing whitespace from ``text``, returning null if the result is empty.

    Trimming such a large character set is slow, so text with visible ASCII at both ends skips it.
    """
    text = col(text) if isinstance(text, str) else text
    last_byte = substring(text.cast("binary"), -1, 1)
    trimmed = nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    return when(text.between("!", "~") & last_byte.between(b"!", b"~"), text).otherwise(
        trimmed
    )


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return isnull(text) | (btrim(text, lit(WHITE_SPACE)) == "")


def letters_of(text: Column | str) -> Column:
    """Uppercase ``text`` and remove all non-letter characters."""
    return regexp_replace(upper(text), r"\P{L}+", "")


def words_of(text: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Uppercase ``text`` and extract its distinct words of at least ``min_length`` letters."""
    words = regexp_extract_all(upper(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)
    return array_distinct(words)


def regex_literal(text: Column | str) -> Column:
    """Escape ``text`` for literal matching in a regex, including inside a character class."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
