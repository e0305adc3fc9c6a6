"""Column functions for tokenising and cleaning text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate words: space, tab, LF, CR and form feed.
# Vertical tab, no-break space and other Unicode spaces are part of words.
WORD_SEPARATORS = r"[ \t\n\r\f]+"

# The nine characters deleted from inside tokens: , . " ( ) ! * / '
PUNCTUATION = ",.\"()!*/'"

# Words dropped by the normalising word count.
STOP_WORDS = ("the",)

# Leading and trailing characters at or below U+0020 (NUL, tab, CR, LF, space...).
_EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# An optional sign followed by ASCII digits only.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the non-empty pieces of ``text`` split on runs of separators."""
    return F.filter(F.split(_col(text), WORD_SEPARATORS), lambda t: t != "")


def strip_punctuation(token: Column | str, chars: str = PUNCTUATION) -> Column:
    """Delete every occurrence of ``chars`` anywhere in the token."""
    return F.translate(_col(token), chars, "")


def words(text: Column | str, chars: str = PUNCTUATION) -> Column:
    """Array of cleaned words of ``text``: tokens without punctuation, empties dropped."""
    pieces = F.transform(F.split(_col(text), WORD_SEPARATORS), lambda t: F.translate(t, chars, ""))
    return F.filter(pieces, lambda w: w != "")


def lowercase(word: Column | str) -> Column:
    """Locale-independent lower-casing."""
    return F.lower(_col(word))


def trim_controls(text: Column | str) -> Column:
    """Remove leading and trailing characters with code point at most U+0020.

    Spark's ``trim`` removes spaces only, so this uses a regular expression.
    """
    return F.regexp_replace(_col(text), _EDGE_CONTROLS, "")


def split_request(args: Column | str) -> Column:
    """Trim a request string, then split it at every single space.

    Empty items between two spaces are kept, so a blank request gives one
    empty item; tabs inside the request do not split.
    """
    return F.split(trim_controls(args), " ", -1)


def parse_count_line(line: Column | str) -> Column:
    """Parse a ``word<sep>count`` line into ``struct(word, cnt, valid)``.

    Valid lines have exactly two pieces and the second is an optional sign
    followed by ASCII digits with a value in the signed 32-bit range. Invalid
    lines give null word and cnt.
    """
    parts = tokens(line)
    second = F.get(parts, 1)
    value = F.when(second.rlike(_SIGNED_DIGITS), second.try_cast("int"))
    valid = (F.size(parts) == 2) & value.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        F.when(valid, F.get(parts, 0)).alias("word"),
        F.when(valid, value).alias("cnt"),
        valid.alias("valid"),
    )


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(_col(path), r"[^/]*\z", 0)
