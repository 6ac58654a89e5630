"""Text normalisation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def normal_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if the result is empty."""
    return empty_as_null(trim_whitespace(ascii_lower(email)))


def words(*parts: Column | str) -> Column:
    """Concatenate string literals and columns cast to string; return null if any column is null."""
    return F.concat(
        *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    )


def percent_decode(path_segment: Column) -> Column:
    """Percent-decode a path segment. Unlike query string decoding, this preserves plus signs."""
    return F.url_decode(F.replace(path_segment, F.lit("+"), F.lit("%2B")))
