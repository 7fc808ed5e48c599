"""Column expressions for cleaning, parsing and escaping text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
UNPRINTABLE_PATTERN = "[^!-~]"

_MAX_SUBSTRING_LENGTH = 2**31 - 1


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def substring_from(text: Column, position: Column | int) -> Column:
    """Return the substring from a 1-based position to the end."""
    return F.substring(text, position, _MAX_SUBSTRING_LENGTH)


def add_suffix(text: Column, suffix: str) -> Column:
    """Append a suffix, preserving nulls."""
    return F.concat(text, F.lit(suffix))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(" \t\r"))


def upper_ascii(text: Column) -> Column:
    """Convert only ASCII letters to upper case, so the length never changes."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )


def decimal_or_null(text: Column) -> Column:
    """Parse a decimal number, or return null. A plain cast would also accept ``nan``, ``inf`` and ``1d``."""
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def quote_csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only if necessary."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def escape_separators(text: Column) -> Column:
    """Percent-encode ``%`` and the characters that would break a TSV line. ``percent_decode`` is the inverse."""
    for character in "%\t\r\n":
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text


def percent_decode(text: Column) -> Column:
    """Decode the escapes ``%00`` to ``%7F`` once, leaving ``+`` and any other ``%`` unchanged."""
    escaped = F.regexp_replace(text, "%(?![0-7][0-9A-Fa-f])", "%25")
    decoded = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def encode_dir_name(name: Column) -> Column:
    """Encode any string, even an empty one, as an ASCII directory name. URL-safe names are unchanged.

    This is URL encoding with ``~`` in place of ``%``, which Spark would escape a second time.
    """
    return F.when(name == "", "~").otherwise(
        F.replace(F.url_encode(name), F.lit("%"), F.lit("~"))
    )


def decode_dir_name(dir_name: Column) -> Column:
    """Decode a directory name produced by ``encode_dir_name``."""
    return F.when(dir_name == "~", "").otherwise(
        F.url_decode(F.replace(dir_name, F.lit("~"), F.lit("%")))
    )
