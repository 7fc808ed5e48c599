"""Parsers for the attributes field (column 9) of GFF3 (``key=v1,v2;``) and GTF (``key "value";``) lines."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmill.functions.text import percent_decode, substring_from

# Matches a key followed by a quoted or unquoted value.
_GTF_ATTRIBUTE_PATTERN = r'(?<!\w)(\w++) ++(?:"([^"]*+)"|([^ ";]++))[; ]*+'


def gff3_attribute(attributes: Column, key: str) -> Column:
    """Return the first value of ``key``, percent-decoded, or null if the key is absent."""
    first_values = F.regexp_extract_all(
        attributes, F.lit(_gff3_attribute_pattern(key, r"([^;,]*?)(?=,| *(?:;|\z))")), 1
    )
    return percent_decode(F.get(first_values, 0))


def gff3_values(attributes: Column, key: str) -> Column:
    """Return all values of ``key`` in input order, percent-decoded, or an empty array if the key is absent."""
    value_lists = F.regexp_extract_all(
        attributes, F.lit(_gff3_attribute_pattern(key, r"([^;]*?)(?= *(?:;|\z))")), 1
    )
    return F.transform(
        F.flatten(F.transform(value_lists, lambda values: F.split(values, ","))),
        percent_decode,
    )


def gff3_pairs(attributes: Column) -> Column:
    """Return a ``key=value`` string for every value of every key, in input order."""

    def expand_entry(entry: Column) -> Column:
        key_end = F.instr(entry, "=")
        values = F.split(substring_from(entry, key_end + 1), ",")
        pairs = F.transform(
            values,
            lambda value: F.concat(F.left(entry, key_end), percent_decode(value)),
        )
        return F.when(entry.contains(",") | entry.contains("%"), pairs).otherwise(
            F.array(entry)
        )

    entries = F.filter(F.split(attributes, ";"), lambda entry: entry.contains("="))
    return F.flatten(
        F.transform(F.transform(entries, lambda entry: F.trim(entry)), expand_entry)
    )


def gtf_tokens(attributes: Column) -> Column:
    """Tokenize the attributes in one pass into an array in which each key is followed by its unquoted value.

    Keys are prefixed with a newline, which cannot occur within a line, so values and unparsed text never match a key.
    """
    return F.split(
        F.regexp_replace(attributes, _GTF_ATTRIBUTE_PATTERN, "\t\n$1\t$2$3\t"), "\t"
    )


def gtf_attribute(tokens: Column, key: str) -> Column:
    """Return the first value of ``key`` in a ``gtf_tokens`` array, or null if the key is absent."""
    return F.get(tokens, F.nullifzero(F.array_position(tokens, f"\n{key}")).cast("int"))


def gtf_has_any(tokens: Column, key: str, values: Sequence[str]) -> Column:
    """Check whether any occurrence of ``key`` in a ``gtf_tokens`` array has one of ``values``."""
    text = F.array_join(tokens, "\t")
    has_pair = reduce(
        or_, (text.contains(f"\n{key}\t{value}\t") for value in values), F.lit(False)
    )
    return F.arrays_overlap(tokens, F.lit(list(values))) & has_pair


def gtf_pairs(tokens: Column) -> Column:
    """Return ``key=value`` for every attribute in a ``gtf_tokens`` array, preserving order and duplicate keys."""
    attributes = F.regexp_extract_all(
        F.array_join(tokens, "\t"), F.lit("\n([^\t]*\t[^\t]*)"), 1
    )
    return F.transform(
        attributes, lambda pair: F.replace(pair, F.lit("\t"), F.lit("="))
    )


def _gff3_attribute_pattern(key: str, value_pattern: str) -> str:
    return rf"(?:\A|;) *{re.escape(key)}={value_pattern}"
