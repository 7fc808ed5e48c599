"""Regex-based secret detection."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Assignments to credential-like names, AWS access key IDs, and long hexadecimal strings.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_VALUE_LENGTH = 12


class Match(NamedTuple):
    """A pattern match, with offsets in code points. For assignments, ``value_start`` skips the variable name."""

    kind: str
    start: int
    stop: int
    value_start: int


def match_patterns(column: pa.Array) -> dict[int, list[Match]]:
    """Return each pattern's leftmost non-overlapping matches, keyed by row index. Rows without a match are omitted."""
    matches_by_row: dict[int, list[Match]] = {}
    for kind, pattern in PATTERNS.items():
        # Prefilter with Arrow, which skips non-matching rows much faster than re but does not return offsets.
        for row in np.flatnonzero(
            pc.match_substring_regex(column, pattern).fill_null(False)
        ).tolist():
            for match in re.finditer(pattern, column[row].as_py(), re.ASCII):
                value_start = match.start(match.lastindex or 0)
                if match.end() - value_start >= MIN_VALUE_LENGTH:
                    matches_by_row.setdefault(row, []).append(
                        Match(kind, *match.span(), value_start)
                    )
    return matches_by_row
