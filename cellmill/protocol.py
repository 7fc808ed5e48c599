"""Library preparation and analysis parameters, with their defaults."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column

UNDETERMINED = "Undetermined"

# The UMIs of each cell and gene are clustered in a single task, which is safe because there are at most 4^length.
MAX_UMI_LENGTH = 12
# A gap and the alignment seed bases must fit in a single packed integer.
MAX_GAP_LENGTH = 9


@dataclass(frozen=True)
class Adapter:
    """A 3' adapter. A partial match at the end of a read must cover at least its first ``min_overlap`` bases."""

    bases: str = "AAAAAAAA"
    error_rate: float = 0.1
    min_overlap: int = 3

    def __post_init__(self) -> None:
        if not re.fullmatch("[ACGT]+", self.bases):
            raise ValueError(
                f"An adapter consists of A, C, G and T, unlike {self.bases!r}"
            )
        if self.error_rate < 0 or self.min_overlap < 1:
            raise ValueError(
                "error_rate must not be negative, and min_overlap must be positive."
            )

    def max_errors(self, n_bases: int) -> int:
        """Return the maximum edit distance allowed for a match of ``n_bases`` adapter bases."""
        return math.floor(Fraction(str(self.error_rate)) * n_bases)


@dataclass(frozen=True)
class Trimming:
    """Trimming parameters for cDNA reads, which consist of leading bases, the insert, a poly-A tail and trailing bases.

    The tail must match exactly. If ``adapter`` is set, error-tolerant adapter matching is used instead.
    """

    leading_bases: int = 4
    tail_length: int = 8
    min_tail_overlap: int = 3
    min_insert_length: int = 15
    adapter: Adapter | None = None


@dataclass(frozen=True)
class BarcodeLayout:
    """The segments that make up the barcode read, and the 1-based positions of the cell barcode and UMI within it.

    ``reversed_halves`` lists the segments that are sequenced from the opposite strand.
    """

    halves: tuple[str, ...] = ("r1", "r2")
    reversed_halves: tuple[str, ...] = ()
    cb_length: int = 16
    umi_start: int = 17
    umi_length: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.umi_length <= MAX_UMI_LENGTH:
            raise ValueError(
                f"umi_length must be between 1 and {MAX_UMI_LENGTH}, not {self.umi_length}"
            )

    @property
    def read_length(self) -> int:
        """The minimum barcode read length that covers both the cell barcode and the UMI."""
        return max(self.cb_length, self.umi_start + self.umi_length - 1)


@dataclass(frozen=True)
class AlignmentLimits:
    """Thresholds for end-to-end small-RNA alignments, including the maximum number of best hits per read."""

    max_mismatches: int = 1
    bases_per_mismatch: int = 20
    min_matches: int = 16
    max_loci: int = 50
    score_range: int = 0

    @property
    def min_length_with_mismatch(self) -> int:
        """The minimum number of aligned bases at which one mismatch is allowed."""
        return max(self.bases_per_mismatch, self.min_matches + 1)


@dataclass(frozen=True)
class GapLimits:
    """Limits for the single indel allowed in a realigned read, which needs ``min_flank`` aligned bases on each side."""

    max_length: int = 3
    min_flank: int = 4
    opening_penalty: int = 2
    base_penalty: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= MAX_GAP_LENGTH or self.min_flank < 1:
            raise ValueError(
                f"max_length must be between 1 and {MAX_GAP_LENGTH}, and min_flank must be positive."
            )

    @property
    def shifts(self) -> list[int]:
        """The allowed values of reference span minus read length: positive for deletions, negative for insertions."""
        return [
            sign * length
            for length in range(1, self.max_length + 1)
            for sign in (1, -1)
        ]

    def penalty[T: (int, Column)](self, length: T) -> T:
        """Return the affine gap penalty for a gap of the given length."""
        return self.opening_penalty + self.base_penalty * length


@dataclass(frozen=True)
class CellCallingConfig:
    """Cell-calling parameters. A cell needs at least ``1 / ratio`` of the molecule count at ``trusted_rank``."""

    expected_cells: int = 3000
    trusted_quantile: float = 0.99
    ratio: int = 10

    @property
    def trusted_rank(self) -> int:
        """The first barcode rank after excluding the expected cells above ``trusted_quantile`` as outliers."""
        return round(self.expected_cells * (1 - self.trusted_quantile)) + 1


@dataclass(frozen=True)
class Protocol:
    """Parameters for processing raw reads into counts. Alignment is ungapped unless ``gaps`` is set."""

    trimming: Trimming = Trimming()
    barcodes: BarcodeLayout = BarcodeLayout()
    alignment: AlignmentLimits = AlignmentLimits()
    gaps: GapLimits | None = None
