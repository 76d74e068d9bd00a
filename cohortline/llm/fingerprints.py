"""Compact document fingerprints using b-bit one-permutation MinHash.

Each shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (Shrivastava, "Optimal Densification", 2017). Only the low bits of each value are stored,
and the similarity estimate is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.llm.arrays import GOLDEN_GAMMA, mix64, iter_values, run_start_mask
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.shingles import SHINGLE_WORDS, assign_hash_range, hash_shingles
from cohortline.llm.tasks import call_on_batches

_WORD_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits.

    Both operations are column expressions, so rows and other columns are unaffected. Identical
    texts have identical fingerprints. Null texts and texts with no words get an all-zero
    fingerprint: they have similarity 1 to each other and match other texts only by chance.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins * self.bits % _WORD_BITS:
            raise ValueError(
                "use 1, 2, 4 or 8 bits per bin, and a multiple of 32 bits in all"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of the full text."""

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            probes = self._probes()
            sets = (
                hash_shingles(value, self.shingle_words) for value in iter_values(texts)
            )
            return pa.array(
                [self._packed(shingles, probes) for shingles in sets], pa.binary()
            )

        return call_on_batches(fingerprint_batch, "binary", to_utf8_bytes(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints.

        The result is between 0 and 1, or null if either fingerprint is null.
        """

        def read_word(fingerprint: Column | str, position: Column) -> Column:
            digits = F.hex(F.substring(fingerprint, position, F.lit(_WORD_BITS // 8)))
            return F.conv(digits, 16, 10).cast("long")

        def count_mismatched_bins(diff: Column) -> Column:
            shifted = [F.shiftright(diff, shift) for shift in range(self.bits)]
            low_bit_mask = sum(
                1 << offset for offset in range(0, _WORD_BITS, self.bits)
            )
            return F.bit_count(
                reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask)
            )

        starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(_WORD_BITS // 8)
        )
        diffs = F.transform(
            starts, lambda i: read_word(left, i).bitwiseXOR(read_word(right, i))
        )
        mismatches = F.aggregate(
            diffs, F.lit(0), lambda acc, x: acc + count_mismatched_bins(x)
        )
        expected_mismatches = self.bins * (1 - 2.0**-self.bits)
        both_non_null = F.isnotnull(left) & F.isnotnull(right)
        return F.when(
            both_non_null, F.greatest(1 - mismatches / expected_mismatches, F.lit(0.0))
        )

    def _probes(self) -> np.ndarray:
        """Build the probe table. ``[source, target]`` is ``attempt * bins + source`` for the target
        bin's probe of that source, so the minimum over non-empty sources gives the first hit.
        """
        cells = np.arange(1, self.bins**2 + 1, dtype=np.uint64).reshape(
            self.bins, self.bins
        )
        attempts = mix64(cells * GOLDEN_GAMMA).argsort(axis=0)
        probes = attempts * self.bins + np.arange(self.bins)[:, None]
        return probes.astype(np.min_scalar_type(self.bins**2 - 1))

    def _packed(self, shingles: np.ndarray, probes: np.ndarray) -> bytes:
        if not len(shingles):
            return bytes(self.bins * self.bits // 8)
        bins = assign_hash_range(shingles, self.bins)
        is_bin_min = run_start_mask(bins)
        non_empty = bins[is_bin_min]
        minima = np.zeros(self.bins, np.uint64)
        minima[non_empty] = shingles[is_bin_min]
        sources = probes[non_empty].min(axis=0) % self.bins
        sources[non_empty] = non_empty
        # Rehash per bin so that bins sharing a source have independent random collisions.
        values = mix64(minima[sources] + np.arange(self.bins, dtype=np.uint64)).astype(
            np.uint8
        )
        return np.packbits(
            np.unpackbits(values).reshape(-1, 8)[:, -self.bits :]
        ).tobytes()
