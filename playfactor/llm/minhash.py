"""MinHash signatures of word shingles, with pruning and exact verification of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search", 2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

# Shingles hashed per batch, sized so that the matrix of hash values fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A signature has ``bands * band_rows`` values, which are compared ``batch`` at a time. Across all
    batches, a pair is pruned only if its posterior probability of being similar is below
    ``miss_probability``. The default bands have a false negative rate of two in a million at the
    threshold, and lower above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    batch: int = 30
    miss_probability: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.batch) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and batch must be at least 1"
            )
        if not (0 < self.percent <= 100 and 0 <= self.miss_probability < 1):
            raise ValueError(
                "percent must lie in (0, 100] and miss_probability in [0, 1)"
            )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches to avoid pruning after each batch, keyed by values compared so far.

        Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1)
        posterior, whose mass above the threshold t equals the Binomial(n + 1, t) CDF at m.
        """
        t = self.percent / 100
        batch_ends = [*range(self.batch, self.n_values, self.batch), self.n_values]
        min_matches = {}
        for n in batch_ends:
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                p < self.miss_probability / len(batch_ends) for p in accumulate(pmf)
            )
        return min_matches

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Random odd hash multipliers: one per word in a shingle, and one per signature value."""
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(1 << 64, size=self.shingle_words, dtype=np.uint64) | 1,
            rng.integers(1 << 32, size=self.n_values, dtype=np.uint32) | 1,
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's set of word shingles.

        A text shorter than ``shingle_words`` has one shingle, or none if it has no words.
        """
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.int64)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = np.sort(
            np.correlate(word_hashes, self._multipliers[0][: len(words)])
        )
        return shingles[np.append(True, shingles[1:] != shingles[:-1])].view(np.int64)

    def sign(self, text: bytes) -> tuple[int, bytes | None]:
        """Return the distinct shingle count and a signature of 16-bit values (None if no shingles).

        Truncating to 16 bits adds some hash collisions, which can only reduce pruning.
        """
        shingles = self.hashes(text)
        multipliers = self._multipliers[1]
        if not len(shingles):
            return 0, None
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        minima = [
            np.multiply.outer(
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE], multipliers
            ).min(axis=0)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
        ]
        return len(shingles), (np.min(minima, axis=0) >> 1).astype(np.uint16).tobytes()

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs ``a[i], b[i]`` that are not pruned by any batch."""
        active = np.arange(len(a))
        matches = np.zeros(len(a), np.int32)
        start = 0
        for stop, min_matches in self.least_matches.items():
            values = signatures[:, start:stop]
            matches += (values[a[active]] == values[b[active]]).sum(
                axis=1, dtype=np.int32
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = stop
        return active

    def is_similar(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)
