"""Hashed character n-gram features for the words in a text."""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np

NUM_BUCKETS = 1 << 16

_MAX_NGRAM_LENGTH = 4
_CHAR_BATCH_SIZE = 1 << 16
# Fibonacci hashing constant: the odd integer nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_OTHER, _MARK, _LETTER = range(3)


class Subwords:
    """Extracts hashed character n-grams of length two to four from each word.

    A word is a lowercased run of Unicode letters and marks, with a boundary marker on each side.
    """

    def __init__(self) -> None:
        class_by_category = {"L": _LETTER, "M": _MARK}
        categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        self._kind = np.fromiter(
            (class_by_category.get(name[0], _OTHER) for name in categories), np.uint8
        )

    def of(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hash buckets of all n-grams in batches. Text without letters yields nothing."""
        padded = f" {text.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        char_classes = self._kind.take(code_points)
        if char_classes.max() < _LETTER:
            return
        chars = code_points * (char_classes != _OTHER)
        for start in range(0, len(chars) - 1, _CHAR_BATCH_SIZE):
            batch = chars[start : start + _CHAR_BATCH_SIZE + _MAX_NGRAM_LENGTH - 1]
            in_word = batch > 0
            hashes = (batch + 1) * _HASH_MULTIPLIER
            ngram_hashes = []
            is_subword = in_word[:-1] | in_word[1:]
            for offset in range(1, _MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] ^ batch[offset:]) * _HASH_MULTIPLIER
                ngram_hashes.append(
                    hashes[:_CHAR_BATCH_SIZE][is_subword[:_CHAR_BATCH_SIZE]]
                )
                is_subword = is_subword[:-1] & in_word[offset:-1]
            yield np.concatenate(ngram_hashes) >> 16

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct hash buckets and the n-gram count of each."""
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for buckets in self.of(text):
            counts += np.bincount(buckets, minlength=NUM_BUCKETS)
        nonzero_buckets = np.flatnonzero(counts)
        return nonzero_buckets.astype(np.int32), counts[nonzero_buckets].astype(
            np.float32
        )
