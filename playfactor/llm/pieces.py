"""Load and inspect the vocabulary of a SentencePiece model file."""

import hashlib
import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import sentencepiece

# The character SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"
_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Any normalization beyond escaping spaces and adding a leading space would change this text.
_NORMALIZATION_PROBE = " \uff21  A\t\ufb01 "


@dataclass(frozen=True)
class Vocabulary:
    """Token ids of the regular pieces (with spaces unescaped) and the 256 byte-fallback pieces.

    ``scores`` has one entry per id: the log probability in a unigram model, or the priority of the
    merge that produces the piece in a BPE model.
    """

    ids: dict[str, int]
    byte_ids: list[int]
    control_ids: list[int]
    scores: list[float]
    is_unigram: bool

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``.

        The model must use byte fallback and must not normalize text, so that encoding is lossless.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        all_ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
        if not (preserves_text and all(map(model.is_byte, byte_ids))):
            raise ValueError(
                f"{path} must have byte fallback and must not normalise texts"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            i for i in all_ids if not any(check(i) for check in special_checks)
        )
        return cls(
            ids={model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in regular_ids},
            byte_ids=byte_ids,
            control_ids=list(filter(model.is_control, all_ids)),
            scores=list(map(model.get_score, all_ids)),
            is_unigram=_is_unigram_model(model),
        )

    def stamp(self) -> str:
        """Return a fingerprint that changes whenever a piece, its id or its score changes."""
        return hashlib.sha256(ascii(self).encode()).hexdigest()

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each token id.

        BPE models have no probabilities, so they are estimated from the id using Zipf's law. This
        works because ids follow merge order, and the most frequent pairs were merged first.
        """
        if self.is_unigram:
            return np.array(self.scores)
        weights = 1 / np.arange(1, len(self.scores) + 1)
        weights[self.byte_ids] = weights[-1]
        return np.log(weights / weights.sum())

    def spellings(self) -> list[bytes]:
        """Return the bytes each id decodes to: empty for control ids, U+FFFD for unknown ids."""
        bytes_by_id = {i: piece.encode() for piece, i in self.ids.items()}
        bytes_by_id |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        bytes_by_id |= dict.fromkeys(self.control_ids, b"")
        return [bytes_by_id.get(i, "\ufffd".encode()) for i in range(len(self.scores))]


def _is_unigram_model(model: sentencepiece.SentencePieceProcessor) -> bool:
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
