"""SentencePiece vocabulary lookup, decoding, and pre-tokenization at boundaries that no piece spans."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskframe.llm.words import Words, build_list_array, texts_from_utf8, utf8_bytes

SPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
MAX_WORD_BYTES = 512

# A merge priority packs (rank, end position, length) into one integer. Earlier merges have higher priority.
POSITION_STEP = 1 << 22
_RANK_STEP = POSITION_STEP << 10
# Fixed-point scale, so that log-probabilities can be summed as integers.
_SCORE_SCALE = 1 << 30
# SentencePiece scores an unknown character as the unigram model's minimum score minus this penalty.
_UNKNOWN_PENALTY = 10


def merge_priorities(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the priorities of the BPE merges that build ``piece`` at the start of a word, or None if unreachable."""
    boundaries = list(range(len(piece) + 1))
    priorities = []
    while len(boundaries) > 2:
        spans = enumerate(zip(boundaries, boundaries[2:]), 1)
        merges = [
            (ranks[piece[a:b]], b, b - a, index)
            for index, (a, b) in spans
            if piece[a:b] in ranks
        ]
        if not merges:
            return None
        rank, end, length, index = min(merges)
        priorities.append(-(rank * _RANK_STEP + end * POSITION_STEP + length))
        del boundaries[index]
    return priorities


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE or unigram model. Pieces and words use plain spaces instead of ``SPACE_MARKER``."""

    serialized: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def ids(self) -> dict[str, int]:
        """Piece-to-id mapping, excluding control, unknown, byte and unused pieces."""
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        )
        return {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in normal_ids
        }

    @cached_property
    def scores(self) -> dict[str, float]:
        return {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }

    @property
    def merges_pairs(self) -> bool:
        """Whether this is a BPE model. BPE scores are integer ranks; unigram scores are log-probabilities."""
        return all(score.is_integer() for score in self.scores.values())

    @property
    def byte_ids(self) -> list[int] | None:
        """The ids of the 256 byte pieces, or None if the model has no byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self.processor.is_byte(ids[0]) else None

    @property
    def unknown_weight(self) -> list[int]:
        score = min(self.scores.values()) - _UNKNOWN_PENALTY
        return [] if self.merges_pairs else [round(score * _SCORE_SCALE)]

    def weighted_pieces(self) -> list[tuple[str, int, list[int]]]:
        """Return (piece, id, weight) rows. Weights are merge priorities (BPE) or scaled log-probabilities (unigram)."""
        if not self.merges_pairs:
            return [
                (piece, i, [round(self.scores[piece] * _SCORE_SCALE)])
                for piece, i in self.ids.items()
            ]
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        ranks = {piece: rank_by_score[score] for piece, score in self.scores.items()}
        weighted = (
            (piece, i, merge_priorities(piece, ranks)) for piece, i in self.ids.items()
        )
        return [row for row in weighted if row[2] is not None]

    def decoder(self) -> "Decoder":
        piece_bytes = [b""] * (self.processor.get_piece_size() + 1)
        piece_bytes[self.processor.unk_id()] = self.processor.decode(
            [self.processor.unk_id()]
        ).encode()
        for piece, piece_id in self.ids.items():
            piece_bytes[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self.byte_ids or ()):
            piece_bytes[piece_id] = bytes([byte])
        return Decoder(
            pa.array(piece_bytes, pa.binary()),
            self.processor.normalize("a").startswith(SPACE_MARKER),
        )

    def splitter(self) -> "WordSplitter":
        adjacency = np.zeros((256, 256), bool)
        for piece in map(str.encode, self.ids):
            adjacency[list(piece[:-1]), list(piece[1:])] = True
        return WordSplitter(self.processor, adjacency)


@dataclass(frozen=True)
class WordSplitter:
    """Normalizes texts and splits them at character boundaries whose adjacent byte pair occurs in no piece."""

    processor: SentencePieceProcessor
    joined: np.ndarray

    def __call__(self, texts: pa.Array) -> Words:
        normalized = pa.array(
            map(self.processor.normalize, texts.fill_null("").to_pylist()), pa.string()
        )
        data, offsets = utf8_bytes(pc.replace_substring(normalized, SPACE_MARKER, " "))
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_boundary = is_char_start.copy()
        is_boundary[1:-1] &= ~self.joined.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        for word_index in np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES):
            for pos in range(
                boundaries[word_index] + MAX_WORD_BYTES,
                boundaries[word_index + 1],
                MAX_WORD_BYTES,
            ):
                is_boundary[pos + np.argmax(is_char_start[pos : pos + 4])] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.encode(
            texts_from_utf8(data, boundaries),
            np.diff(np.searchsorted(boundaries, offsets)),
        )


@dataclass(frozen=True)
class Decoder:
    """Decodes lists of piece ids to bytes.

    Control pieces decode to empty bytes, as do out-of-range ids, which map to the last entry of ``spellings``.
    """

    spellings: pa.Array
    drops_first_space: bool

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        invalid_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(invalid_id).to_numpy()
        pieces = self.spellings.take(
            np.where(ids < 0, invalid_id, np.minimum(ids, invalid_id))
        )
        texts = pc.binary_join(
            build_list_array(pieces, id_lists.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        if self.drops_first_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None)
