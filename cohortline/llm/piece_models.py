"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf wire types: varint, length-delimited, and the byte sizes of the fixed-width types.
_VARINT, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the list is its token ID."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode with a unigram or BPE model."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model file, raising ``ValueError`` for features that cannot be converted exactly."""
        model = _fields(content)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[n])) for n in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            Piece(
                entry[_TEXT].decode(),
                _parse_float(entry.get(_SCORE)),
                entry.get(_KIND, NORMAL),
            )
            for entry in map(_parse_singular_fields, model[_PIECES])
        ]
        if trainer.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("spaces must be marked at the start of pieces")
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            pieces=pieces,
            algorithm=trainer.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def encodes_words_apart(self) -> bool:
        """Return whether encoding space-separated words independently gives the full text's IDs."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.dummy_prefix and not (
            spans_words or self.character_map or self.squeeze_spaces
        )

    def rebuild(self) -> Tokenizer:
        """Build a tokenizer with the same IDs. Control tokens in the input are treated as plain text."""
        unk_id = next(i for i, piece in enumerate(self.pieces) if piece.kind == UNKNOWN)
        build_model = self._unigram if self.algorithm == UNIGRAM else self._byte_pairs
        tokenizer = Tokenizer(build_model(unk_id))
        tokenizer.normalizer, tokenizer.decoder = self._normalizer(), self._decoder(
            unk_id
        )
        if self.algorithm == UNIGRAM and self.byte_fallback:
            tokenizer.pre_tokenizer = self._byte_name_splitter()
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unigram(self, unk_id: int) -> models.Model:
        # Score byte pieces below any segmentation of their names, so only byte fallback emits them.
        byte_score = len("<0x00>") * min(piece.score for piece in self.pieces) - 1
        vocab = [
            (_vocab_key(piece), byte_score if piece.kind == BYTE else piece.score)
            for piece in self.pieces
        ]
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _byte_name_splitter(self) -> pre_tokenizers.PreTokenizer:
        """Split literals like "<0x41>" at positions no piece spans, to avoid matching a byte token."""
        normal_text = " ".join(
            piece.text for piece in self.pieces if piece.kind == NORMAL
        )
        patterns = [
            f"{left}(?={right})"
            for left, right in ("<0", "0x")
            if left + right not in normal_text
        ]
        return pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "merged_with_previous")
                for pattern in patterns
            ]
        )

    def _byte_pairs(self, unk_id: int) -> models.Model:
        """Build a BPE model that merges any two pieces forming a third, ranked by the merged score.

        SentencePiece breaks ties by merging leftmost first, so longer left pieces take priority.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(
            key=lambda pair: (scores["".join(pair)], len(pair[0])), reverse=True
        )
        return models.BPE(
            {_vocab_key(piece): i for i, piece in enumerate(self.pieces)},
            merges,
            unk_token=_vocab_key(self.pieces[unk_id]),
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _decoder(self, unk_id: int) -> decoders.Decoder:
        steps = [
            decoders.Replace(Regex(r"\A control .*"), ""),
            decoders.Replace(_vocab_key(self.pieces[unk_id]), self.unknown_surface),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.dummy_prefix:
            steps.append(decoders.Strip(SPACE_MARKER, left=1))
        return decoders.Sequence([*steps, decoders.Replace(SPACE_MARKER, " ")])


def _vocab_key(piece: Piece) -> str:
    """Return the vocabulary key. Special tokens get spaces so normalized text never matches them."""
    return {CONTROL: " control ", UNKNOWN: " unknown "}.get(piece.kind, "") + piece.text


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            is_delimited = wire_type == _SIZED
            size, pos = (
                _read_varint(message, pos)
                if is_delimited
                else (_FIXED_SIZES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[number].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _fields(message).items()}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _parse_float(content: bytes | None) -> float:
    return struct.unpack("<f", content)[0] if content else 0.0
