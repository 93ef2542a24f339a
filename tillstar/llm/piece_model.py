"""Reading a SentencePiece model file, and rebuilding it as a tokenizer of the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Enum values for model types and piece types, from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed to encode and decode. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a serialised protobuf model, using the schema defaults for missing fields."""
        fields = list(_iter_protobuf_fields(serialized))
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3, 5)
        )
        pieces = [
            Piece(
                piece[1].decode(),
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
                piece.get(3, NORMAL),
            )
            for piece in (
                dict(_iter_protobuf_fields(message))
                for number, message in fields
                if number == 1
            )
        ]
        algorithm = trainer.get(3, UNIGRAM)
        whitespace_as_suffix = trainer.get(24, 0)
        if (
            algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not normaliser.get(5, 1)
            or denormaliser.get(2)
        ):
            raise ValueError(
                "Only unigram and BPE models with a leading marker and no denormaliser are supported"
            )
        if UNKNOWN not in {piece.kind for piece in pieces}:
            raise ValueError(
                "Not a SentencePiece model: it has no piece for unknown characters"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.get(35, 0)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, 1)),
            squeezes_spaces=bool(normaliser.get(4, 1)),
        )

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    def keeps_words_apart(self) -> bool:
        """Return whether the model adds a prefix space and no piece crosses a word boundary."""
        return self.adds_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def encoder(self) -> Tokenizer:
        """Build a tokenizer for encoding. Control tokens such as ``<s>`` in the input are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"),
                    "",
                )
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        return tokenizer

    def decoder(self) -> Tokenizer:
        """Build a tokenizer for decoding.

        Its vocabulary stores surface forms, which is much faster than replacing space markers in every token.
        """
        surfaces = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        vocab = [
            (surfaces.get(piece.kind, piece.text.replace(SPACE_MARKER, " ")), 0.0)
            for piece in self.pieces
        ]
        tokenizer = Tokenizer(models.Unigram(vocab))
        tokenizer.decoder = decoders.ByteFallback()
        return tokenizer

    def _unigram(self) -> models.Unigram:
        scores = [piece.score for piece in self.pieces if piece.kind == NORMAL]
        min_score = min(scores, default=0.0)
        max_score = max([0.0, *scores])

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind == USER_DEFINED:
                return piece.text, len(piece.text) * max_score - 0.1
            if piece.kind == BYTE:
                # Byte fallback looks these up by name. If a name appears literally in the input, the low score
                # makes any other segmentation preferable.
                return piece.text, len(piece.text) * min(min_score, 0.0) - 1
            # Normalised text has no plain spaces, so prefixing one stops special pieces from ever matching.
            return (
                piece.text if piece.kind == NORMAL else f" {piece.text}"
            ), piece.score

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)),
            self.ids_of(UNKNOWN)[0],
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece, highest score first.

        On tied scores, as in runs of spaces, the leftmost merge must apply first. Preferring the longer left part
        achieves this.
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
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self.ids_of(UNKNOWN)[0]].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each protobuf field. Values are integers for varints and raw bytes otherwise."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("Not a SentencePiece model: its message is malformed")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("Not a SentencePiece model: its message is cut short")
