"""Parse a SentencePiece model file into its vocabulary and its normaliser, a deterministic transducer."""

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

# SentencePiece's whitespace marker. Parsed pieces and normalised texts use a plain space instead.
SPACE_SYMBOL = "▁"

# Piece type and model type enum values from the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


def build_symbol_pattern(
    pieces: Iterable[Piece], space: str = " "
) -> re.Pattern[bytes] | None:
    """Compile a longest-match regex for the user-defined pieces, with their spaces replaced by `space`.

    Returns None if there are no user-defined pieces.
    """
    symbols = [
        piece.text.replace(" ", space).encode()
        for piece in pieces
        if piece.kind == USER_DEFINED
    ]
    return (
        re.compile(b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True))))
        if symbols
        else None
    )


@dataclass(frozen=True)
class Normaliser:
    """A deterministic, unweighted transducer that applies rewrite rules and then normalises spaces.

    The rules are stored in `units`, a byte-level double-array trie whose leaves are offsets into `replacements`.
    Symbols matching `protected` are exempt from the rules.
    """

    units: tuple[int, ...]
    replacements: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    protected: re.Pattern[bytes] | None

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise an array of non-null texts."""
        if self.units:
            texts = pa.array(
                map(self._rewrite, texts.cast(pa.large_binary()).to_pylist()),
                pa.string(),
            )
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        if self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.ascii_rtrim(texts, " ") if self.squeezes_spaces else texts

    def _rewrite(self, text: bytes) -> bytes:
        output, start = bytearray(), 0
        while start < len(text):
            replacement, start = self._longest_rule(text, start)
            output += replacement
        return bytes(output)

    def _longest_rule(self, text: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest rule at `start`. Copy one byte if no rule matches."""

        def get_child_base(state: int) -> int:
            return state ^ (
                self.units[state] >> 10 << ((self.units[state] & 0x200) >> 6)
            )

        if self.protected and (symbol := self.protected.match(text, start)):
            return symbol[0], symbol.end()
        longest_match, state = (text[start : start + 1], start + 1), get_child_base(0)
        for pos in range(start, len(text)):
            state ^= text[pos]
            unit = self.units[state]
            if unit & 0x800000FF != text[pos]:
                break
            state = get_child_base(state)
            if unit & 0x100:
                offset = self.units[state] & 0x7FFFFFFF
                longest_match = (
                    self.replacements[offset : self.replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    kind: int
    normaliser: Normaliser
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model. Raises `ValueError` if it is not unigram or BPE, or uses an unsupported feature."""
        fields = list(_fields(content))
        # The integer keys are field numbers in the SentencePiece protobuf schema.
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(_fields(dict(fields).get(field_no, b""))) for field_no in (2, 3, 5)
        )
        pieces = tuple(
            _parse_piece(dict(_fields(value)))
            for field_no, value in fields
            if field_no == 1
        )
        unsupported = {
            "word or character models": trainer_spec.get(3, UNIGRAM)
            not in (UNIGRAM, BPE),
            "unused pieces": any(piece.kind == UNUSED for piece in pieces),
            "spaces as suffixes": trainer_spec.get(24, False),
            "unescaped spaces": not normaliser_spec.get(5, True),
            "denormalisers": denormaliser_spec.get(2),
        }
        for feature, is_used in unsupported.items():
            if is_used:
                raise ValueError(f"{feature} are not supported")

        charsmap = normaliser_spec.get(2, b"")
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = tuple(
            unit for (unit,) in struct.iter_unpack("<I", charsmap[4:trie_end])
        )
        space_flags = bool(normaliser_spec.get(3, True)), bool(
            normaliser_spec.get(4, True)
        )
        normaliser = Normaliser(
            units,
            charsmap[trie_end:],
            *space_flags,
            build_symbol_pattern(pieces, SPACE_SYMBOL),
        )
        return cls(
            pieces,
            trainer_spec.get(3, UNIGRAM),
            normaliser,
            trainer_spec.get(44, " ⁇ ".encode()).decode(),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        fields[1].decode().replace(SPACE_SYMBOL, " "), score, fields.get(3, NORMAL)
    )


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, with varints as ints and other values as bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_no, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_no, value
