"""Load a SentencePiece byte-pair encoding (BPE) model."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer and normaliser messages, in that order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_MERGE_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """BPE vocabulary with the text, score and type of each token id. Merges with higher-scoring results apply first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "PieceModel":
        """Load a model file from `folder`, which defaults to the TOKENIZER_DIR environment variable.

        The model must use byte fallback, apply no text normalisation, and have no user-defined or unused pieces.
        Other models raise `ValueError`, since they would produce incorrect encodings.
        """
        fields = list(
            _fields(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        types = tuple(entry.get(_TYPE, PieceType.NORMAL.value) for entry in entries)
        violations = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _MERGE_TYPE,
            "has no byte fallback": types.count(PieceType.BYTE) != 256,
            "has user-defined or unused pieces": PieceType.USER_DEFINED in types
            or PieceType.UNUSED in types,
            "normalises text": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True),
            "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True),
        }
        if any(violations.values()):
            raise ValueError(
                f"The model {name} "
                + " and ".join(
                    reason for reason, failed in violations.items() if failed
                )
            )
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            types=types,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Map each piece of the given type to its token id."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.types[token_id] == piece_type
        }

    def byte_ids(self) -> list[int]:
        """Return the byte fallback token ids, indexed by byte value."""
        ids = self.ids_of(PieceType.BYTE)
        return [ids[f"<0x{value:02X}>"] for value in range(256)]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] >= 128:
            value, shift, position = (
                value | (message[position] - 128) << shift,
                shift + 7,
                position + 1,
            )
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
