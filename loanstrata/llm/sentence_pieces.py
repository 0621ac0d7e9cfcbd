"""Encode texts to SentencePiece token ids and decode them, matching the output of the sentencepiece library.

Each operation is a single pass with no shuffle. The model, whose size scales with its vocabulary, is broadcast.
Each Python worker builds its automaton once and clears its word cache when idle.
No BOS or EOS tokens are added.
"""

import functools
import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm.piece_model import SPACE_MARK, PieceModel, PieceType
from loanstrata.llm.prefix_table import PrefixTableEncoder
from loanstrata.llm.rows import sanitize_text, with_struct_fields
from loanstrata.llm.workers import IdleCleanup, flatten_bytes, chunked_udf

# Decoding with `surrogateescape` maps each invalid UTF-8 byte to a surrogate in this range.
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """Tokenize each text into an `ids` column. Null or empty texts produce an empty list."""
    ids = _codec_udf(docs, model, Codec.encode, "array<int>")(
        sanitize_text(text_column)
    )
    return repartition_small_scan(docs).withColumn("ids", ids)


def decode(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Decode each row's token ids into a `decoded` column.

    A null list decodes to an empty string, control tokens are skipped, and each invalid UTF-8 byte becomes
    U+FFFD. Null and out-of-vocabulary ids are treated as the unknown token.
    """
    return repartition_small_scan(df).withColumn(
        "decoded", _codec_udf(df, model, Codec.decode, "string")(ids_column)
    )


def round_trip(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF call."""
    result = _codec_udf(
        docs, model, Codec.round_trip, "ids array<int>, decoded string"
    )(sanitize_text(text_column))
    return with_struct_fields(repartition_small_scan(docs), result)


class Codec:
    """Encoder and decoder for a SentencePiece model, operating on Arrow arrays."""

    def __init__(self, model: PieceModel) -> None:
        self._encoder = PrefixTableEncoder(model)
        self._in_use = IdleCleanup(self._encoder.forget)
        self._unknown = model.types.index(PieceType.UNKNOWN)
        self._is_control = np.array(model.types) == PieceType.CONTROL
        self._has_prefix = [
            model.dummy_prefix and piece.startswith(SPACE_MARK)
            for piece in model.pieces
        ]
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
        for byte_value, token_id in enumerate(model.byte_ids()):
            surfaces[token_id] = bytes([byte_value])
        for token_id in np.flatnonzero(self._is_control):
            surfaces[token_id] = b""
        surfaces[self._unknown] = model.unknown_surface.encode()
        self._surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        with self._in_use:
            return self._encoder.encode(texts.to_pylist())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        content = data.tobytes()
        is_control = self._is_control[ids]
        texts = []
        row_offsets = itertools.accumulate(
            id_lists.value_lengths().fill_null(0).to_pylist(), initial=0
        )
        for start, end in itertools.pairwise(row_offsets):
            while start < end and is_control[start]:
                start += 1
            start_byte = byte_offsets[start] + (
                start < end and self._has_prefix[ids[start]]
            )
            # Split at control tokens, since a multi-byte character cannot span one.
            bounds = [
                start_byte,
                *byte_offsets[start:end][is_control[start:end]],
                byte_offsets[end],
            ]
            texts.append(
                "".join(
                    _decode_utf8(content[left:right])
                    for left, right in itertools.pairwise(bounds)
                )
            )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", content.decode(errors="surrogateescape"))


@functools.lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> Codec:
    return Codec(model)


def _codec_udf(
    df: DataFrame,
    model: PieceModel,
    method: Callable[[Codec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return chunked_udf(
        df.sparkSession,
        lambda values: method(_get_codec(broadcast_model.value), values),
        return_type,
    )
