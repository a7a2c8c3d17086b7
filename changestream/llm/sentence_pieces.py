"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

Both are column functions. The vocabulary is a fixed-size file shipped with the job, and no shuffle
is required.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from changestream.llm import arrays, tasks
from changestream.llm.merges import NO_SYMBOL, MergeQueue, MergeTable

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class Vocabulary:
    """Vocabulary of a BPE model with byte fallback, no text normalization and no user-defined symbols."""

    def __init__(
        self, piece_to_id: dict[str, int], byte_ids: list[int], scores: list[float]
    ) -> None:
        self.merges = MergeTable(piece_to_id, np.array(scores))
        self.byte_ids = np.array(byte_ids)
        text_to_id = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece, piece_id in piece_to_id.items()
        }
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in text_to_id.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, NO_SYMBOL, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in text_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(scores) + 1)]
        )


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a ``.model`` file, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    path = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{path} has no byte fallback, so it cannot encode every text without loss"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_to_id = {
        model.id_to_piece(piece_id): piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    }
    return Vocabulary(
        piece_to_id, byte_ids, [model.get_score(piece_id) for piece_id in ids]
    )


def encode(
    text: Column,
    key: Column,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
) -> Column:
    """Encode the full text as token IDs, skipping each candidate merge with probability ``dropout``.

    Dropout is determined by a hash of ``seed``, the row's ``key`` (which may be null), the position and the piece.
    The same key and text give the same IDs on any cluster; a different key or seed gives a different segmentation.
    Without dropout the IDs match SentencePiece, except that a literal U+2581 uses byte fallback because it would
    otherwise decode to a space. Strings such as ``</s>`` are treated as ordinary text.
    Null input returns null and empty text returns no IDs. Invalid UTF-8 is replaced with U+FFFD.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    encode_udf = tasks.chunked_arrow_udf(
        partial(encode_texts, vocabulary, dropout), "array<int>", 1 << 18
    )
    # Mark the UDF nondeterministic so Spark does not re-encode the text for every expression that uses its IDs.
    return encode_udf.asNondeterministic()(
        F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key)
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text.

    Null input returns null. Control, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = tasks.chunked_arrow_udf(partial(_decode_ids, vocabulary), "binary")
    return F.make_valid_utf8(decode_udf(token_ids).cast("string"))


def encode_texts(
    vocabulary: Vocabulary, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.ListArray:
    """Encode one Arrow batch of texts. See :func:`encode`."""
    prefixed_texts = [" " + text if text else "" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in prefixed_texts], np.int64)
    text_offsets = arrays.lengths_to_offsets(lengths)
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.uint32)
    symbols = vocabulary.character_ids.take(code_points, mode="clip").astype(np.int64)
    oov_positions = np.flatnonzero(symbols == NO_SYMBOL)
    position_keys = np.repeat(keys.to_numpy(), lengths) + (
        arrays.concat_ranges(0, lengths) << 24
    )
    MergeQueue(vocabulary.merges, symbols, position_keys.view(np.uint64), dropout).run(
        text_offsets[:-1][lengths > 0]
    )

    piece_positions = np.flatnonzero(symbols != NO_SYMBOL)
    fallback_bytes = np.frombuffer(
        code_points[oov_positions].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_positions = np.repeat(
        oov_positions,
        1
        + np.searchsorted([0x80, 0x800, 0x10000], code_points[oov_positions], "right"),
    )
    ids = np.insert(
        symbols[piece_positions],
        np.searchsorted(piece_positions, byte_positions),
        vocabulary.byte_ids[fallback_bytes],
    )
    token_offsets = np.searchsorted(piece_positions, text_offsets) + np.searchsorted(
        byte_positions, text_offsets
    )
    return pa.ListArray.from_arrays(
        pa.array(token_offsets, pa.int32()), ids.astype(np.int32), mask=texts.is_null()
    )


def _decode_ids(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    empty_id = len(vocabulary.spellings) - 1
    ids = token_ids.flatten().fill_null(empty_id).to_numpy()
    data, offsets = arrays.from_binary(
        vocabulary.spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
    )
    decoded = arrays.to_binary(
        data,
        offsets[
            arrays.lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ],
    )
    texts = pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )
    return pc.if_else(token_ids.is_null(), pa.scalar(None, pa.binary()), texts)
