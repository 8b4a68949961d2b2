"""Load a SentencePiece model as a vocabulary table with pre-tokenization and decoding rules."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from topicloom.llm.arrays import flatten_lists
from topicloom.llm.texts import TextBuffer

SPACE_MARK = "▁"

_Type = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece model data needed for encoding and decoding. Whitespace markers are stored as plain spaces.

    ``pieces`` holds the ``piece``, ``id`` and ``weight`` of every piece that can appear in a text. For BPE models
    (``merges`` is true), ``rank`` is the merge order and ``split`` is the character offset of the piece's final merge.
    """

    pieces: pa.Table
    merges: bool
    surfaces: pa.Array
    opens_with_space: np.ndarray
    first_byte_id: int
    adds_space: bool
    cuts_between: np.ndarray
    word_model: bytes

    def words(self, column: pa.Array) -> pa.ListArray:
        """Split each text at boundaries that no piece can span, so the words can be encoded independently."""
        column = pc.replace_substring(column, SPACE_MARK, " ")
        if self.adds_space:
            column = pc.binary_join_element_wise(
                pc.if_else(pc.equal(column, ""), "", " "), column, ""
            )
        texts = TextBuffer.of(column)
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self.cuts_between.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = TextBuffer(texts.data, word_offsets).to_arrow().view(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, texts.offsets), words
        )

    def encode_alone(self, words: pa.Array) -> pa.ListArray:
        """Encode words with the SentencePiece library, as a fallback for those too long for the lattice."""
        processor = SentencePieceProcessor(model_proto=self.word_model)
        return pa.array(
            [processor.encode(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, skipping control, null and out-of-range ids."""
        ids, offsets = flatten_lists(column)
        empty_id = len(self.surfaces) - 1
        ids = np.where((ids >= 0) & (ids < empty_id), ids, empty_id).astype(
            np.int32, copy=False
        )
        piece_buffer = TextBuffer.of(self.surfaces.take(ids))
        texts = TextBuffer(piece_buffer.data, piece_buffer.offsets[offsets]).to_arrow()
        if self.adds_space and ids.size:
            leading_ids = ids.take(
                np.searchsorted(
                    piece_buffer.offsets, piece_buffer.offsets[offsets[:-1]], "right"
                )
                - 1,
                mode="clip",
            )
            texts = pc.if_else(
                self.opens_with_space[leading_ids],
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(column.is_valid(), texts, None)


def load_piece_model(path: str) -> PieceModel:
    """Load a lossless unigram or BPE model with byte fallback. Raises ``ValueError`` for unsupported models."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    is_lossy = (
        normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or not trainer.byte_fallback
    )
    has_custom_rules = trainer.treat_whitespace_as_suffix or any(
        entry.type == _Type.USER_DEFINED for entry in proto.pieces
    )
    if (
        is_lossy
        or has_custom_rules
        or trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
    ):
        raise ValueError(
            f"{path} must be a lossless unigram or BPE model with byte fallback and no symbols of its own."
        )

    piece_texts = [
        entry.piece.replace(SPACE_MARK, " ") if entry.type == _Type.NORMAL else ""
        for entry in proto.pieces
    ]
    vocab = {piece: piece_id for piece_id, piece in enumerate(piece_texts) if piece}
    scores = np.array([proto.pieces[piece_id].score for piece_id in vocab.values()])
    is_bpe = trainer.model_type == TrainerSpec.BPE
    score_ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    ranks = {
        piece: rank + 1 if len(piece) > 1 else 0
        for piece, rank in zip(vocab, score_ranks)
    }
    columns = {
        "piece": list(vocab),
        "id": list(vocab.values()),
        "weight": scores,
        "rank": list(ranks.values()),
    }
    pieces = pa.table(
        {
            **columns,
            "split": [_last_merge(piece, ranks) if is_bpe else 0 for piece in vocab],
        }
    ).drop_null()

    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in vocab for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    first_byte_id = next(
        piece_id
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == _Type.BYTE
    )
    surfaces = [piece.encode() for piece in (*piece_texts, "")]
    surfaces[first_byte_id : first_byte_id + 256] = (
        bytes([byte]) for byte in range(256)
    )
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    has_leading_space = np.array(
        [piece.startswith(" ") for piece in (*piece_texts, "")]
    )
    add_dummy_prefix, normaliser.add_dummy_prefix = normaliser.add_dummy_prefix, False
    return PieceModel(
        pieces,
        is_bpe,
        pa.array(surfaces),
        has_leading_space,
        first_byte_id,
        add_dummy_prefix,
        can_split.ravel(),
        proto.SerializeToString(),
    )


def _last_merge(piece: str, ranks: dict[str, int]) -> int | None:
    """Replay a piece's BPE merges and return the split offset of the final one, or ``None`` if it is unreachable."""
    parts, split, prev_rank = list(piece), 0, 0
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        rank, i = min(merges)
        if rank < prev_rank:
            raise ValueError(
                f"In {piece!r} a merge ranks before one that it builds on, which training never gives."
            )
        split, prev_rank = len(parts[i]), rank
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return split if len(parts) == 1 else None
