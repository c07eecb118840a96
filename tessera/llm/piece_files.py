"""Reading SentencePiece vocabulary files.

A vocabulary file holds pieces with scores, the 256 byte pieces used for characters outside the
vocabulary, and the rule that turns white space into the visible marker U+2581. The classes of this
module hold plain Python values, so they travel to tasks without the reader library.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tessera.llm.word_arrays import TextBlock, byte_set, text_blocks

MARKER = "▁"
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
OTHER_ASCII = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LINE_FEED, BLANK, MARKER_END = 0x0A, 0x20, MARKER.encode()[-1]


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces of one vocabulary file.

    ``scores`` maps a piece to its score and ``ids`` to its identifier; ``byte_ids`` lists the
    identifiers of the 256 byte pieces. With ``divisible``, no piece crosses a border between two
    segments, so a text can be tokenised segment by segment.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    dummy_prefix: bool
    divisible: bool

    def segments(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Where the segments of a block's texts begin and end."""
        starts = segment_starts(block) if self.divisible else block.bounds[:-1][np.diff(block.bounds) > 0]
        return starts, np.append(starts[1:], len(block.data))


def segment_starts(block: TextBlock) -> np.ndarray:
    """Cut before runs of blanks, around line feeds, and between ASCII letters or digits and marks."""
    data = block.data
    cut = np.zeros(len(data) + 1, bool)
    cut[block.bounds] = True
    left, right = data[:-1], data[1:]
    cut[1:-1] |= (((right == BLANK) & (left != BLANK) & (left != MARKER_END))
                  | (left == LINE_FEED) | (right == LINE_FEED)
                  | (ALPHANUMERIC[left] & OTHER_ASCII[right]) | (OTHER_ASCII[left] & ALPHANUMERIC[right]))
    return np.flatnonzero(cut[:-1])


def divisible(pieces) -> bool:
    """Whether every piece lies within one segment."""
    column = pa.array([piece.replace(MARKER, " ") for piece in pieces])
    return all(len(segment_starts(block)) == block.rows for block in text_blocks(column))


def read_vocabulary(path: str) -> PieceVocabulary:
    """Read a SentencePiece ``.model`` file.

    Files that rewrite characters, drop white space or lack byte pieces are refused, because their
    texts would not be segmented as the file's own library does.
    """
    from sentencepiece import sentencepiece_model_pb2 as model_files

    model = model_files.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError(f"{path}: vocabularies with their own character rules are not supported")
    kinds = model_files.ModelProto.SentencePiece
    scores, ids, byte_ids = {}, {}, {}
    for number, piece in enumerate(model.pieces):
        if piece.type == kinds.NORMAL:
            scores[piece.piece], ids[piece.piece] = piece.score, number
        elif piece.type == kinds.BYTE:
            byte_ids[int(piece.piece[1:-1], 16)] = number
        elif piece.type == kinds.USER_DEFINED:
            raise ValueError(f"{path}: user-defined pieces are not supported")
    if len(byte_ids) != 256:
        raise ValueError(f"{path}: the vocabulary has no byte pieces")
    return PieceVocabulary(scores, ids, tuple(byte_ids[b] for b in range(256)),
                           rules.add_dummy_prefix, divisible(scores))
