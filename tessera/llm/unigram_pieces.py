"""Encoding texts into the pieces of a vocabulary by total score, and decoding them again.

A text is cut into the pieces whose scores add up to the most. The pieces lie in a double-array trie:
from a state, a byte leads to ``base[state] + byte`` if ``check`` there names the state. Viterbi's
algorithm walks the trie from every place that a piece can begin at. Characters without a piece become
their UTF-8 bytes, and blanks travel as visible markers that decoding turns back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.piece_files import MARKER, PieceVocabulary, read_vocabulary
from tessera.llm.shared_values import received, share
from tessera.llm.word_arrays import SpanMemory, text_blocks

#: How much worse a character without a piece scores than the worst piece.
UNKNOWN_PENALTY = 10.0


def log_scores(scores: dict[str, float]) -> dict[str, float]:
    """Log probabilities of pieces.

    Scores of a unigram vocabulary are log probabilities already, and none is below -100. A merge
    vocabulary has ranks instead; by Zipf's law the piece of rank ``r`` then has a probability
    proportional to ``1 / r``.
    """
    if min(scores.values()) > -100:
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    order = sorted(scores, key=lambda piece: -scores[piece])
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(order, 1)}


class PieceTrie:
    """A double-array trie over the UTF-8 bytes of the pieces.

    ``piece`` holds the piece that ends in a state, or -1.
    """

    def __init__(self, pieces: dict[str, int]):
        branches: list[dict[int, int]] = [{}]
        ends = [-1]
        for text, number in pieces.items():
            node = 0
            for byte in text.encode():
                following = branches[node].get(byte)
                if following is None:
                    following = branches[node][byte] = len(branches)
                    branches.append({})
                    ends.append(-1)
                node = following
            ends[node] = number
        size = 4 * len(branches) + 512
        base, check, piece = [0] * size, [-1] * size, [-1] * size
        check[0], hole, used, pending = 0, 257, 257, [(0, 0)]  # no byte leads below the first hole
        while pending:
            node, state = pending.pop()
            piece[state] = ends[node]
            following = branches[node]
            if not following:
                continue
            # a single branch fills the first hole; several are placed together near the end
            while check[hole] >= 0:
                hole += 1
            start = (hole if len(following) == 1 else max(hole, used - 64)) - min(following)
            while any(check[start + byte] >= 0 for byte in following):
                start += 1
            used = max(used, start + max(following))
            if used + 512 > len(check):
                base, check, piece = base + [0] * size, check + [-1] * size, piece + [-1] * size
            base[state] = start
            for byte, target in following.items():
                check[start + byte] = state
                pending.append((target, start + byte))
        self.base, self.check, self.piece = base, check, piece


class Encoder:
    """Finds the best pieces of segments."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.trie = PieceTrie(vocabulary.ids)
        self.byte_ids = vocabulary.byte_ids
        self.scores = {vocabulary.ids[piece]: score for piece, score in log_scores(vocabulary.scores).items()}
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY

    def encode(self, segment: str) -> list[int]:
        """Piece ids of a segment with markers for its blanks.

        Of equally good cuts, the one whose last piece is longest is taken, and so on from the end.
        """
        base, check, piece, scores = self.trie.base, self.trie.check, self.trie.piece, self.scores
        data = segment.encode()
        size = len(data)
        best: list[float | None] = [None] * (size + 1)
        came: list[tuple[int, int]] = [(0, 0)] * (size + 1)
        best[0], at = 0.0, 0
        while at < size:
            first = data[at]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            here, state, place, alone = best[at], 0, at, False
            while place < size:
                following = base[state] + data[place]
                if check[following] != state or not following:
                    break
                state, place = following, place + 1
                found = piece[state]
                if found >= 0:
                    total = here + scores[found]
                    if best[place] is None or total > best[place]:
                        best[place], came[place] = total, (at, found)
                    alone = alone or place - at == width
            if not alone:
                total, place = here + self.unknown, at + width
                if best[place] is None or total > best[place]:
                    best[place], came[place] = total, (at, -1)
            at += width
        pieces: list[int] = []
        while at:
            start, found = came[at]
            if found >= 0:
                pieces.append(found)
            else:
                pieces.extend(self.byte_ids[byte] for byte in reversed(data[start:at]))
            at = start
        return pieces[::-1]


class Decoder:
    """Turns piece ids into bytes, with blanks for markers."""

    def __init__(self, vocabulary: PieceVocabulary):
        texts = {number: piece.replace(MARKER, " ").encode() for piece, number in vocabulary.ids.items()}
        texts |= {number: bytes([byte]) for byte, number in enumerate(vocabulary.byte_ids)}
        parts = [texts.get(number, b"") for number in range(max(texts) + 1)]
        self.lengths = np.array([len(part) for part in parts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.prefix = int(vocabulary.dummy_prefix)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts end to end and where each begins; text ``i`` has the ids from ``bounds[i]`` on."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        data = self.data[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(lengths.sum())]
        return data, np.concatenate([[0], ends])[bounds]


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Encode every text into its most probable pieces, and check that decoding gives it back.

    Returns ``id_column``, ``token_ids``, ``n_tokens``, ``n_byte_tokens`` (byte fallback) and ``restored``
    (false only for texts that hold the marker character itself, which decodes to a blank). A null or
    empty text has no tokens. One row per input row, repeated rows included. Other columns are ignored.
    Nothing is shuffled.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    shared = share(docs.sparkSession, (vocabulary, Encoder(vocabulary), Decoder(vocabulary)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder, decoder = received(shared)
        known = SpanMemory(lambda segments: [encoder.encode(segment.replace(" ", MARKER)) for segment in segments])
        is_byte = np.zeros(len(decoder.lengths), bool)
        is_byte[list(vocabulary.byte_ids)] = True
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends = vocabulary.segments(block)
                ids, lengths = known.expand(known.find(block, starts, ends))
                bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, block.bounds)]
                data, places = decoder.decode(ids, bounds)
                if len(data) == len(block.data):
                    wrong = block.count(np.flatnonzero(data != block.data)) > 0
                else:
                    wrong = np.array([not np.array_equal(data[places[row]:places[row + 1]],
                                                         block.data[block.bounds[row]:block.bounds[row + 1]])
                                      for row in range(block.rows)])
                fallback = np.diff(np.searchsorted(np.flatnonzero(is_byte[ids]), bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids, pa.int32())),
                     pa.array(np.diff(bounds)), pa.array(fallback), pa.array(~wrong)],
                    ["id", "token_ids", "n_tokens", "n_byte_tokens", "restored"])

    led = F.concat(F.lit(" " if vocabulary.dummy_prefix else ""), F.col(text))
    rows = docs.select(F.col(id_column).alias("id"), F.when(F.col(text) != "", led).alias("text"))
    return (rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, "
                                    "n_tokens long, n_byte_tokens long, restored boolean")
            .withColumnRenamed("id", id_column))


def decode_tokens(encoded: DataFrame, vocabulary_path: str, token_ids: str = "token_ids",
                  id_column: str = "doc_id") -> DataFrame:
    """The text of every row of piece ids, as (``id_column``, ``text``); null ids give an empty text.

    Bytes that form no character become the replacement character.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    shared = share(encoded.sparkSession, Decoder(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = received(shared)
        for batch in batches:
            ids = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = [len(row) if row.is_valid else 0 for row in batch.column(1)]
            data, places = decoder.decode(ids, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
            whole = data.tobytes()
            texts = [whole[start + (decoder.prefix if end > start else 0):end].decode("utf-8", "replace")
                     for start, end in zip(places[:-1], places[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(token_ids).alias("token_ids"))
    return (rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string")
            .withColumnRenamed("id", id_column))
