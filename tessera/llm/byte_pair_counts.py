"""Token counts of texts under a byte-pair vocabulary, without producing the tokens.

Each text is cut into segments that no piece crosses. A segment starts as a linked list of its
characters; a heap yields the adjacent pair of lowest rank (highest score), leftmost first, and the
pair becomes one symbol until no pair is left in the vocabulary. The count is the number of initial
symbols minus the number of merges. A character outside the vocabulary stands for its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.piece_files import MARKER, PieceVocabulary, read_vocabulary
from tessera.llm.shared_values import received, share
from tessera.llm.word_arrays import SpanMemory, text_blocks


def merge_ranks(vocabulary: PieceVocabulary) -> dict[str, int]:
    """The rank of each piece that a merge can produce: the lower, the earlier it is merged."""
    scores = vocabulary.scores
    for piece in scores:
        if any(char not in scores for char in piece):
            raise ValueError(f"piece {piece!r} has a character that is no piece itself")
    levels = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: levels[score] for piece, score in scores.items()}


def segment_tokens(segment: str, ranks: dict[str, int]) -> int:
    """Number of tokens of one segment, with markers for its blanks."""
    if segment in ranks and len(segment) < 3:
        return 1
    return sum([1 if char in ranks else len(char.encode()) for char in segment]) - merges(segment, ranks)


def merges(segment: str, ranks: dict[str, int]) -> int:
    """How many pair merges a segment goes through."""
    size = len(segment)
    bits = size.bit_length()
    low = (1 << bits) - 1
    end = list(range(1, size + 1))  # where the symbol that starts here ends; 0: merged into another
    before = list(range(-1, size))  # start of the symbol to the left
    rank_of = ranks.get
    # a pair is one number: its rank, then its start, then its end
    heap = [(rank << bits | at) << bits | at + 2 for at in range(size - 1)
            if (rank := rank_of(segment[at:at + 2])) is not None]
    heapify(heap)
    done = 0
    while heap:
        pair = heappop(heap)
        stop, left = pair & low, pair >> bits & low
        middle = end[left]
        # stale unless the pair still consists of two whole symbols
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[left], end[middle], before[stop] = stop, 0, left
        done += 1
        if stop < size and (rank := rank_of(segment[left:end[stop]])) is not None:
            heappush(heap, (rank << bits | left) << bits | end[stop])
        if left and (rank := rank_of(segment[before[left]:stop])) is not None:
            heappush(heap, (rank << bits | before[left]) << bits | stop)
    return done


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", id_column: str = "doc_id",
                 limit: int = 4096) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Returns ``id_column``, ``n_bytes``, ``n_tokens`` and ``over_limit``, one row per input row;
    repeated rows stay. A null or empty text has 0 bytes and 0 tokens. A null id stays null. Other
    columns are ignored, whatever their names. Rows are counted where they lie: nothing is shuffled.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    shared = share(docs.sparkSession, (vocabulary, merge_ranks(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, ranks = received(shared)
        known = SpanMemory(lambda segments: [(segment_tokens(segment.replace(" ", MARKER), ranks),)
                                             for segment in segments])
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                starts, ends = vocabulary.segments(block)
                tokens, _ = known.expand(known.find(block, starts, ends))
                rows = np.searchsorted(block.bounds, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), batch.column(1).slice(block.first, block.rows),
                     pa.array(np.bincount(rows, tokens, block.rows).astype(np.int64))],
                    ["id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    led = F.concat(F.lit(" "), whole) if vocabulary.dummy_prefix else whole
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(whole).cast("long").alias("n_bytes"),
                       F.when(whole != "", led).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
