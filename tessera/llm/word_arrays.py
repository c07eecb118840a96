"""Words of many texts at once, as NumPy arrays.

Inside a task, the texts of an Arrow batch are handled in blocks of about half a megabyte. A block holds the
bytes of its texts end to end, the place of every word in them, and a 64-bit hash of every word, so
that counting, comparing and joining words are array operations instead of loops over strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: Arrays over the bytes of a block take up to a hundred times its size, in every Python worker of an executor.
BLOCK_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
U64 = np.uint64


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 byte values that is true in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_set((0x09, 0x0D), (0x20, 0x20))
#: ASCII characters other than digits and small letters, for texts in lower case.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (each input keeps its own output)."""
    values = values ^ (values >> U64(33))
    values = values * U64(0xFF51AFD7ED558CCD)
    values ^= values >> U64(33)
    values *= U64(0xC4CEB9FE1A85EC53)
    values ^= values >> U64(33)
    return values


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... ``size``, modulo 2**64."""
    table = np.full(size + 1, base, U64)
    table[0] = 1
    return np.cumprod(table, dtype=U64)


class TextBlock:
    """Some consecutive texts of a batch.

    ``first`` and ``rows`` say which ones; ``data`` has their bytes and ``bounds`` where each begins
    (with the end of the last); ``starts`` and ``ends`` are the places of the words in ``data``, and
    the words of text ``i`` have the numbers ``word_bounds[i]`` to ``word_bounds[i + 1] - 1``.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray,
                 tables: list[np.ndarray]):
        self.first, self.rows, self.data, self.bounds = first, len(bounds) - 1, data, bounds
        self._tables = tables  # powers for the hashes; the blocks of a batch share them
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        border = np.zeros(len(data) + 1, bool)
        border[bounds] = True
        change = inside[1:] != inside[:-1]
        both = border & inside[1:] & inside[:-1]  # a word ends and the next text starts with one
        self.starts = np.flatnonzero((change & inside[1:]) | both)
        self.ends = np.flatnonzero((change & inside[:-1]) | both)
        self.word_bounds = np.searchsorted(self.starts, bounds)
        self._sums: np.ndarray | None = None

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal spans have equal hashes wherever they lie."""
        size = len(self.data)
        if not self._tables or len(self._tables[0]) <= size:
            self._tables[:] = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        if self._sums is None:
            self._sums = np.zeros(size + 1, U64)
            terms = self.data.astype(U64)
            terms += U64(1)
            terms *= self._tables[0][:size]
            np.cumsum(terms, out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * self._tables[1][starts]
                     + (ends - starts).astype(U64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def word_rows(self) -> np.ndarray:
        """For each word, the number of its text in the block."""
        return np.repeat(np.arange(self.rows), np.diff(self.word_bounds))

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many of the sorted byte places lie in each text."""
        return np.diff(np.searchsorted(places, self.bounds))


def text_blocks(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower_case: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text.

    A block has at most ``block_bytes`` bytes unless a single text is longer. ``lower_case`` turns A-Z
    into a-z.
    """
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first, tables = 0, []
    while first < len(column):
        filled = min(len(column), int(np.searchsorted(bounds, bounds[first], "right")))  # empty texts go with the next one
        last = max(filled, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        part = data[bounds[first]:bounds[last]]
        yield TextBlock(first, LOWER_CASE[part] if lower_case else part,
                        bounds[first:last + 1] - bounds[first], separators, tables)
        first = last


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; one less per extra word than words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, U64)
    total = np.zeros(count, U64)
    for place in range(length):
        total = total * U64(BASE) + words[place:place + count]
    return mixed(total)


def word_hash(word: str) -> int:
    """The hash that a block gives this word."""
    block = next(text_blocks(pa.array([word]), np.zeros(256, bool)))
    return int(block.word_hashes()[0])


class SpanMemory:
    """Results for every distinct byte span that a task has seen, in flat arrays.

    ``solve`` gets new spans as strings and returns a list of integers for each. The memory is emptied
    once it holds ``limit`` spans or ten times as many integers, so its size doesn't depend on the data: besides that
    it holds the spans of one block at most.
    """

    def __init__(self, solve, limit: int = 500_000):
        self.solve, self.limit = solve, limit
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, U64)
        self.places = self.starts = self.lengths = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def find(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each span in ``starts`` and ``lengths``, which say where its ``values`` are."""
        kinds, first, which = np.unique(block.span_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit or len(self.values) > 10 * self.limit:
            self.forget()
        at = np.searchsorted(self.hashes, kinds)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != kinds[~new]
        if new.any():
            data = block.data.tobytes()
            solved = self.solve([data[start:end].decode("utf-8", "replace")
                                 for start, end in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            lengths = np.fromiter(map(len, solved), np.int64, len(solved))
            self.places = np.insert(self.places, at[new], len(self.starts) + np.arange(len(solved)))
            self.hashes = np.insert(self.hashes, at[new], kinds[new])
            self.starts = np.append(self.starts, len(self.values) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.values = np.append(self.values, np.fromiter(chain.from_iterable(solved), np.int32))
        return self.places[np.searchsorted(self.hashes, kinds)][which]

    def expand(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the numbered spans end to end, and how many each span has."""
        lengths = self.lengths[numbers]
        offsets = self.starts[numbers] - np.cumsum(lengths) + lengths
        return self.values[np.repeat(offsets, lengths) + np.arange(lengths.sum())], lengths
