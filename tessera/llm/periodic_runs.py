"""Periodic runs of words, found by following diagonals of a text compared with itself.

A word that equals the word ``q`` places earlier lengthens the match on the diagonal of lag ``q``; when the
match ends, the diagonal holds a run of period ``q`` if it has become long enough. A common word has many
earlier occurrences, so the comparison is kept sparse: for lags from ``w`` to ``2w - 1`` a diagonal is
followed only while the window of the last ``2w - 1`` words repeats, and only at its nearest earlier place.
Inside a run of smallest period ``q`` that place is always ``q`` words back (a nearer one would give the run a
smaller period), so every run that fills its window and repeats has one unbroken diagonal. Each word follows
one diagonal per doubling of ``w``, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tessera.llm.word_arrays import BASE, U64, TextBlock, mixed, text_blocks


def nearest_lags(windows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the window ending at each of ``places``: how far back its nearest earlier copy lies (0: none), and
    whether it has a copy anywhere."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    lags, copied = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
    lags[order[1:]] = np.where(same, places[order[1:]] - places[order[:-1]], 0)
    copied[order[1:]] |= same
    copied[order[:-1]] |= same
    return lags, copied


def find_runs(words: np.ndarray, rows: np.ndarray, least_words: int, least_periods: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in texts that lie end to end, by start, then period.

    ``words`` are hashes of the words and ``rows`` the number of each word's text, in order.
    """
    found = [np.zeros((3, 0), np.int64)]
    since = np.arange(len(words)) - np.searchsorted(rows, rows)  # words of the same text before each word
    room = np.bincount(rows, minlength=1)[rows] if len(words) else since
    names, places, shortest = mixed(words + rows.astype(U64) * U64(BASE)), np.arange(len(words)), 1
    while len(places):
        window = 2 * shortest - 1
        lags, copied = nearest_lags(names[places], places)
        # a diagonal goes on while consecutive words have the same lag
        turns = np.flatnonzero((np.diff(places) != 1) | (np.diff(lags) != 0)) + 1
        first = np.concatenate([[0], turns])
        last = np.concatenate([turns, [len(places)]]) - 1
        lag = lags[first]
        length = places[last] - places[first] + window + lag
        good = ((lag >= shortest) & (lag < 2 * shortest) & (length >= least_words) & (length >= least_periods * lag))
        found.append(np.stack([places[last] - length + 1, length, lag])[:, good])
        # the next windows are one word and two of these long; a window repeats only if they do
        repeated = np.zeros(len(names), bool)
        repeated[places[copied]] = True
        places = places[copied & (since[places] >= 2 * window) & (room[places] >= 2 * least_periods * shortest)]
        places = places[repeated[places - window]]
        longer = np.zeros_like(names)
        longer[places] = mixed(mixed(names[places] * U64(BASE) + names[places - window]) + words[places - 2 * window])
        names, shortest = longer, 2 * shortest
    starts, lengths, periods = np.concatenate(found, axis=1)
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def repeats(count: int, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Which of ``count`` words lie in a run after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def joined_words(block: TextBlock, kept: np.ndarray) -> pa.Array:
    """The kept words of every text of a block, joined by single spaces."""
    starts, ends, rows = block.starts[kept], block.ends[kept], block.word_rows()[kept]
    sizes = ends - starts + 1
    sizes[np.flatnonzero(np.diff(rows, append=-1) != 0)] -= 1  # no space after a text's last word
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    data = np.full(bounds[-1] + 1, ord(" "), np.uint8)
    for place in range(0, len(starts), 100_000):  # bounds the memory for the byte places
        part = slice(place, place + 100_000)
        spans = ends[part] - starts[part]
        within = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        data[np.repeat(bounds[:-1][part], spans) + within] = block.data[np.repeat(starts[part], spans) + within]
    offsets = bounds[np.searchsorted(rows, np.arange(block.rows + 1))]
    return pa.Array.from_buffers(pa.large_string(), block.rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def periodic_runs(docs: DataFrame, text: str = "text", keep: tuple = ("doc_id",), least_words: int = 6,
                  least_periods: int = 4) -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    A run is a stretch of consecutive words whose smallest period ``q`` (words ``q`` apart are equal) fits
    ``least_periods`` times, of ``least_words`` words or more, that no neighbouring word extends. Words are what
    ASCII white space separates. Returns the columns ``keep`` of ``docs``, ``n_words``, ``runs`` (structs of
    ``start``, the number of the first word from 0, ``length`` and ``period``, by start, then period) and
    ``collapsed``: the words outside runs and the first period of each run, joined by single spaces. A null or
    empty text has no runs and an empty ``collapsed``. Rows are independent, so repeated ones give equal results.
    ``least_periods`` must be 3 or more.
    """
    if least_periods < 3:
        raise ValueError("least_periods must be 3 or more")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = block.word_rows()
                starts, lengths, periods = find_runs(block.word_hashes(), rows, least_words, least_periods)
                kept = ~repeats(len(rows), starts, lengths, periods)
                begins = np.searchsorted(starts, block.word_bounds)
                runs = pa.StructArray.from_arrays(
                    [pa.array(starts - block.word_bounds[rows[starts]]), pa.array(lengths), pa.array(periods)],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.word_bounds)),
                     pa.ListArray.from_arrays(pa.array(begins, pa.int32()), runs),
                     joined_words(block, kept).cast(pa.string())],
                    ["own", "n_words", "runs", "collapsed"])

    rows = docs.select(F.struct(F.lit(0), *keep).alias("own"), F.col(f"`{text}`").alias("text"))
    run = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    own = rows.schema["own"]
    found = rows.mapInArrow(solve, StructType([own]).add("n_words", LongType()).add("runs", ArrayType(run))
                            .add("collapsed", StringType()))
    return found.select(*[F.col(f"own.`{name}`") for name in own.dataType.names[1:]], "n_words", "runs", "collapsed")


def run_report(found: DataFrame) -> DataFrame:
    """A flat row per result of ``periodic_runs``, to compare texts and results by.

    Replaces ``runs`` and ``collapsed`` by the number of runs, the longest run (``start``, ``length``, ``period``
    and ``exponent_milli``, a thousand times length over period; of equal lengths the smallest start, then period;
    null without runs) and SHA-256 digests of all runs and of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    line = lambda run: F.concat_ws(",", run.start, run.length, run.period)
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length, start, period = longest.getField("length"), -longest.getField("col2"), -longest.getField("col3")
    return found.select(
        *[F.col(f"`{name}`") for name in found.columns if name not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
