"""Runs of words that repeat with a period, as in looped output or pasted text.

Every stretch of 1, 2, 4, ... words is a block that catches squares: once it is complete, it
looks for its own last occurrence, at most its length back. If there is one, the words between
are a period. From there on each further word is compared with the word one period before, as
far as they agree, so neighbouring squares merge into one run. Blocks start at every half of
their length, which is enough to catch every run of four periods.

All blocks of one length are handled at a time, over many documents: a block gets a number that
equal blocks share, and the number of a block of twice the length is made from two of them. Only
blocks that occur again are carried on, so ordinary text costs little more than its short blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_shingles import text_chunks

#: Periods and words that a run has at least.
LEAST_PERIODS, LEAST_WORDS = 4, 6
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _agree(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal the word one period
    before them; ``most`` are compared."""
    place = at[:, None] + step * np.arange(most)
    inside = (place >= period[:, None]) & (place < len(words))
    place = np.where(inside, place, period[:, None])
    same = inside & (words[place] == words[place - period[:, None]])
    return np.logical_and.accumulate(same, axis=1).sum(axis=1)


def _merge(words: np.ndarray, block: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Start, length and period of the runs that blocks of ``size`` words have caught."""
    step = max(1, size // 2)
    order = np.lexsort([block, period])
    block, period = block[order], period[order]
    new = np.ones(len(block) + 1, bool)
    new[1:-1] = (np.diff(block) > step) | (np.diff(period) != 0)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    period = period[first]
    # A run goes on by less than a step beyond its outermost blocks.
    start = block[first] - _agree(words, block[first] - 1, period, -1, step) - period
    end = block[last] + size
    end = end + _agree(words, end, period, 1, step)
    return np.stack([start, end - start, period], axis=1)


def find_runs(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The runs of several documents: rows of start, length and smallest period, by start and
    then period. Equal words have equal ``ids`` (below 2**32); document ``i`` has the words from
    ``offsets[i]`` to ``offsets[i + 1]``. Starts count from the first document's first word."""
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    key = document << 32 | ids  # words of two documents never agree
    words = key
    at, size, found = np.arange(len(ids)), 1, []
    number = np.zeros(len(ids) + 1, np.int64)
    while len(at):
        order = np.argsort(key, kind="stable")
        key, place = key[order], at[order]
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[1:] == key[:-1]
        back = np.diff(place, prepend=0)
        caught = same[:-1] & (2 * back > size) & (back <= size) & (place % max(1, size // 2) == 0)
        if caught.any():
            found.append(_merge(words, place[caught], back[caught], size))
        again = same[:-1] | same[1:]
        number[:] = 0
        number[place[again]] = np.cumsum(~same[:-1])[again]
        at = np.sort(place[again])
        at = at[number[np.minimum(at + size, len(ids))] > 0]
        key = number[at] << 32 | number[at + size]
        size *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words without white space, each word's length, and the offsets of each
    row's words."""
    gap = _SPACE[data]
    before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    before[1:], after[:-1] = gap, gap
    before[offsets], after[offsets] = True, True
    start = np.flatnonzero(before[:-1] & ~gap)
    return data[~gap], np.flatnonzero(after[1:] & ~gap) + 1 - start, np.searchsorted(start, offsets)


def _joined(letters: np.ndarray, lengths: np.ndarray, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    ends = np.cumsum(lengths + 1)
    text = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    stays = np.ones(len(text), bool)
    stays[ends - 1] = False
    text[stays] = letters
    stays = np.repeat(kept, lengths + 1)
    places = np.flatnonzero(kept)
    count = np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])
    last = places[np.searchsorted(places, offsets[1:][count > 0]) - 1]
    stays[ends[last] - 1] = False  # no space after a row's last word
    size = np.concatenate([[0], np.cumsum(np.where(kept, lengths + 1, 0))])
    borders = np.concatenate([[0], np.cumsum(np.diff(size[offsets]) - (count > 0))])
    return pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(text[stays]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column(1)):
            letters, lengths, rows = _words(data, offsets)
            borders = np.concatenate([[0], np.cumsum(lengths)])
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(borders), pa.py_buffer(letters)])
            runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), rows)
            start, length, period = runs.T
            # The first period stays, the words that repeat it go.
            repeated = np.zeros(len(lengths) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, start + length, -1)
            owner = np.searchsorted(rows, start, side="right") - 1
            columns = [pa.array(c) for c in (start - rows[owner], length, period)]
            lists = np.searchsorted(start, rows).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(np.diff(rows)),
                 pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(columns, fields=list(kind))),
                 _joined(letters, lengths, np.cumsum(repeated)[:-1] == 0, rows)],
                ["doc_id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs in each text, and the text without the repetitions.

    A run is a stretch of words (anything but ASCII white space) in which words one period apart
    are equal, of at least four periods and six words, as long as it can be. Returns one row per
    row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and smallest
    ``period`` in words, by start and then period) and ``collapsed``: the words that no run
    repeats, joined by one space. Null and empty texts have no words, no runs and an empty
    ``collapsed``; rows that repeat stay apart, and so do texts under one id.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _search, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_runs``, the run with the most periods (ties:
    the first, then that of the smallest period; nulls without one) with ``exponent_milli``, its
    periods in thousandths, and SHA-256 digests of all runs and of the collapsed text, with which
    a later pass can be compared."""
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length / r.period, -r.start, -r.period, r.length.alias("length"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    listed = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    return repeated_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.col2")).alias("start"), F.col("most.length"),
        (-F.col("most.col3")).alias("period"), F.expr("1000 * most.length div -most.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
