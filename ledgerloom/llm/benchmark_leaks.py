"""Benchmark passages in documents, by q-gram filtering and banded alignment.

Every benchmark item is covered by windows that start every few bytes. A copy of a window of
``m`` bytes with ``k`` edits keeps at least ``m - q + 1 - k * q`` of its q-grams, all within a
narrow band of diagonals (document position less benchmark position). Windows with fewer are
dropped; the others are aligned. Items too short for that are compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .word_shingles import text_chunks

#: Bytes of a q-gram: one 64-bit integer.
Q = 8
#: Bytes of benchmark text that are searched for at a time, and so sent to every executor.
BLOCK = 4 << 20
#: Bytes between the starts of two windows.
STEP = 5
#: Items and windows of fewer bytes match only without edits.
SHORT = 32
#: Candidates that are aligned at a time.
ALIGNED = 1 << 14
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_TABLE_BITS = 22
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each byte position, as an integer."""
    n = max(0, len(data) - Q + 1)
    return np.ndarray(n, "<u8", np.ascontiguousarray(data), strides=(1,)) if n else np.zeros(0, np.uint64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


@dataclass
class Windows:
    """Windows of a block of benchmark items, by their start in the items' joined text
    ``data``, and the q-grams of that text in sorted order with their positions. ``repeats``
    counts equal q-grams from each on, ``begin`` the windows that start before each byte."""

    data: np.ndarray
    grams: np.ndarray
    repeats: np.ndarray
    position: np.ndarray
    begin: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    budgets: np.ndarray

    @classmethod
    def cut(cls, items: list[tuple[int, np.ndarray]], lengths: tuple[int, ...], words: int, percent: int) -> Windows | None:
        """Windows for passages of each of ``lengths`` bytes, the last at the item's end (all of a
        shorter item), and of ``words`` words where these are shorter."""
        if not items:
            return None
        found, at, whole = [], 0, []
        for item, data in items:
            own = set()
            for length in lengths:
                # A passage may begin between two starts, so windows are shorter by that much, with its whole budget.
                size = min(length - STEP + 1, len(data))
                last = len(data) - size
                own |= {(start, size, min(length, len(data))) for start in (*range(0, last, STEP), last)}
            edges = np.flatnonzero(np.diff(np.concatenate([[True], data == 32, [True]])))
            first, end = edges[::2], edges[1::2]
            size = end[words - 1:] - first[:max(0, len(first) - words + 1)]
            own |= {(int(a), int(n), int(n)) for a, n in zip(first, size) if n < min(lengths) - STEP + 1}
            found += [(at + start, n, item, passage) for start, n, passage in own]
            at += len(data)
            whole.append(np.arange(len(data)) <= len(data) - Q)
        data = np.concatenate([data for _, data in items])
        starts, sizes, ids, passages = np.array(sorted(found), np.int64).T
        position = np.flatnonzero(np.concatenate(whole))
        grams = _grams(data)[position]
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        repeats = np.searchsorted(grams, grams, side="right") - np.arange(len(grams))
        begin = np.searchsorted(starts, np.arange(len(data) + 1))
        return cls(data, grams, repeats, position[order], begin, ids, starts, sizes,
                   np.where(sizes < SHORT, 0, passages * percent // 100))

    def table(self) -> np.ndarray:
        seen = np.zeros(1 << _TABLE_BITS, bool)
        seen[_slot(self.grams)] = True
        return seen

    def needed(self) -> np.ndarray:
        """The fewest shared q-grams that each window's edit budget allows."""
        return np.maximum(1, self.sizes - Q + 1 - Q * self.budgets)

    def texts(self, windows: np.ndarray) -> np.ndarray:
        """A row of bytes for each of ``windows``, -1 after its end."""
        lane = np.arange(int(self.sizes[windows].max()))
        at = np.minimum(self.starts[windows, None] + lane, len(self.data) - 1)
        return np.where(lane < self.sizes[windows, None], self.data[at].astype(np.int16), -1)


def band_distance(window: np.ndarray, text: np.ndarray, first, width: int, start=0, stop=None) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between ``window`` and a part of ``text`` whose start lies on one of the
    ``width`` diagonals from ``first`` on, staying within them; and where that part ends.

    Compares many windows at once: rows of ``window``, filled up with -1, each with its
    ``first`` and the ``start`` and ``stop`` of its document in ``text``."""
    window = np.atleast_2d(window).astype(np.int16).T
    first, start, stop = (np.broadcast_to(x, window.shape[1]) for x in (first, start, len(text) if stop is None else stop))
    at = first + np.arange(len(window) + width)[:, None]
    padded = np.where((at >= start) & (at < stop), text[np.clip(at, 0, len(text) - 1)].astype(np.int16), 256)
    lane = np.arange(width, dtype=np.int16)[:, None]
    cost = np.zeros((width, window.shape[1]), np.int16)
    for row, byte in enumerate(window):
        step = cost + (padded[row:row + width] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.where(byte < 0, cost, np.minimum.accumulate(step - lane) + lane)
    best = np.argmin(cost, axis=0)
    return cost.min(axis=0), np.minimum(stop, first + best + (window >= 0).sum(axis=0))


def _spread(low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ranges of ``n`` numbers from ``low`` on: its place, and its numbers."""
    return np.repeat(np.arange(len(n)), n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def _candidates(windows: Windows, needed: np.ndarray, doc: np.ndarray, at: np.ndarray, grams: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, window and first diagonal wherever a band holds enough q-grams of a window.
    ``doc`` and ``at`` are the documents and positions of ``grams``."""
    low = np.searchsorted(windows.grams, grams)
    some = np.minimum(low, len(windows.grams) - 1)
    hit, entry = _spread(low, np.where(windows.grams[some] == grams, windows.repeats[some], 0))
    place = windows.position[entry]
    half, longest, least = max(1, int(windows.budgets.max())), int(windows.sizes.max()), int(needed.min())
    # documents stand so far apart here that they have no diagonal in common
    apart = len(windows.data) + 4 * half
    lane = (at[hit] + doc[hit] * apart - place) // half
    for shift in (0, 1):  # bands are two budgets wide and start every budget
        key = (lane + shift) // 2 * apart + place
        order = np.argsort(key)
        key = key[order]
        dense = np.flatnonzero(key[least - 1:] - key[:max(0, len(key) - least + 1)] < longest)
        own = place[order[dense]]
        base = key[dense] - own
        # each window belongs to the first q-gram in it: it starts after the one before
        before = np.where(dense > 0, key[dense - 1] - base, -1)
        low = windows.begin[np.maximum(0, np.maximum(before + 1, own - longest))]
        first, window = _spread(low, np.maximum(0, windows.begin[own + 1] - low))
        last = base[first] + windows.starts[window] + windows.sizes[window] - Q
        enough = np.searchsorted(key, last, side="right") - dense[first] >= needed[window]
        some = order[dense[first[enough]]]
        own = doc[hit[some]]
        yield own, window[enough], ((lane[some] + shift) // 2 * 2 - shift - 1) * half - own * apart


def _long_matches(windows: Windows, table: np.ndarray, needed: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, window, edits and end of each match."""
    grams = _grams(data)
    hit = np.flatnonzero(table[_slot(grams)])
    half = max(1, int(windows.budgets.max()))
    # a window's q-grams lie within its length and budget, so other hits are noise
    reach = int(windows.sizes.max()) + 2 * half
    least = int(needed.min())
    dense = np.flatnonzero(hit[least - 1:] - hit[:max(0, len(hit) - least + 1)] < reach)
    if not len(dense):
        return
    keep = np.zeros(len(hit) + 1, int)
    keep[dense] += 1
    np.add.at(keep, np.searchsorted(hit, hit[dense] + reach), -1)
    hit = hit[np.cumsum(keep[:-1]) > 0]
    doc = np.searchsorted(offsets, hit, side="right") - 1
    inside = hit + Q <= offsets[doc + 1]
    hit, doc = hit[inside], doc[inside]
    for docs, window, diagonal in _candidates(windows, needed, doc, hit, grams[hit]):
        for k in range(0, len(docs), ALIGNED):
            d, w = docs[k:k + ALIGNED], window[k:k + ALIGNED]
            start = offsets[d]
            edits, stop = band_distance(windows.texts(w), data, diagonal[k:k + ALIGNED] + windows.starts[w],
                                        4 * half, start, offsets[d + 1])
            good = edits <= windows.budgets[w]
            yield d[good], w[good], edits[good], (stop - start)[good]


def _short_matches(items: list[tuple[int, np.ndarray]], data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Documents, item and ends wherever an item stands as it is, without cutting a word."""
    inside = _IN_WORD[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~(inside[1:] & inside[:-1])
    edge[offsets] = True
    at = np.flatnonzero(edge[:-1])
    grams = _grams(np.concatenate([data, np.zeros(Q - 1, np.uint8)]))[at]
    for width in {min(Q, len(text)) for _, text in items}:
        starts: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, text in items:
            if min(Q, len(text)) == width:
                starts.setdefault(int.from_bytes(text[:width].tobytes(), "little"), []).append((item, text))
        wanted = np.array(sorted(starts), np.uint64)
        heads = grams & np.uint64((1 << 8 * width) - 1)
        slot = np.minimum(np.searchsorted(wanted, heads), len(wanted) - 1)
        hit = np.flatnonzero(wanted[slot] == heads)
        hit = hit[np.argsort(slot[hit], kind="stable")]
        for places in np.split(hit, np.flatnonzero(np.diff(slot[hit])) + 1) if len(hit) else ():
            for item, text in starts[int(heads[places[0]])]:
                start = at[places]
                doc = np.searchsorted(offsets, start, side="right") - 1
                fits = start + len(text) <= offsets[doc + 1]
                start, doc = start[fits], doc[fits]
                same = edge[start + len(text)] & (data[start[:, None] + np.arange(len(text))] == text).all(axis=1)
                yield doc[same], item, (start + len(text) - offsets[doc])[same]


@dataclass
class Benchmark:
    """A block of benchmark items, ready to be searched for."""

    windows: Windows | None
    short: list[tuple[int, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[int, str]], lengths: tuple[int, ...], words: int, percent: int) -> Benchmark:
        texts = [(item, _FOLD[np.frombuffer(text.strip().encode(), np.uint8)]) for item, text in items]
        return cls(Windows.cut([x for x in texts if len(x[1]) >= SHORT], lengths, words, percent),
                   [x for x in texts if 0 < len(x[1]) < SHORT])

    def search(self, batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, dict[tuple[int, int], list]]]:
        """Each batch with its leaks: row and item to windows, fewest edits and last end."""
        if self.windows:
            table, needed = self.windows.table(), self.windows.needed()
        for batch in batches:
            found: dict[tuple[int, int], list] = {}
            for first, _, data, offsets in text_chunks(batch.column(column)):
                if not len(data):
                    continue
                data = _FOLD[data]
                for docs, item, ends in _short_matches(self.short, data, offsets) if self.short else ():
                    for doc, end in zip(docs.tolist(), ends.tolist()):
                        leak = found.setdefault((first + doc, item), [{0}, 0, 0])
                        leak[2] = max(leak[2], end)
                for match in _long_matches(self.windows, table, needed, data, offsets) if self.windows else ():
                    for doc, window, edits, end in zip(*(x.tolist() for x in match)):
                        leak = found.setdefault((first + doc, int(self.windows.items[window])), [set(), edits, end])
                        leak[0].add(window)
                        leak[1:] = min(leak[1], edits), max(leak[2], end)
            yield batch, found


def _report(shared):
    """Arrow function: id and text to the leaks of the shared benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in shared.value.search(batches, 1):
            if found:
                ids = batch.column(0).take(pa.array([row for row, _ in found]))
                rest = zip(*((item, len(windows), edits, end) for (_, item), (windows, edits, end) in found.items()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in rest)],
                                                 ["doc_id", "item_id", "n_windows", "edits", "end_byte"])
    return run


def _clean(shared, column: int):
    """Arrow function: the rows whose text in ``column`` has no leak of the shared benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in shared.value.search(batches, column):
            keep = np.ones(len(batch), bool)
            keep[[row for row, _ in found]] = False
            yield batch.filter(pa.array(keep))
    return run


def _blocks(benchmark: DataFrame, lengths: tuple[int, ...], words: int, percent: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Benchmark.of([tuple(r) for r in own.toLocalIterator()], lengths, words, percent)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, lengths: tuple[int, ...] = (80, 100), words: int = 13,
                    percent: int = 8) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A passage is a part of one of ``lengths`` bytes, or of ``words`` words if that is less, or
    a whole shorter item, with at most ``percent`` % of edits. All such passages are found; one that
    is up to four bytes shorter may be. Under 32 bytes it must stand as
    it is, and such an item must not begin or end within a word: an item of one common word is
    found in every document that has the word. Letter case and the kind of white space don't
    count.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``n_windows`` (overlapping
    passages found), ``edits`` (of the closest) and ``end_byte`` (where the last ends in the
    UTF-8 text).

    The benchmark is searched for in blocks of bounded size, one pass over the documents
    each. Null and empty texts match nothing, on either side; rows that repeat an id report
    together; an empty benchmark gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = spark.createDataFrame([], "doc_id bigint, item_id bigint, n_windows bigint, edits bigint, end_byte bigint")
    for block in _blocks(benchmark, lengths, words, percent):
        found = found.unionByName(texts.mapInArrow(_report(spark.sparkContext.broadcast(block)), found.schema))
    return found.groupBy("doc_id", "item_id").agg(
        F.sum("n_windows").alias("n_windows"), F.min("edits").alias("edits"), F.max("end_byte").alias("end_byte"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, lengths: tuple[int, ...] = (80, 100), words: int = 13,
                  percent: int = 8) -> DataFrame:
    """The rows of ``docs`` that hold no passage as in :func:`benchmark_leaks`. Each row is
    judged by its own text, so ids may repeat or be missing."""
    for block in _blocks(benchmark, lengths, words, percent):
        docs = docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text")), docs.schema)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Leaks of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
