"""Token ids of whole Arrow string columns: each distinct word of a batch is encoded once.

A text can be cut before a space that follows something other than white space: no token spans
such a place, and neither side changes how the other is tokenised. The distinct parts of a batch
are joined to one text, encoded by a single call, and their ids put where the parts stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from .byte_bpe import SPLIT
from .word_shingles import text_chunks

#: Bytes of text that are encoded at a time.
CHUNK = 1 << 24
#: White space of more than one byte in UTF-8, which the split pattern counts as such.
WIDE_SPACE = ["\x85", "\xa0", "\u1680", *map(chr, range(0x2000, 0x200B)), "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
_NARROW, _LEAD = np.zeros(256, bool), np.zeros(256, bool)
_NARROW[[9, 10, 11, 12, 13, 32]] = True
_LEAD[[c.encode()[0] for c in WIDE_SPACE]] = True


def _ends_space(data: np.ndarray) -> np.ndarray:
    """Whether a white space character ends at each byte."""
    ends = _NARROW[data]
    lead = np.flatnonzero(_LEAD[data])
    for code in map(str.encode, WIDE_SPACE) if len(lead) else ():
        at = lead[lead + len(code) <= len(data)]
        for k, byte in enumerate(code):
            at = at[data[at + k] == byte]
        ends[at + len(code) - 1] = True
    return ends


class BatchEncoder:
    """Encodes texts by a byte-level BPE vocabulary in id order."""

    def __init__(self, tokens: Sequence[bytes], split: str = SPLIT):
        self._bpe = tiktoken.Encoding("own", pat_str=split, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self._sizes = np.array([len(t) for t in tokens])

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and the offsets of each part's ids."""
        _, offsets, data = parts.buffers()
        at, data = np.frombuffer(offsets, np.int64)[:len(parts) + 1], np.frombuffer(data, np.uint8)
        ends = _ends_space(data)
        apart = np.flatnonzero((data[at[:-1]] != 32) | ends[at[1:] - 1])  # a text's first and last parts
        stays = np.ones(len(parts), bool)
        stays[apart] = False
        joined = data[np.repeat(stays, np.diff(at))].tobytes().decode()
        ids = [self._bpe.encode_to_numpy(joined)] + [np.array(self._bpe.encode_ordinary(data[at[i]:at[i + 1]].tobytes().decode()), np.uint32) for i in apart]
        order = np.concatenate([np.flatnonzero(stays), apart])
        ids = np.concatenate(ids)
        borders = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum(np.diff(at)[order]), side="left") + 1
        first, n = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        n[order] = np.diff(borders, prepend=0)
        first[order] = borders - n[order]
        return ids, np.stack([first, n])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie one after another in ``data``, each followed by ``end`` if
        given, and the offsets of each text's ids."""
        texts = len(offsets) - 1
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = (data[1:] == 32) & ~_ends_space(data)[:-1]
        cut[offsets] = True
        borders = np.flatnonzero(cut)
        total = np.zeros(texts, np.int64)
        flat = np.zeros(0, np.uint32)
        if len(borders) > 1:
            parts = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(data)))
            coded = parts.dictionary_encode()
            ids, (first, n) = self._encode_parts(coded.dictionary)
            which = coded.indices.to_numpy()
            n = n[which]
            after = np.concatenate([[0], np.cumsum(n)])
            flat = ids[np.repeat(first[which] - after[:-1], n) + np.arange(after[-1])]
            total = np.diff(after[np.searchsorted(borders, offsets)])
        if end is not None:
            total = total + 1
            own = np.ones(total.sum(), bool)
            own[np.cumsum(total) - 1] = False
            marked = np.full(len(own), end, np.uint32)
            marked[own] = flat
            flat = marked
        return flat, np.concatenate([[0], np.cumsum(total)])


_ENCODERS: dict[int, BatchEncoder] = {}


def with_token_ids(docs: DataFrame, tokens: Sequence[bytes], end: int | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit integers in one
    binary value, followed by ``end`` if given. A null text counts as empty. Other columns stay;
    one named ``ids`` is replaced."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in ("ids", "text")), "text")
    schema = docs.schema.simpleString()[7:-1].removesuffix("text:string") + "ids:binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary.value)
        if key not in _ENCODERS:  # one per Python worker, kept between tasks
            _ENCODERS[key] = BatchEncoder(vocabulary.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(batch.num_columns - 1), CHUNK):
                ids, at = _ENCODERS[key].encode(data, offsets, end)
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(4 * at), pa.py_buffer(ids.astype("<u4"))])
                rest = batch.slice(first, last - first).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rest, binary.cast(pa.binary())], [*batch.schema.names[:-1], "ids"])

    return docs.mapInArrow(run, schema)
