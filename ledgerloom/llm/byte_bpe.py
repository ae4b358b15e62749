"""Byte-level BPE encoding and decoding.

A token sequence is the merge result of a piece exactly when each pair of neighbours merges
to itself. So a piece is not merged at all: an Aho-Corasick automaton over its bytes, mapped
to Latin-1 characters, finds every token in it, and the encoder walks forward by the longest
token that is compatible with the one before, going back where none is. Compatibility of two
tokens is computed once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: How the vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text can be cut before white space that follows something else: no piece spans such a
#: place, and neither side changes how the other is split.
_GAP = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_GAP}]*[^{_GAP}]+|[{_GAP}]+").findall
_BORDER = re.compile(f"[^{_GAP}](?=[{_GAP}])").search
#: Chunks whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 400_000
_NEVER = 1 << 62


def cut_text(text: str, least: int) -> list[str]:
    """Cut a text into parts of at least ``least`` characters (the last may have fewer) at
    places where :data:`SPLIT` begins a new piece whatever stands elsewhere."""
    parts, start = [], 0
    while match := _BORDER(text, start + least):
        parts.append(text[start:match.end()])
        start = match.end()
    return parts + [text[start:]] if start < len(text) else parts


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids, from a rank file (base64 token and id per line)."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encodes texts to token ids and back. ``tokens`` are in id order; the id is also the
    merge rank."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        self.tokens, self.ids = tokens, {t: i for i, t in enumerate(tokens)}
        self._find = regex.compile(split).findall
        self._automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self._automaton.make_automaton()
        self._sizes = [len(t) for t in tokens]
        self._shorter = lru_cache(None)(self._next_shorter)
        self._outer = lru_cache(None)(self._outer_parts)
        self._compatible = lru_cache(1 << 18)(self._stay_apart)
        self._known: dict[str, bytes] = {}

    def _outer_parts(self, token: int) -> tuple[list, list]:
        """The first and the last part of a token while its bytes merge, each with the rank
        of the merge that replaces it."""
        parts = [bytes([x]) for x in self.tokens[token]]
        first, last = [], []
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (parts[0], _NEVER)], [*last, (parts[-1], _NEVER)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens merge to just these tokens: at no time does
        the pair across their border come before the next merge on either side."""
        last, first = self._outer(left)[1], self._outer(right)[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = last[i], first[j]
            across = self.ids.get(a + b, _NEVER)
            if across < a_until and across <= b_until and across != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return len(a) == len(self.tokens[left]) and len(b) == len(self.tokens[right])
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _next_shorter(self, token: int) -> int:
        """The longest other token that this one starts with, or -1."""
        data = self.tokens[token]
        return next((self.ids[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ids), -1)

    def piece(self, text: str) -> list[int]:
        """Ids of one piece of the split."""
        data = text.encode("utf-8", "surrogatepass")
        if data in self.ids:
            return [self.ids[data]]
        # matches come by their last byte, so the longest from each first byte stays
        longest = {end - back: token for end, (back, token) in self._automaton.iter(data.decode("latin-1"))}
        size, compatible, shorter = self._sizes, self._compatible, self._shorter
        path: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            while token >= 0 and (at + size[token] in dead or path and not compatible(path[-1], token)):
                token = shorter(token)
            if token >= 0:
                path.append(token)
                at += size[token]
                if at == len(data):
                    return path
                token = longest[at]
            else:  # the tokens up to here are the only ones possible, so no other way leads on
                dead.add(at)
                token = path.pop()
                at -= size[token]
                token = shorter(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        known, chunks = self._known, _CHUNKS(text)
        if len(known) > REMEMBERED:
            known.clear()
        for new in set(chunks).difference(known):
            known[new] = np.array([i for p in self._find(new) for i in self.piece(p)], "<u4").tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, chunks)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def encoder(tokens: tuple[bytes, ...], split: str) -> ByteBpe:
    """One encoder per Python worker, kept between tasks."""
    return ByteBpe(list(tokens), split)


def encode_texts(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids",
                 split: str = SPLIT) -> DataFrame:
    """Add the column ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit
    integers in one binary value. Other columns stay; one named like ``ids`` is replaced.
    A null or empty text has no tokens (an empty value)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("binary")
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(vocabulary.value, split)
        for texts in columns:
            yield texts.map(lambda t: bpe.encode(t or "").tobytes())

    return docs.withColumn(ids, run(F.col(text)))


def decode_ids(docs: DataFrame, tokens: list[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded``: the UTF-8 bytes of the token ids that :func:`encode_texts`
    wrote. Null ids decode to an empty value."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("binary")
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = vocabulary.value
        for values in columns:
            yield values.map(lambda v: b"".join(map(table.__getitem__, np.frombuffer(v or b"", "<u4").tolist())))

    return docs.withColumn(decoded, run(F.col(ids)))


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens`` and the SHA-256 of the ids and
    of the decoded bytes, with which a later run can be compared. One row per row."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value, SPLIT)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of the whole ``documents`` table."""
    return token_digests(read_table(spark, root, "documents"), read_ranks(vocabulary_file()))
