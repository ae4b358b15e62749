"""Token counts that follow edits without counting a whole text again.

A text is cut into leaves at places that no token spans and that keep their meaning when text
elsewhere changes: before white space that follows something else. A segment tree over the
leaves holds sums of characters and tokens. An edit encodes the leaves that it touches and
their neighbours at its ends, and updates the sums above them. The leaves can be stored with
the text, so that later edits start from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import SPLIT, ByteBpe, cut_text, encoder

#: Characters of a leaf, about.
LEAF = 1024
#: Characters of edited texts that a task holds before it passes them on, about.
HELD = 1 << 24
_COUNTS = ["n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded"]
_LEAVES = "array<struct<chars: bigint, tokens: bigint>>"


class TokenTree:
    """Sums of characters and tokens over the leaves of one text. ``sums`` has a row for each
    node: the root at 1, the children of ``i`` at ``2 * i`` and ``2 * i + 1``.

    ``leaves`` are the characters and tokens of each leaf as :meth:`leaves` of an earlier tree
    gave them; with them nothing is encoded. Leaves that do not add up to the text are ignored.
    ``encoded`` counts the characters encoded so far."""

    def __init__(self, bpe: ByteBpe, text: str, leaves: Sequence[tuple[int, int]] | None = None):
        self.bpe, self.encoded = bpe, 0
        if leaves is None or sum(chars for chars, _ in leaves) != len(text):
            self._plant(*self._encode(text, LEAF))
        else:
            ends = [0, *accumulate(chars for chars, _ in leaves)]
            self._plant([text[a:b] for a, b in pairwise(ends)], leaves)

    def _encode(self, text: str, least: int) -> tuple[list[str], list[tuple[int, int]]]:
        self.encoded += len(text)
        parts = cut_text(text, least)
        return parts, [(len(part), len(self.bpe.encode(part))) for part in parts]

    def _plant(self, texts: Sequence[str], leaves: Sequence[tuple[int, int]]) -> None:
        self.width = 1 << max(len(texts) - 1, 0).bit_length()
        self.texts = [*texts, *[""] * (self.width - len(texts))]
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        if len(leaves):
            self.sums[self.width:self.width + len(leaves)] = leaves
        level = self.width // 2
        while level:
            self.sums[level:2 * level] = self.sums[2 * level:4 * level].reshape(level, 2, 2).sum(axis=1)
            level //= 2

    def leaves(self) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf that has text."""
        return [(chars, count) for chars, count in self.sums[self.width:].tolist() if chars]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position`` (the last one at the text's end),
        and where the leaf starts."""
        node, left = 1, min(position, max(int(self.sums[1, 0]) - 1, 0))
        start = 0
        while node < self.width:
            node *= 2
            if left - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``; positions beyond the
        text count as its end."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, at = self.leaf_at(max(start - 1, 0))  # a leaf's first character must not change
        last, _ = self.leaf_at(end)  # nor the character before the next leaf
        joined = "".join(self.texts[first:last + 1])
        joined = joined[:start - at] + new + joined[end - at:]
        room = last + 1 - first
        # Leaves may grow to twice their size before they are split.
        parts, leaves = self._encode(joined, LEAF if len(joined) > 2 * LEAF * room else len(joined) // room + 1)
        if len(parts) > room:  # the text has outgrown these leaves: plant anew, with all counts kept
            known = [(int(chars), int(count)) for chars, count in self.sums[self.width:]]
            self._plant(self.texts[:first] + parts + self.texts[last + 1:], known[:first] + leaves + known[last + 1:])
            return
        self.texts[first:last + 1] = parts + [""] * (room - len(parts))
        self.sums[self.width + first:self.width + last + 1] = leaves + [(0, 0)] * (room - len(parts))
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2].reshape(-1, 2, 2).sum(axis=1)

    def text(self) -> str:
        return "".join(self.texts)


def count_after_edits(docs: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Apply edits to texts and count their tokens before and after.

    ``docs`` has ``doc_id``, ``text`` and ``edits``: an array of ``start``, ``end`` and ``new``,
    applied in order, each to the text that the ones before left (code points). Returns one row
    per row: ``doc_id``, ``n_tokens``, ``n_tokens_edited``, ``n_chars_edited``,
    ``n_chars_encoded`` (what had to be encoded), and the edited ``text`` with its ``leaves``.

    Write ``doc_id``, ``text`` and ``leaves`` to keep the trees. Given as ``docs`` with new
    edits, only leaves that these touch are encoded; without the column, or where it is null or
    does not fit the text, the whole text is. Null texts and null ``new`` are empty; without
    edits, or with null ones, the counts are equal. Ids may repeat or be missing.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in _COUNTS), ("text", pa.string()),
                        ("leaves", pa.list_(pa.struct([("chars", pa.int64()), ("tokens", pa.int64())])))])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value, SPLIT)
        for batch in batches:
            rows, held = [], 0
            for key, text, edits, leaves in zip(*batch.columns):
                known = leaves.as_py()
                tree = TokenTree(bpe, text.as_py() or "", known and [(leaf["chars"], leaf["tokens"]) for leaf in known])
                before = tree.tokens
                for edit in edits.as_py() or []:
                    if edit and edit["start"] is not None and edit["end"] is not None:
                        tree.replace(edit["start"], edit["end"], edit["new"] or "")
                size = int(tree.sums[1, 0])
                rows.append((key.as_py(), before, tree.tokens, size, tree.encoded, tree.text(), tree.leaves()))
                held += size
                if held > HELD:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    leaves = F.col("leaves") if "leaves" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "edits", leaves.cast(_LEAVES).alias("leaves")).mapInArrow(
        run, f"doc_id bigint, {', '.join(f'{n} bigint' for n in _COUNTS)}, text string, leaves {_LEAVES}")
