"""Repair the structure of damaged conversations with the fewest, cheapest edits.

A sound conversation is empty or has an optional system turn and then pairs of a user and an
assistant turn. The rows read so far and the place in that pattern make a lattice of nodes, and
the edits are its arcs. The cheapest way through is found by an auction: each node has a price, a
path grows from a node to the neighbour that is cheapest by arc and price, and where a node's price
is too low for that, it rises and the path shrinks. Prices never exceed the true cost of the way
that is left, and equal it along a path that arrives, so the arcs that belong to cheapest ways can
be told by prices alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an
#: assistant turn; and where a turn by the role with each initial leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that may follow a place (a system turn is never made up), and where it leads.
NEXT = {p: ("a", ASSISTANT) if p == USER else ("u", USER) for p in range(4)}
ROLES = {"u": "user", "a": "assistant"}
#: Rows whose nodes are priced together.
BLOCK = 8
_SPACES = " \t\n\x0b\f\r"


class Auction:
    """Prices of the nodes of one conversation. ``rows`` has a character per row: the role's
    initial (``s``, ``u``, ``a``, or ``o`` for others), in upper case if the text is truncated, or
    ``x`` if the row must go. Node ``4 * i + p`` is place ``p`` before row ``i``."""

    def __init__(self, rows: str):
        self.rows, self.end = rows, 4 * len(rows) + 4
        self.price, self.final = [0] * (self.end + 1), [False] * self.end + [True]
        for first in range(len(rows) - len(rows) % BLOCK, -1, -BLOCK):
            after = 4 * (first + BLOCK)
            if after < self.end:  # a lower bound for the whole block
                least = min(self.price[after:after + 4])
                self.price[4 * first:after] = [least] * (after - 4 * first)
            for place in range(4):
                self.settle(4 * first + place)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edits that are possible at a node, by letter: letter, cost, next node."""
        row, place = divmod(node, 4)
        role, then = NEXT[place]
        insert = ("I", INSERT, 4 * row + then)
        if row == len(self.rows):
            return [("", 0, self.end), insert] if place in (START, ASSISTANT) else [insert]
        kind = self.rows[row]
        out = [("D", DELETE, node + 4), insert]
        if kind != "x":
            more = TRUNCATED if kind.isupper() else 0
            kept = LEADS.get(kind.lower(), {}).get(place)
            if kept is not None:
                out.append(("K", KEEP + more, 4 * row + 4 + kept))
            out.append(("R", REROLE + more, 4 * row + 4 + then))
        return out

    def settle(self, node: int) -> None:
        """Raise prices until that of ``node`` is the cost of its cheapest way to the end."""
        price, final, path = self.price, self.final, [node]
        while not final[path[-1]]:
            at = path[-1]
            best, then = min((cost + price[to], to) for _, cost, to in self.arcs(at))
            if price[at] < best:
                price[at] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(then)
        for at in path:
            final[at] = True

    def letters(self) -> str:
        """The edits of the cheapest way; of several, those that come first in the alphabet."""
        node, out = START, []
        while node != self.end:
            for letter, cost, then in self.arcs(node):
                if cost + self.price[then] == self.price[node]:
                    self.settle(then)  # the arc counts only if its end's price is final
                    if cost + self.price[then] == self.price[node]:
                        break
            out.append(letter)
            node = then
        return "".join(out)


@lru_cache(1 << 16)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and letters (K, R, D and I) of the edits that repair ``rows`` (see :class:`Auction`)."""
    auction = Auction(rows)
    return auction.price[START], auction.letters()


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with the keys that order them in their conversation; equal rows are neighbours."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.unhex(F.md5(text)).alias("hash"), text.alias("text"))


def _kind(text: Column, repeated: Column) -> Column:
    """``b``, ``d`` or ``t`` for a blank, duplicate or truncated row, else ``-``."""
    text = F.rtrim(text, F.lit(_SPACES))
    return (F.when(text == "", "b").when(repeated, "d")
            .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches, each with whether it begins another conversation."""
    last = object()
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            yield row[0] != last, row
            last = row[0]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``size`` characters."""
    held, filled = [], 0
    for row in rows:
        held.append(row)
        filled += 64 + sum(len(x) for x in row if isinstance(x, str))
        if filled > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, filled = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation. A character per row is all that is kept of one."""

    def done(conv, turns: list, initials: list[str], kinds: list[str]) -> tuple:
        first, last, distinct = turns
        rows = "".join("x" if k in "bd" else i.upper() if k == "t" else i for i, k in zip(initials, kinds))
        cost, audit = cheapest_edits(rows)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        return (conv, last - first + 1 - distinct if distinct else 0, *(kinds.count(k) for k in "bdt"), illegal, cost, audit)

    def plans() -> Iterator[tuple]:
        state = None
        for new, (conv, turn, initial, kind) in _grouped(batches):
            if new:
                if state:
                    yield done(*state)
                state = conv, [turn, None, 0], [], []
            turns = state[1]
            if turn is not None and turn != turns[1]:
                turns[:] = turn if turns[0] is None else turns[0], turn, turns[2] + 1
            state[2].append(initial)
            state[3].append(kind)
        if state:
            yield done(*state)

    yield from _batches(plans(), pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())]))


def repair_plans(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it sound.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's rows are taken by turn
    (null first; rows of one turn by role and a hash of the text). Returns per conversation:

    * ``gaps``: turn numbers missing between the smallest and the largest;
    * ``blank``, ``duplicate`` and ``truncated``: rows whose first fault is that they have no text,
      repeat the role and text of an earlier row, or do not end in ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours whose roles cannot follow each other;
    * ``cost`` and ``audit``: of the edits, a letter each: Keep (0), Rerole to user or assistant
      (3), Delete (4; blank and duplicate rows must go) and Insert an empty user or assistant turn
      (3). A truncated row that stays costs 3 more. Ties go to the alphabetically first letters.

    Null roles and texts count as empty, and rows without ``conv_id`` as one conversation.
    """
    keyed = _keyed(rows)
    earlier = Window.partitionBy("conv_id", "role", "hash").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    narrow = keyed.select("conv_id", "turn", "role", "hash", _kind(F.col("text"), F.lit(False)).alias("kind"))
    narrow = narrow.withColumn("again", F.row_number().over(earlier) > 1).select(
        "conv_id", "turn", "role", "hash", "again", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(F.col("again") & (F.col("kind") != "b"), "d").otherwise(F.col("kind")).alias("kind"))
    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "hash", "again")
    return ordered.select("conv_id", "turn", "initial", "kind").mapInArrow(
        _plan, "conv_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired rows from each conversation's plan, which comes first, and its rows."""

    def turns() -> Iterator[tuple]:
        conv, letters, place, state, number = None, "", 0, START, 0

        def inserted() -> Iterator[tuple]:
            nonlocal place, state, number
            while letters[place:place + 1] == "I":
                role, state = NEXT[state]
                yield conv, number, ROLES[role], "", "I"
                place, number = place + 1, number + 1

        for new, (own, audit, role, text) in _grouped(batches):
            if new:
                yield from inserted()  # what the conversation before still lacks at its end
                conv, letters, place, state, number = own, audit, 0, START, 0
                continue
            yield from inserted()
            letter, place = letters[place], place + 1
            if letter != "D":
                initial, then = NEXT[state] if letter == "R" else (role[0], LEADS[role[0]][state])
                state = then
                yield conv, number, ROLES[initial] if letter == "R" else role, text, letter
                number += 1
        yield from inserted()

    yield from _batches(turns(), pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                                           ("text", pa.string()), ("edit", pa.string())]))


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (anew, from 0), ``role``, ``text`` and the
    ``edit`` that made the row (K, R or I). ``plans`` comes from :func:`repair_plans` of the same rows.

    Rows are streamed in order behind their conversation's plan, so no conversation is held whole;
    each is in one partition, by turn."""
    plan = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), "audit")
    both = plan.unionByName(_keyed(rows).withColumn("part", F.lit(1)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "hash")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _apply, "conv_id bigint, turn bigint, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        conv, digest = None, None
        for new, (own, role, text) in _grouped(batches):
            if new:
                if digest:
                    yield conv, digest.hexdigest()
                conv, digest = own, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if digest:
            yield conv, digest.hexdigest()

    yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` for every ``conv_id`` in ``conversations``, also those without rows (all
    counts 0), with the SHA-256 of the repaired rows (``role:text``, one per line)."""
    plans = repair_plans(rows)
    digests = repaired_turns(rows, plans).select("conv_id", "role", "text").mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    found = plans.unionByName(digests, allowMissingColumns=True).unionByName(ids, allowMissingColumns=True)
    return found.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in _COUNTS), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
