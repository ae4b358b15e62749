"""Repeated runs, sequence packing and conversation repair against plain searches (all texts and
turns are made up for the tests)."""

import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.batch_tokens import BatchEncoder, with_token_ids
from ledgerloom.llm.byte_bpe import read_ranks, vocabulary_file
from ledgerloom.llm.chat_repair import cheapest_edits, repair_plans, repair_report, repaired_turns
from ledgerloom.llm.packing import LEAST_CUT, RoomTree, pack_documents, pack_sizes
from ledgerloom.llm.repeated_runs import find_runs, repeated_runs, run_digests
from ledgerloom.llm.word_shingles import text_chunks


def plain_runs(words):
    n, out = len(words), []
    for p in range(1, n // 4 + 1):
        i = p
        while i < n:
            end = i
            while end < n and words[end] == words[end - p]:
                end += 1
            start, length = i - p, end - i + p
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, end)) for q in range(1, p))
            if length >= max(6, 4 * p) and not smaller:
                out.append((start, length, p))
            i = max(end, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping(draw):
    words = []
    while len(words) < draw.randint(0, 90):
        part = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randint(1, 14))]
        words += (part * 9)[:draw.randint(1, 8 * len(part))]
    return words


def test_runs_equal_plain_search():
    draw = random.Random(1)
    for _ in range(400):
        documents = [looping(draw) for _ in range(draw.randint(1, 3))]
        offsets = np.cumsum([0, *map(len, documents)])
        want = [(int(o) + a, n, p) for o, d in zip(offsets, documents) for a, n, p in plain_runs(d)]
        assert list(map(tuple, find_runs(np.array(sum(documents, []), np.int64), offsets).tolist())) == want


def test_repetitions_collapse(spark):
    loop = "so it goes on and "
    texts = [None, "", " \n", "one", f"é  start\t{loop * 7}so it then", "ha " * 6, "ha " * 5, "Ha ha " * 3, "x " * 30_000 + "end"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, "ha " * 6, 0)], "doc_id bigint, text string, runs int")
    got = defaultdict(list)
    for r in repeated_runs(docs).collect():
        got[r["doc_id"]].append((r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]))
    assert [got[i][0] for i in range(4)] == [(0, [], "")] * 3 + [(1, [], "one")]
    assert got[4] == [(40, [(2, 37, 5)], f"é start {loop}then")]
    assert got[5] == [(6, [(0, 6, 1)], "ha")] * 2 and got[6] == [(5, [], "ha ha ha ha ha")] and got[7][0][1] == []
    assert got[8] == [(30_001, [(0, 30_000, 1)], "x end")]
    most = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert most[4]["exponent_milli"] == 7400 and most[3]["start"] is None and most[3]["n_runs"] == 0
    assert repeated_runs(docs.where("false")).count() == 0


def test_batches_are_encoded_as_text_by_text():
    encoder = BatchEncoder(read_ranks(vocabulary_file()))
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary_file().replace(".tiktoken", ".json"))
    draw = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x85", "\xa0", " ", "　", "é", "à", "ab", "the", "'s", " the", "1", "!", "中", "​", "\x1c"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(3000)] + [None, ""]
    got = []
    for _, _, data, offsets in text_chunks(pa.array(texts, pa.string()), 1 << 12):
        ids, at = encoder.encode(data, offsets, end=0)
        got += [ids[a:b].tolist() for a, b in zip(at, at[1:])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_tree_finds_the_first_fit():
    draw, tree, room = random.Random(4), RoomTree(100, 50), [50] * 100
    for _ in range(150):
        size = draw.randint(1, 30)
        first = next(i for i, r in enumerate(room) if r >= size)
        room[first] -= size
        assert tree.place(size) == first


@pytest.mark.parametrize("sizes", [[], [1], [1024], [700] * 50, list(range(1, 1024, 7)), [3] * 2000])
def test_sizes_are_packed_whole_with_little_padding(sizes):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for piece, start, length, number, offset in pack_sizes(sizes, 1024):
        pieces[piece].append((start, length))
        sequences[number].append((offset, length))
    assert len(pieces) == len(sizes)
    for held, whole in [*((p, sizes[i]) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(held):
            assert start == at and length > 0
            at += length
        assert at == whole if whole else at > 1024 - LEAST_CUT and at <= 1024 or at & (at - 1) == 0


def test_packed_documents_come_back(spark):
    draw = random.Random(5)
    texts = [None, "", "a b"] + ["".join(draw.choice(["ab", " ", "xyz", "\n"]) for _ in range(draw.randint(1, 4000))) for _ in range(40)]
    rows = [(None if i % 9 == 1 else i, t, 1) for i, t in enumerate(texts)]
    docs = with_token_ids(spark.createDataFrame(rows, "doc_id bigint, text string, length int"), read_ranks(vocabulary_file()), end=0)
    want = sorted(bytes(r["ids"]) for r in docs.collect())
    pieces = pack_documents(docs, 256).collect()
    by_document = defaultdict(list)
    for r in pieces:
        assert r["length"] * 4 == len(r["ids"])
        by_document[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    got = [b"".join(ids for _, ids in sorted(p)) for i, p in by_document.items() if i is not None]
    assert sum(r["length"] for r in pieces) == sum(map(len, want)) // 4 and set(got) <= set(want) and len(got) == 38
    assert pack_documents(docs.where("false")).count() == 0


def plain_repair(rows):
    """Cheapest edits by a search over costs and letters; ``rows`` as in ``cheapest_edits``."""
    leads = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, i, place = heapq.heappop(heap)
        if i == len(rows) and place in (0, 3):
            return cost, letters
        if (i, place) in seen:
            continue
        seen.add((i, place))
        for role in "ua":
            if role in leads[place]:
                heapq.heappush(heap, (cost + 3, letters + "I", i, leads[place][role]))
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, place))
            if rows[i] != "x":
                more = 3 * rows[i].isupper()
                if rows[i].lower() in leads[place]:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, leads[place][rows[i].lower()]))
                for role in "ua":
                    if role in leads[place]:
                        heapq.heappush(heap, (cost + 3 + more, letters + "R", i + 1, leads[place][role]))


def test_repairs_are_the_cheapest():
    draw = random.Random(6)
    for k in range(600):
        rows = "".join(draw.choice("ssuuuaaaSUAOox") for _ in range(draw.randint(0, 10) if k % 20 else 70))
        assert cheapest_edits(rows) == plain_repair(rows)


TURNS = "conv_id bigint, turn bigint, role string, text string, cost string"


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 4, "user", "Hi."), (1, 5, "user", "And now?"),
            (2, 0, "assistant", "Well!"), (2, None, "system", "Be kind."), (3, 7, "user", " \n"), (None, 0, None, None),
            (4, 0, "user", "Cut of"), (4, 1, "assistant", "Good. \n")]
    df = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    ids = df.unionByName(spark.createDataFrame([(9, 0, "user", "gone", "x")], TURNS))
    plans = {r["conv_id"]: tuple(r)[1:] for r in repair_report(df, ids).drop("repaired_sha256").collect()}
    assert plans == {1: (2, 0, 1, 0, 1, 7, "KKDKI"), 2: (0, 0, 0, 0, 1, 3, "KIK"), 3: (0, 1, 0, 0, 0, 4, "D"),
                     None: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 1, 0, 3, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    turns = defaultdict(list)
    for r in sorted(repaired_turns(df, repair_plans(df)).collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns[r["conv_id"]].append((r["role"], r["text"], r["edit"]))
    assert dict(turns) == {
        1: [("user", "Hi.", "K"), ("assistant", "Yes?", "K"), ("user", "And now?", "K"), ("assistant", "", "I")],
        2: [("system", "Be kind.", "K"), ("user", "", "I"), ("assistant", "Well!", "K")],
        4: [("user", "Cut of", "K"), ("assistant", "Good. \n", "K")]}
    assert repair_report(df.where("false"), ids.where("false")).count() == 0


def test_a_very_long_conversation_is_repaired(spark):
    rows = spark.range(30_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0 or id % 1000 = 999, 'user', 'assistant') role", "concat(id, '.') text")
    plan = repair_plans(rows.withColumn("cost", rows["turn"])).first()
    assert plan["cost"] == 90 and len(re.findall("R", plan["audit"])) == 30 and len(plan["audit"]) == 30_000
