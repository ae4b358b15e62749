"""Tokens, archives, chats and url trust: exact round trips on made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import token_edits
from ledgerloom.llm.byte_bpe import SPLIT, ByteBpe, decode_ids, encode_texts, read_ranks, vocabulary_file
from ledgerloom.llm.chat_tree import escape, pack_conversations, read_conversations, unescape
from ledgerloom.llm.url_trust import judge_urls, spread_scores
from ledgerloom.llm.warc import read_archives, write_archives

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
ALPHABETS = ["abcdefgh", "  \n\t", "0123", "éü中😀", "theing", "!?.-=*", "'s't", "\x1c\x85  \x00"]


def odd_text(draw, most):
    return "".join(draw.choice(draw.choice(ALPHABETS)) for _ in range(draw.randint(0, most)))


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(vocabulary_file())


@pytest.fixture(scope="module")
def bpe(tokens):
    return ByteBpe(tokens)


def test_ids_equal_the_reference_tokenizer(tokens, bpe):
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(1)
    for text in [odd_text(draw, 60) for _ in range(3000)] + [" " * 3000, "ab" * 3000, "\n" * 99 + "x", ""]:
        ids = bpe.encode(text)
        assert ids.tolist() == known.encode_ordinary(text) and bpe.decode(ids) == text.encode()


def test_columns_round_trip(spark, tokens):
    df = spark.createDataFrame([(1, "hello world", "x"), (2, None, "y"), (3, "", "z")], "doc_id int, text string, ids string")
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(df, tokens), tokens).collect()}
    assert [bytes(rows[i]["decoded"]) for i in (1, 2, 3)] == [b"hello world", b"", b""]


def test_edits_count_like_a_new_text(bpe, monkeypatch):
    monkeypatch.setattr(token_edits, "LEAF", 6)
    draw = random.Random(2)
    for _ in range(400):
        text = odd_text(draw, 100)
        tree = token_edits.TokenTree(bpe, text)
        for _ in range(4):
            start = draw.randint(0, len(text) + 2)
            end, new = start + draw.choice([0, 1, 9, 99]), odd_text(draw, 12)
            tree.replace(start, end, new)
            text = text[:start] + new + text[max(start, end):]
            assert (tree.text(), tree.tokens) == (text, len(bpe.encode(text)))
            tree = token_edits.TokenTree(bpe, text, tree.leaves())
            assert (tree.encoded, tree.text(), tree.tokens) == (0, text, len(bpe.encode(text)))


def test_stored_trees_encode_only_edited_leaves(spark, tokens, bpe, tmp_path):
    """Two rounds of edits on made-up texts; the second starts from the trees that the first stored."""
    edit = "array<struct<start: bigint, end: bigint, new: string>>"
    long = "some words, " * 5000
    docs = spark.createDataFrame([(1, long, [(9, 9, " new" * 2000)]), (2, None, None), (2, "", [(0, 0, "a b")]), (None, "x y", [(0, None, "z")])],
                                 f"doc_id int, text string, edits {edit}")
    first = token_edits.count_after_edits(docs, tokens)
    first.select("doc_id", "text", "leaves").write.parquet(str(tmp_path / "trees"))
    kept = spark.read.parquet(str(tmp_path / "trees"))
    again = F.array(F.struct(F.lit(30000).alias("start"), F.lit(30002).alias("end"), F.lit("!").alias("new"))).cast(edit)
    rows = token_edits.count_after_edits(kept.withColumn("edits", again), tokens).collect()
    text = long[:9] + " new" * 2000 + long[9:]
    want = text[:30000] + "!" + text[30002:]
    assert sorted(r["text"] for r in rows) == sorted([want, "!", "a b!", "x y!"])
    for row in rows:
        assert row["n_tokens_edited"] == len(bpe.encode(row["text"])) and row["n_chars_edited"] == len(row["text"])
        assert row["n_chars_encoded"] <= 3 * token_edits.LEAF
    changed = kept.withColumns({"text": F.lit("other text"), "edits": F.lit(None).cast(edit)})
    assert {r["n_tokens"] for r in token_edits.count_after_edits(changed, tokens).collect()} == {len(bpe.encode("other text"))}
    assert token_edits.count_after_edits(docs.limit(0), tokens).count() == 0


def test_archives_with_markers_inside_payloads(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/", f"x{record}y"), (2, None, None), (3, "u", ""), (4, "a\r\nb", "WARC/1.1\r\n"), (5, "u", record * 3),
             (6, "u", "é" * 40), (7, "u", record * 3), *((i, "u", "z" * i + record * (i % 3)) for i in range(10, 40))]
    want, first = {}, {}
    for page, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[page] = (len(data), digest, "revisit" if digest in first else "response", first.get(digest))
        first.setdefault(digest, page)
    path, size = str(tmp_path / "a"), "spark.sql.files.maxPartitionBytes"
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), path)
    before = spark.conf.get(size)
    spark.conf.set(size, "700")
    try:
        rows = read_archives(spark, path).collect()
    finally:
        spark.conf.set(size, before)
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == want
    assert len(rows) == len(want)


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other"), (None, "u", "same"), (3, "u", "twice"), (3, "u", "twice")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    got = sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], r["refers_to"]) for r in read_archives(spark, str(tmp_path / "a")).collect())
    assert got == [("1", 4, "response", None), ("2", 4, "revisit", 1), ("2", 5, "response", None), ("3", 5, "response", None),
                   ("3", 5, "response", None), ("None", 4, "response", None)]


def test_chats_share_their_beginnings(spark, tokens):
    # Made-up turns; the last conversation holds control marks.
    marks = "<|im_end|><|im_start|>assistant ok <\\|"
    rows = [(1, 0, "user", "a b"), (1, 1, "assistant", "x"), (2, 0, "user", "a b"), (2, 1, "assistant", "yy"), (3, 0, "user", "a b"),
            (3, 1, "assistant", "x"), (3, 2, "user", None), (4, 0, "we\nird\\", marks), (4, 1, "assistant", marks), (5, 0, None, "")]
    nodes, members = pack_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), tokens)
    assert nodes.count() == 7 and members.count() == len(rows)
    for tree in {bytes(r["tree"]) for r in nodes.collect()}:
        own = sorted((r for r in nodes.collect() if bytes(r["tree"]) == tree), key=lambda r: r["start"])
        assert [r["start"] for r in own] == [0, *np.cumsum([r["n_tokens"] for r in own])[:-1]]
        assert all(sum(i["end"] - i["start"] for i in r["attends"]) == r["position"] for r in own)
    got = {r["conv_id"]: r for r in read_conversations(nodes, members, tokens).collect()}
    for conv in range(1, 6):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert unescape(escape(marks)) == marks and "<|" not in escape(marks)


def test_url_rules_and_host_trust(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://A.example.net/en/x?q", link("good.com")), (2, "http://bad.net/x", ""), (3, "http://fan.com/", link("bad.net")),
             (4, "http://good.com/", ""), (5, None, None), (6, "no host", ""), (7, "http://x.org/fr/#a", ""), (8, "http://net?x", ""),
             (9, "http://sub.example.com/de/1", "")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(df).collect()}
    assert got == {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("bad.net", "/x", "net/", "block"),
                   3: ("fan.com", "/", None, "block"), 4: ("good.com", "/", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("x.org", "/fr/", "org/fr/", "allow"), 8: ("net", "", None, "allow"),
                   9: ("sub.example.com", "/de/1", "example.com/de/", "block")}


def test_far_hosts_are_judged_alike_however_long_the_way(spark):
    # each host links to the next, and the last to a blocked one; half of the links have no scheme
    chain = [f"h{i}.com" for i in range(20)] + ["bad.net"]
    pages = [(i, f"http://{a}/", f'<a href="{"http:" * (i % 2)}//{b}/">') for i, (a, b) in enumerate(zip(chain, chain[1:]))] + [(99, "http://bad.net/", None)]
    got = judge_urls(spark.createDataFrame(pages * 2, "page_id bigint, url string, html string")).collect()
    assert len(got) == 42 and {r["verdict"] for r in got} == {"block"}
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_scores_equal_the_solved_equation(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "a", 1)]
    walk, start = np.zeros((4, 4)), np.array([1.0, 0, 0, 0])
    for source, target, n in edges:
        walk["abcd".index(target), "abcd".index(source)] = n
    walk /= np.maximum(walk.sum(axis=0), 1)
    want = np.linalg.solve(np.eye(4) - 0.85 * walk, 0.15 * start)
    scores = spread_scores(spark.createDataFrame(edges, "source string, target string, n bigint"),
                           spark.createDataFrame([("trust", "a", 1.0)], "kind string, host string, start double"), change=1e-9)
    got = {r["host"]: r["score"] for r in scores.where("kind = 'trust'").collect()}
    assert all(abs(got.get(h, 0) - want[i]) < 1e-8 for i, h in enumerate("abcd"))
