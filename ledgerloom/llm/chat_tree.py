"""Chat conversations as prefix trees: turns that conversations share are tokenised once.

Each tree is one token sequence in depth-first order. A node (a turn after a given history)
carries its place in the sequence, the position of its first token in the conversation, and the
intervals of the sequence that its tokens attend to, which are those of its ancestors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialise
from .byte_bpe import SPLIT, encoder

START, END = "<|im_start|>", "<|im_end|>"
#: Whose texts are learned.
LEARNED = "assistant"
_NODE = "key binary, ids binary, n_tokens bigint, learn_from bigint, learn_to bigint"


def escape(text: str) -> str:
    """Take the control marks out of a text: ``<|`` gets a backslash, ``<\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def _role_back(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in text.split(START)[1:]:
        role, _, body = part.partition("\n")
        turns.append((_role_back(role), unescape(body.rpartition(END)[0])))
    return turns


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations to the keys of their turns; a key stands for the turn and all before it."""
    for batch in batches:
        paths = []
        for turns in batch.column(1):
            key, path = b"", []
            for turn in turns.as_py():
                parts = [x.encode("utf-8", "surrogatepass") for x in (turn["role"], turn["text"])]
                key = hashlib.blake2b(b"%s%d:%s%s" % (key, len(parts[0]), *parts), digest_size=16).digest()
                path.append(key)
            paths.append(path)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.binary()))], ["conv_id", "turns", "path"])


def _running(nodes: DataFrame) -> DataFrame:
    """``begin``: tokens of all nodes before each one, by ``rank`` and ``depth``. The rows are
    range-partitioned and summed per partition; only the partitions' sums meet."""
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialise(nodes.repartitionByRange(n, "rank", "depth").withColumn("_p", F.spark_partition_id()), "chat-order")
    sums = placed.groupBy("_p").agg(F.sum("n_tokens").alias("_all"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_p", F.coalesce(F.sum("_all").over(before(Window.orderBy("_p"))), F.lit(0)).alias("_base"))
    own = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("_p").orderBy("rank", "depth"))), F.lit(0))
    return placed.withColumn("_own", own).join(F.broadcast(sums), "_p").withColumn("begin", F.col("_base") + F.col("_own"))


def _attention(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths to position and attended intervals of the nodes that a path is the first to hold."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        rows = []
        for rank, nodes in zip(batch.column(0).to_pylist(), batch.column(1)):
            position, seen = 0, []
            for node in nodes.as_py():
                if node["rank"] == rank:
                    rows.append((node["key"], position, [{"start": a, "end": b} for a, b in seen]))
                end = node["begin"] + node["n_tokens"]
                if seen and seen[-1][1] == node["begin"]:
                    seen[-1] = (seen[-1][0], end)
                else:
                    seen.append((node["begin"], end))
                position += node["n_tokens"]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), kind))],
                                             ["key", "position", "attends"])


def pack_conversations(rows: DataFrame, tokens: Sequence[bytes]) -> tuple[DataFrame, DataFrame]:
    """Prefix trees of the conversations in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables. Nodes: ``key``, ``tree`` (the first turn's key), ``depth``, ``start`` (in
    the tree's sequence), ``position``, ``attends`` (intervals of the sequence), ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``learn_from``, ``learn_to`` (the tokens
    within the node that are learned: an assistant's text, without marks). Members: ``conv_id``,
    ``depth`` and ``key`` of every turn.

    Turns are ordered by ``turn``, then role and text. Null roles and texts are empty. Repeated
    rows are turns of their own. Rows without a ``conv_id`` form one conversation.
    """
    vocabulary = rows.sparkSession.sparkContext.broadcast(tuple(tokens))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value, SPLIT)
        for batch in batches:
            out = []
            for key, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                parts = [bpe.encode(x) for x in (f"{START}{_role(role)}\n", escape(text), f"{END}\n")]
                ids, head = np.concatenate(parts), len(parts[0])
                out.append((key, ids.tobytes(), len(ids), head, head + len(parts[1]) * (role == LEARNED)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.binary(), *[pa.int64()] * 3))],
                    ["key", "ids", "n_tokens", "learn_from", "learn_to"])

    clean = rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    turn = clean.schema["t"].dataType.simpleString()
    conversations = materialise(
        clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .mapInArrow(_chain, f"conv_id bigint, turns array<{turn}>, path array<binary>"), "conversations")
    members = conversations.select("conv_id", F.posexplode("path").alias("depth", "key"))

    # Equal conversations have one path. Sorted paths keep every subtree together.
    paths = conversations.select("path").distinct()
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = materialise(paths.repartitionByRange(n, "path").sortWithinPartitions("path")
                         .withColumn("rank", F.monotonically_increasing_id()), "chat-paths")
    held = ranked.select("rank", F.col("path")[0].alias("tree"), F.posexplode("path").alias("depth", "key"))
    owners = held.groupBy("key", "depth", "tree").agg(F.min("rank").alias("rank"))
    said = (conversations.select(F.explode(F.arrays_zip("path", "turns")).alias("n"))
            .select(F.col("n.path").alias("key"), F.col("n.turns.role").alias("role"), F.col("n.turns.text").alias("text"))
            .dropDuplicates(["key"]))
    nodes = materialise(said.mapInArrow(tokenise, _NODE).join(owners, "key"), "chat-nodes")

    placed = materialise(_running(nodes.select("key", "tree", "depth", "rank", "n_tokens")), "chat-order")
    along = (held.select(F.col("rank").alias("path"), "depth", "key").join(placed.select("key", "rank", "begin", "n_tokens"), "key")
             .groupBy("path").agg(F.sort_array(F.collect_list(F.struct("depth", "key", "rank", "begin", "n_tokens"))).alias("nodes")))
    attention = along.mapInArrow(
        _attention, "key binary, position bigint, attends array<struct<start: bigint, end: bigint>>")
    trees = placed.groupBy("tree").agg(F.min("begin").alias("origin"))
    place = placed.select("key", "tree", "begin").join(trees, "tree").join(attention, "key").select(
        "key", (F.col("begin") - F.col("origin")).alias("start"), "position",
        F.transform("attends", lambda i: F.struct((i["start"] - F.col("origin")).alias("start"),
                                                  (i["end"] - F.col("origin")).alias("end"))).alias("attends"))
    return nodes.drop("rank").join(place, "key"), members


def read_conversations(nodes: DataFrame, members: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Read packed conversations back: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line
    end, text, line end of each turn), ``loss_chars`` and ``loss_sha256`` (learned texts, one
    after the other) and ``formatted_chars``."""
    vocabulary = nodes.sparkSession.sparkContext.broadcast(tuple(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary.value
        decode = lambda ids: b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")
        for batch in batches:
            out = []
            for conv, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = [(np.frombuffer(t["ids"], "<u4"), t["learn_from"], t["learn_to"]) for t in turns.as_py()]
                text = "".join(decode(ids) for ids, _, _ in parts)
                learned = "".join(unescape(decode(ids[a:b])) for ids, a, b in parts)
                said = read_turns(text)
                digests = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest()
                           for x in ("".join(f"{r}\n{t}\n" for r, t in said), learned)]
                out.append((conv, len(said), digests[0], len(learned), digests[1], len(text)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if i in (2, 4) else pa.int64()) for i, c in enumerate(zip(*out))],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    content = nodes.select("key", "ids", "learn_from", "learn_to")
    return (members.join(content, "key").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "ids", "learn_from", "learn_to"))).alias("turns"))
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))
