"""The trie of conversations that begin with the same turns.

Conversations are sorted by their turns and dealt to shards between splitter
conversations.  Only the beginnings of splitters, the skeleton, can have
conversations in several shards.  Each shard walks through its sorted
conversations once and finishes all other nodes by itself; for skeleton nodes
it gives partial sums, which are added up afterwards.

Copies of a conversation meet as one row, so a popular conversation is no
heavier than any other, and a popular first turn is split further down.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.session import materialize

#: Letters of one turn in a path.
TURN = 32
#: Splitters are cut after so many turns, which bounds the skeleton: conversations that agree for longer share a shard.
SPLITTER_TURNS = 32
#: Conversations looked at to place one splitter.
SAMPLES = 16
#: Copies whose ids lie in the same range of this size meet as one row.
ID_RANGE = 10_000
#: Nodes in one batch of output.
BATCH = 20_000
NOTHING = hashlib.sha256().hexdigest()

NODES = pa.schema([("key", pa.string()), ("parent_key", pa.string()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved", pa.int64()), ("size", pa.int64()), ("ends_sha256", pa.string())])


def distinct_paths(turns: DataFrame) -> DataFrame:
    """Each sequence of turns as ``path`` (a digest a turn) and ``sizes``, with the ids that have it, by range of ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.octet_length(text).alias("size")))
    paths = turns.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    return paths.groupBy(
        F.array_join("turns.digest", "").alias("path"), F.col("turns.size").alias("sizes"),
        F.floor(F.col("conv_id") / ID_RANGE).alias("ids_from")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"), F.min("conv_id").alias("first"))


def splitters(paths: DataFrame, shards: int) -> list[str]:
    """Up to ``shards`` paths that cut the sorted paths into about equal parts, each no longer than it takes."""
    some = paths.select(F.substring("path", 1, TURN * SPLITTER_TURNS).alias("path"), F.xxhash64("path", "ids_from").alias("h"))
    found = sorted({r.path for r in some.orderBy("h", "path").limit(shards * SAMPLES).collect()})
    return [b[:TURN * (common_turns(a, b) + 1)] for a, b in zip(found, found[1:])][::SAMPLES]


def common_turns(a: str, b: str) -> int:
    """How many turns two paths have in common from the start."""
    n = 0
    while n < len(a) and a[n:n + TURN] == b[n:n + TURN]:
        n += TURN
    return n // TURN


class Node:
    """What is known so far of the node at one depth of the current path."""

    __slots__ = ("size", "first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, size: int):
        self.size, self.first, self.ends = size, None, None
        self.convs = self.children = self.leaves = self.saved = 0
        #: Finished children, which still lack this node's smallest conversation.
        self.waiting: list[list] = []

    def add(self, convs: int, first: int) -> None:
        self.convs += convs
        self.first = first if self.first is None else min(self.first, first)


class Walk:
    """One pass over sorted paths; ``out`` takes the rows of nodes that are finished."""

    def __init__(self, skeleton: set[str]):
        self.skeleton, self.path, self.open, self.out = skeleton, "", [Node(0)], []

    def visit(self, path: str, sizes: list[int], ids: str, convs: int, first: int) -> None:
        same = common_turns(self.path, path)
        while len(self.open) > same + 1:
            self.close()
        self.open += map(Node, sizes[same:])
        self.path, node = path, self.open[-1]
        if node.ends:
            node.ends.update(b",")
        node.ends = node.ends or hashlib.sha256()
        node.ends.update(ids.encode())
        node.add(convs, first)

    def close(self) -> None:
        """Finish the deepest open node and add it to the one above."""
        node = self.open.pop()
        depth = len(self.open)
        key = self.path[:TURN * depth]
        ends = node.ends and node.ends.hexdigest()
        shared = key in self.skeleton
        node.saved += (node.convs if shared else node.convs - 1) * node.size
        leaves = node.leaves if shared or node.children else 1
        row = [key if shared else None, None, node.first, depth, None, node.convs, node.children, leaves, node.saved,
               node.size, ends or (None if shared else NOTHING)]
        for child in node.waiting:
            child[4] = node.first
        self.out += node.waiting
        if depth:
            above = self.open[-1]
            above.add(node.convs, node.first)
            above.leaves += leaves
            above.saved += node.saved
            above.children += not shared
        if shared:
            self.out.append(row)
        elif key[:-TURN] in self.skeleton:
            row[1] = key[:-TURN]
            self.out.append(row)
        else:
            above.waiting.append(row)


def walk_shards(paths: DataFrame, cuts: list[str]) -> DataFrame:
    """Finished nodes, and partial sums (with their ``key``) of the nodes on the way to ``cuts``."""
    skeleton = {"", *(cut[:n] for cut in cuts for n in range(TURN, len(cut) + 1, TURN))}
    shared = paths.sparkSession.sparkContext.broadcast((cuts, skeleton))

    @F.pandas_udf("int")
    def shard(path: pd.Series) -> pd.Series:
        return path.map(lambda p: bisect_right(shared.value[0], p))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk(shared.value[1])
        give = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NODES.types)], schema=NODES)
        seen = False
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                seen = True
                walk.visit(*row)
                if len(walk.out) >= BATCH:
                    yield give(walk.out)
                    walk.out = []
        while seen and walk.open:
            walk.close()
        if walk.out:
            yield give(walk.out)

    dealt = paths.withColumn("shard", shard("path")).repartition("shard").sortWithinPartitions("path", "ids_from")
    return dealt.select("path", "sizes", "ids", "n", "first").mapInArrow(run, (
        "key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved long, size long, ends_sha256 string"))


def finished_skeleton(nodes: DataFrame) -> DataFrame:
    """The skeleton's nodes from their partial sums; what counts once for a node is added here, for all nodes above too."""
    total = nodes.where("key is not null").groupBy("key", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.max("ends_sha256").alias("ends_sha256"))
    above = F.expr(f"substring(key, 1, {TURN} * (depth - 1))")
    below = total.where("depth > 0").groupBy(above.alias("key")).agg(F.count("*").alias("below"))
    total = total.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0)))
    once = total.select(F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("up"), "key", "size", "n_children").groupBy(
        F.expr(f"substring(key, 1, {TURN} * up)").alias("key")).agg(
        F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum("size").alias("sizes"))
    return total.join(once, "key").select(
        "key", F.when(F.col("depth") > 0, above).alias("parent_key"), "conv_id", "depth", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"), (F.col("saved") - F.col("sizes")).alias("saved"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, from the empty one down.

    ``turns`` has ``conv_id`` (an integer), ``position``, ``role`` and
    ``text``; other columns are ignored.  Turns are equal if role and text are;
    null counts as empty.  Turns at the same position follow one another in a
    fixed order.  A row without a position only says that the conversation
    exists, a row without ``conv_id`` is left out, and without conversations
    there are no nodes.

    A node is named by its smallest conversation ``conv_id`` and its ``depth``
    in turns.  ``parent_conv_id`` names the node above, ``n_convs`` counts the
    conversations that begin so, ``n_children`` the nodes right below,
    ``n_leaves`` those below without children (itself, if it has none).
    ``saved_bytes`` is the text that need not be stored or read again in this
    node and those below if each turn is kept once a node.  ``ends_sha256`` is
    a digest of the sorted ids of the conversations that end here.

    A task keeps the path of one conversation (32 bytes a turn) and the
    children of the nodes on it.
    """
    spark = turns.sparkSession
    paths = materialize(distinct_paths(turns), "conversation-paths")
    nodes = materialize(walk_shards(paths, splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions")))), "trie-nodes")
    skeleton = materialize(finished_skeleton(nodes), "trie-skeleton")
    # At most SPLITTER_TURNS nodes for each shard.
    names = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named")))
    columns = ["parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    every = nodes.where("key is null").select(columns).unionByName(
        skeleton.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return every.join(names, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_bytes"), "ends_sha256")
