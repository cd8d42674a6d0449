"""The trie of conversation beginnings: which turns conversations share, and what that saves.

A conversation is a path of turn ids.  Containers hold the paths below a trie head, and start
with all paths below the root.  A container with too many paths bursts: its head moves down to
where its paths part, and each next turn id there heads a container of its own.  What remains
is dealt out to shards, sorted, and swept into nodes, one small container at a time.

Equal conversations are one path with a count from the start, so a conversation copied a
million times is held once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm.staging import sized, staged

#: Bytes of a turn id: twelve of a digest of role and text, four for the text's length.
TURN, LENGTH = 16, 4
NODE = "node_id string, parent_id string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def path_of(turns: Column) -> Column:
    """An array of turns (role, text) as the concatenation of their ids."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.sha2(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"), 256)
    turn = lambda t: F.concat(F.substring(digest(t), 1, 2 * (TURN - LENGTH)), F.lpad(F.hex(F.char_length(text(t))), 2 * LENGTH, "0"))
    return F.coalesce(F.unhex(F.array_join(F.transform(turns, turn), "")), F.lit(b""))


def node_id(path: Column, size: Column | None = None) -> Column:
    """The id of the node that a path, or its first ``size`` bytes, leads to."""
    return F.substring(F.sha2(path if size is None else F.substring(path, F.lit(1), size), 256), 1, 32)


def last_nodes(conversations: DataFrame) -> DataFrame:
    """(conv_id, node_id) of each conversation: the node where it ends."""
    return conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), node_id(path_of(F.col("turns"))).alias("node_id"))


def _shared_bytes(a: Column, b: Column) -> Column:
    """Bytes of the turn ids that two paths begin with alike."""
    turns = F.least(F.octet_length(a), F.octet_length(b)) / TURN
    at = lambda path, i: F.substring(path, i * TURN + 1, F.lit(TURN))
    alike = F.transform(F.sequence(F.lit(0), turns.cast("int")), lambda i: (i < turns) & (at(a, i) == at(b, i)))
    return ((F.array_position(alike, False) - 1) * TURN).cast("int")


def _burst(spark: SparkSession, paths: DataFrame, container: int) -> tuple[DataFrame, DataFrame | None]:
    """Paths with the length of their container's head, and the containers that burst.

    ``above`` lists, outermost first, where the containers around a head had burst.
    """
    held = paths.withColumns({"head": F.lit(0), "above": F.array().cast("array<int>")})
    settled, bursts = [], []
    while True:
        at = node_id(F.col("path"), F.col("head"))
        sizes = held.groupBy(at.alias("top")).agg(
            F.count("*").alias("held"), F.min("path").alias("least"), F.max("path").alias("most"),
            F.min("first_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.first("head").alias("from"), F.first("above").alias("outer"),
        ).where(F.col("held") > container)
        cut = _shared_bytes(F.col("least"), F.col("most"))
        big = staged(spark, sizes.withColumn("to", cut).select("top", "conv_id", "n_convs", "from", "to", "outer", F.substring("least", F.lit(1), F.col("to")).alias("path")), "burst-containers")
        if not big.limit(1).count():
            return reduce(DataFrame.unionByName, [*settled, held]), reduce(DataFrame.unionByName, bursts) if bursts else None
        bursts.append(big)
        split = held.withColumn("top", at).join(sized(big.select("top", "to")), "top", "left").drop("top")
        # A path that ends where its container parts is part of that node and needs no container.
        split = staged(spark, split.where("to IS NULL OR octet_length(path) > to"), "containers")
        settled.append(split.where("to IS NULL").drop("to"))
        held = split.where("to IS NOT NULL").select("path", "first_id", "n", (F.col("to") + TURN).alias("head"), F.array_append("above", F.col("to")).alias("above"))


def _text_length(path: bytes, depth: int) -> int:
    """Length of the text of a path's turn number ``depth``; 0 for the root."""
    return int.from_bytes(path[depth * TURN - LENGTH : depth * TURN], "big") if depth else 0


def _names(path: bytes, first: int, last: int) -> list[str]:
    """Ids of the nodes from depth ``first`` to ``last`` on a path."""
    digest, out = hashlib.sha256(path[: first * TURN]), []
    for depth in range(first, last + 1):
        out.append(digest.hexdigest()[:32])
        digest.update(path[depth * TURN : (depth + 1) * TURN])
    return out


class _Node:
    """A node while its container is swept."""

    def __init__(self, name: str, depth: int, length: int, parent: _Node | None):
        self.name, self.depth, self.length, self.parent = name, depth, length, parent
        self.first_id = self.members = self.children = self.leaves = self.saved = 0


def _container_nodes(rows: list[tuple[bytes, int, int]], head: int, above: list[int]) -> Iterator[tuple]:
    """The nodes of one container, from its sorted paths (path, smallest conversation, count).

    The first node is the head, ``head`` turns deep; ``above`` tells where containers around it
    had burst.
    """
    nodes: list[_Node] = []
    trail: list[_Node] = []  # nodes of the path before, from the head down
    before = b""
    for path, first_id, n in rows:
        turn = lambda p, depth: p[(depth - 1) * TURN : depth * TURN]
        depth, last = head, len(path) // TURN
        while depth < min(head + len(trail), last + 1) and (depth == head or turn(path, depth) == turn(before, depth)):
            depth += 1
        del trail[depth - head :]
        for d, name in enumerate(_names(path, depth, last), depth):
            trail.append(_Node(name, d, _text_length(path, d), trail[-1] if trail else None))
            trail[-1].first_id = first_id
            nodes.append(trail[-1])
        for node in trail:
            node.first_id = min(node.first_id, first_id)
            node.members += n
        before = path
    for node in reversed(nodes):  # children come after their parents
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.length
        if node.parent:
            node.parent.children += 1
            node.parent.leaves += node.leaves
            node.parent.saved += node.saved
    around = [hashlib.sha256(before[:size]).hexdigest()[:32] for size in above]
    for node in nodes:
        up, edge = node.parent, around if node.parent is None else []
        yield (node.name, up.name if up else (around or [None])[-1], node.first_id, node.depth, up.first_id if up else None,
               node.members, node.children, node.leaves, node.saved, edge)


NODES = f"{NODE}, around array<string>"
_ARROW = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}[x.split()[1]]) for x in NODES.split(", ")])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _swept(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Nodes of a shard's containers; the shard is sorted by path, so each container is one run."""
    held, top, out = [], None, []
    for batch in batches:
        for path, first_id, n, head, above in zip(*(batch.column(c).to_pylist() for c in ("path", "first_id", "n", "head", "above"))):
            if top is None or (path[:head], head) != (top[0], len(top[0])):
                if held:
                    out += _container_nodes(held, len(top[0]) // TURN, top[1])
                held, top = [], (path[:head], above)
            held.append((path, first_id, n))
            if len(out) >= rows:
                yield _batch(out)
                out = []
    if held:
        out += _container_nodes(held, len(top[0]) // TURN, top[1])
    if out:
        yield _batch(out)


def _burst_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes from a burst container's head down to where its paths part."""
    names = ("path", "from", "to", "conv_id", "n_convs", "parent_conv_id", "children", "leaves", "saved", "around")
    for batch in batches:
        out = []
        for path, first, last, conv_id, n, parent, children, leaves, saved, outer in zip(*(batch.column(c).to_pylist() for c in names)):
            first, last = first // TURN, last // TURN
            names = _names(path, first, last)
            for depth in range(last, first - 1, -1):
                saved += (n - 1) * _text_length(path, depth)
                above = names[depth - first - 1] if depth > first else (outer or [None])[-1]
                out.append((names[depth - first], above, conv_id, depth, conv_id if depth > first else parent, n, children, leaves, saved, []))
                children = 1
        if out:
            yield _batch(out)


def trie(spark: SparkSession, conversations: DataFrame, container: int = 256) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turns: array of role and text).

    A node is a distinct sequence of first turns; the root is the empty one.  Columns:
    ``node_id``, ``parent_id``, ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of the subtree with its top: characters that needn't be read again if each
    node's last text is read once for all its conversations.

    Null roles and texts are empty ones; null turns, as an empty array, end at the root.  Rows
    without conv_id are left out, repeated ones count each time, other columns are ignored.
    Without conversations there is no node.  ``container`` is how many different conversations
    a container holds before it bursts.
    """
    paths = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), path_of(F.col("turns")).alias("path"))
    paths = staged(spark, paths.groupBy("path").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n")), "conversation-paths")
    settled, bursts = _burst(spark, paths, container)
    shards = settled.repartition(node_id(F.col("path"), F.col("head"))).sortWithinPartitions("path")
    nodes = shards.mapInArrow(_swept, NODES)
    if bursts is None:
        return nodes.drop("around")
    nodes = staged(spark, nodes, "container-nodes")

    # What a burst node's subtree adds up to comes from the containers below it, however deep.
    around = F.transform("outer", lambda size: node_id(F.col("path"), size))
    turns = F.sequence((F.col("from") / TURN).cast("int"), (F.col("to") / TURN).cast("int"))
    length = lambda d: F.when(d > 0, F.conv(F.hex(F.substring("path", d * TURN - LENGTH + 1, F.lit(LENGTH))), 16, 10).cast("long")).otherwise(0)
    own = (F.col("n_convs") - 1) * F.aggregate(turns, F.lit(0).cast("long"), lambda total, d: total + length(d))
    bursts = staged(spark, bursts.withColumns({"around": around, "own": own, "cut_id": node_id(F.col("path"))}), "burst-nodes")
    below = nodes.where(F.size("around") > 0).select("around", "n_leaves", F.col("saved_tokens").alias("saved")).union(bursts.where(F.size("around") > 0).select("around", F.lit(0), "own"))
    below = below.select(F.posexplode("around").alias("k", "cut_id"), (F.col("k") == F.size("around") - 1).cast("long").alias("child"), "n_leaves", "saved")
    totals = below.groupBy("cut_id").agg(F.sum("child").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"))
    smallest = sized(bursts.select(F.col("cut_id").alias("parent_id"), F.col("conv_id").alias("above_id")))
    placed = bursts.join(totals, "cut_id").withColumn("parent_id", F.try_element_at("around", F.lit(-1))).join(smallest, "parent_id", "left")
    upper = placed.withColumnRenamed("above_id", "parent_conv_id").select("path", "from", "to", "conv_id", "n_convs", "parent_conv_id", "children", "leaves", "saved", "around").mapInArrow(_burst_nodes, NODES)
    columns = [x.split()[0] for x in NODE.split(", ")]
    heads = nodes.where(F.size("around") > 0).join(smallest, "parent_id", "left").withColumn("parent_conv_id", F.col("above_id"))
    return nodes.where(F.size("around") == 0).select(columns).union(heads.select(columns)).union(upper.select(columns))
