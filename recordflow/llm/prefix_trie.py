"""Which conversations begin alike: a trie over the turns of all conversations.

A turn is known by an id of fixed width: a hash of its role and text, then the length of
the text.  A conversation's key is its ids in order, so conversations that begin with the
same turns have keys that begin with the same bytes.

Sorted keys are dealt in ranges over tasks.  A task builds adaptive radix trees over the
bytes of its keys, each up to TREE_TURNS turns, and turns them into nodes at the byte
depths where a turn ends.  A node belongs to two trees only if it lies on the path to a
tree's first or last key.  All other nodes are final at once.  The few on those paths are
added up over all trees, and where two neighbouring trees share a stretch of path,
``_shared`` takes away what both of them counted.

A sequence of turns that very many conversations consist of is split over tasks too: each
sorts a range of the conversation ids, and only joined text of ids meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import run_dir

WIDTH = 16  # bytes of a turn id, the last SIZE_BYTES of them for the length of its text
SIZE_BYTES = 4
TREE_TURNS = 100_000  # turns added to a tree before the next one begins
CHUNK_IDS = 50_000  # conversation ids joined to one text
SEARCHED, INDEXED = 16, 48  # most children of the two smaller node layouts

_RUNS = pa.schema([("key", pa.binary()), ("least", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())])
_NODES = pa.schema([
    *((name, pa.int64()) for name in ("tree", "slot", "parent_slot")),
    *((name, pa.binary()) for name in ("node", "parent", "first", "last")),
    *((name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends_sha256", pa.string())])
_NODES_SQL = ("tree long, slot long, parent_slot long, node binary, parent binary, first binary, last binary, depth long, conv_id long, "
              "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class Children:
    """Nodes by their first byte.  Few are searched for, more are found by an index of
    256 bytes, and the largest layout has a place for every byte."""

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        if len(self.nodes) <= SEARCHED:
            at = self.keys.find(byte)
            return self.nodes[at] if at >= 0 else None
        if self.keys:
            return self.nodes[self.keys[byte]] if self.keys[byte] < len(self.nodes) else None
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> None:
        if len(self.nodes) == SEARCHED:
            index = bytearray(b"\xff" * 256)
            for at, key in enumerate(self.keys):
                index[key] = at
            self.keys = index
        elif len(self.nodes) == INDEXED:
            self.nodes = [self.nodes[at] if at < INDEXED else None for at in self.keys]
            self.keys = bytearray()
        if len(self.nodes) < SEARCHED:
            self.keys.append(byte)
        elif self.keys:
            self.keys[byte] = len(self.nodes)
        else:
            self.nodes[byte] = node
            return
        self.nodes.append(node)

    def items(self) -> Iterator[tuple[int, Node]]:
        if len(self.nodes) <= SEARCHED:
            return zip(self.keys, self.nodes)
        if self.keys:
            return ((byte, self.nodes[at]) for byte, at in enumerate(self.keys) if at < len(self.nodes))
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class Node:
    """``path`` holds the bytes that all keys below share; ``end`` is what a key's end was given."""

    __slots__ = ("path", "children", "end")

    def __init__(self, path: bytes, children: Children | None = None, end: tuple | None = None):
        self.path, self.children, self.end = path, children or Children(), end

    def insert(self, key: bytes, end: tuple) -> None:
        node, at = self, 0
        while True:
            path = node.path
            same = len(path) if key.startswith(path, at) else len(commonprefix([path, key[at : at + len(path)]]))
            at += same
            if same < len(path):
                lower = Node(path[same + 1 :], node.children, node.end)
                node.path, node.children, node.end = path[:same], Children(), None
                node.children.add(path[same], lower)
            if at == len(key):
                node.end = end
                return
            below = node.children.get(key[at])
            if below is None:
                node.children.add(key[at], Node(key[at + 1 :], None, end))
                return
            node, at = below, at + 1

    def turns(self) -> Iterator[tuple[int, bytes, tuple | None]]:
        """Number of the parent (-1 for none), turn id and end of every node at a turn's
        end.  Nodes are numbered from 0 in the order given, parents first."""
        yield -1, b"", None if self.path else self.end
        count, stack = 1, [(self, b"", 0)]
        while stack:
            node, begun, above = stack.pop()
            begun += node.path
            whole = len(begun) // WIDTH * WIDTH
            ends_here = whole == len(begun)
            for at in range(0, whole, WIDTH):
                yield above, begun[at : at + WIDTH], node.end if ends_here and at + WIDTH == whole else None
                above, count = count, count + 1
            begun = begun[whole:]
            stack.extend((child, begun + bytes((byte,)), above) for byte, child in node.children.items())


def _size(turn: bytes) -> int:
    return int.from_bytes(turn[-SIZE_BYTES:], "big")


def _step(node: bytes, turn: bytes) -> bytes:
    """Name of the node that follows ``node`` by ``turn``; the root's name is empty."""
    return blake2b(node + turn, digest_size=WIDTH).digest()


def tree_nodes(tree: int, root: Node, first: bytes, last: bytes) -> list[tuple]:
    """Rows of _NODES for every node at a turn's end of the tree of keys from ``first`` to ``last``."""
    above, turn, ends = map(list, zip(*root.turns()))
    count = len(above)
    n, least = [e[0] if e else 0 for e in ends], [e[1] if e else None for e in ends]
    children, leaves, saved, depth = [0] * count, [0] * count, [0] * count, [0] * count
    for k in range(1, count):
        depth[k] = depth[above[k]] + 1
    for k in range(count - 1, -1, -1):
        leaves[k] = leaves[k] or 1
        saved[k] += (n[k] - 1) * _size(turn[k])
        up = above[k]
        if up >= 0:
            n[up] += n[k]
            least[up] = least[k] if least[up] is None else min(least[up], least[k])
            children[up] += 1
            leaves[up] += leaves[k]
            saved[up] += saved[k]
    shared: dict[int, bytes] = {}  # names of the nodes on the paths to the first and the last key
    for key in (first, last):
        at = next(k for k in range(count) if ends[k] and ends[k][3] == key)
        path = [at]
        while above[path[-1]] >= 0:
            path.append(above[path[-1]])
        for k in reversed(path):
            shared[k] = _step(shared[above[k]], turn[k]) if k else b""
    none = sha256().hexdigest()
    rows = []
    for k in range(count):
        up, open_ = above[k], k in shared
        rows.append((tree, k if open_ else None, up if up in shared else None, shared.get(k), shared[up] if open_ and k else None,
                     None if k else first, None if k else last, depth[k], least[k], least[up] if k and up not in shared else None,
                     n[k], children[k], leaves[k], saved[k], ends[k][2] if ends[k] else none))
    return rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for up to CHUNK_IDS conversations in a row with the same key."""
    last, ids = None, []

    def run() -> tuple:
        return last, ids[0], len(ids), ",".join(map(str, ids)).encode()

    for batch in batches:
        rows = []
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if ids and (key != last or len(ids) == CHUNK_IDS):
                rows.append(run())
                ids = []
            last = key
            ids.append(conv_id)
        if rows:
            yield _batch(rows, _RUNS)
    if ids:
        yield _batch([run()], _RUNS)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
    """Key, number of conversations, smallest id and hash of all ids, for each key."""
    last, n, least, hashed = None, 0, 0, sha256()
    for batch in batches:
        for key, first, more, ids in zip(*(batch[c].to_pylist() for c in ("key", "least", "n", "ids"))):
            if n and key == last:
                hashed.update(b",")
            else:
                if n:
                    yield last, n, least, hashed.hexdigest()
                last, n, least, hashed = key, 0, first, sha256()
            hashed.update(ids)
            n += more
    if n:
        yield last, n, least, hashed.hexdigest()


def _trees(batches: Iterator[pa.RecordBatch], tree_turns: int) -> Iterator[pa.RecordBatch]:
    tree = TaskContext.get().partitionId() << 32
    root, first, last, turns = None, None, None, 0
    for key, n, least, hashed in _distinct(batches):
        if root is None:
            root, first, turns = Node(b""), key, 0
        root.insert(key, (n, least, hashed, key))
        last, turns = key, turns + 1 + len(key) // WIDTH
        if turns >= tree_turns:
            yield _batch(tree_nodes(tree, root, first, last), _NODES)
            root, tree = None, tree + 1
    if root is not None:
        yield _batch(tree_nodes(tree, root, first, last), _NODES)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring trees both counted, as rows that correct the sums.

    ``before`` is the last key of one tree and ``first`` the first key of the next.
    """
    for batch in batches:
        rows = []
        for before, first in zip(batch["before"].to_pylist(), batch["first"].to_pylist()):
            turns = len(commonprefix([before, first])) // WIDTH
            node, path = b"", [(b"", 0)]
            for at in range(0, turns * WIDTH, WIDTH):
                node = _step(node, first[at : at + WIDTH])
                path.append((node, _size(first[at : at + WIDTH])))
            saved, not_a_leaf = 0, -int(len(before) == turns * WIDTH)
            for depth in range(turns, -1, -1):
                saved += path[depth][1]
                rows.append((path[depth][0], -int(depth < turns), not_a_leaf, saved))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 3))],
                                             ["node", "n_children", "n_leaves", "saved_tokens"])


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with ``turns``, an array of (role, text) in order of turn.

    ``turns`` has conv_id, turn, role and text.  A null turn comes first, equal ones are
    ordered by role and text.  Null roles and texts become empty.  Rows without conv_id
    belong to no conversation and are left out.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", *parts))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def prefix_nodes(conversations: DataFrame, tree_turns: int = TREE_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, with what its members share.

    ``conversations`` has conv_id and ``turns`` as from ``gather_turns``; null turns count as
    none, rows without conv_id are left out, and repeated rows are separate members.

    Returns one row per node, the root without turns included: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (characters that need no second
    reading if the members read each node of the subtree once), and ``ends_sha256`` (hash of
    the ids of members that end here, ascending and joined with commas).  An empty table
    has no nodes.
    """
    spark = conversations.sparkSession
    folder = run_dir(spark, "prefix_trie")

    def turn_id(turn: F.Column) -> F.Column:
        hashed = F.md5(F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))
        return F.concat(F.substring(hashed, 1, 2 * (WIDTH - SIZE_BYTES)), F.lpad(F.hex(F.length(turn["text"])), 2 * SIZE_BYTES, "0"))

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    key = F.coalesce(F.unhex(F.array_join(F.transform("turns", turn_id), "")), F.lit(b""))
    keys = written(conversations.where("conv_id is not null").select("conv_id", key.alias("key")), "keys")
    runs = written(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                   .mapInArrow(_joined_ids, "key binary, least long, n long, ids binary"), "runs")
    nodes = written(runs.repartitionByRange("key").sortWithinPartitions("key", "least")
                    .mapInArrow(lambda x: _trees(x, tree_turns), _NODES_SQL), "nodes")

    paths = nodes.where("slot is not null")
    trees = (nodes.where("first is not null")  # one row per tree
             .select("first", F.lag("last").over(Window.orderBy("first")).alias("before")).where("before is not null"))
    corrections = trees.mapInArrow(_shared, "node binary, n_children long, n_leaves long, saved_tokens long")
    whole = written(
        paths.unionByName(corrections, allowMissingColumns=True).groupBy("node")
        .agg(*[F.max(c).alias(c) for c in ("parent", "depth")], F.min("conv_id").alias("conv_id"),
             *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
             # only one tree holds the conversations that end at a node
             F.coalesce(F.max(F.when(F.col("ends_sha256") != sha256().hexdigest(), F.col("ends_sha256"))),
                        F.lit(sha256().hexdigest())).alias("ends_sha256")), "paths")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    least = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = (paths.select("tree", F.col("slot").alias("parent_slot"), F.col("node").alias("parent")).join(least, "parent")
             .drop("parent"))
    inner = nodes.where("slot is null")
    return (inner.where("parent_slot is null").select(columns)
            .union(inner.where("parent_slot is not null").drop("parent_conv_id").join(below, ["tree", "parent_slot"]).select(columns))
            .union(whole.join(least, "parent", "left").select(columns)))
