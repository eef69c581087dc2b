"""Which conversations begin alike: a trie over turns.

Every distinct turn (role and text) gets an id of fixed width, so a
conversation is a string of bytes and equal beginnings are equal bytes.  These
strings are sorted over the cluster, and each task builds an adaptive radix
tree over its range of them.  The tree branches on single bytes; only depths
at which a turn ends are nodes of the result.

A subtree can go on in the ranges before and after.  That can only concern the
beginnings of a range's first and last string, so a task leaves those few
nodes open, and they are added up afterwards.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.common import small_side
from llm.common import stored

#: Bytes of a turn's id: enough that no two turns of any corpus share one.
WIDTH = 16
#: Different conversations in one task's tree.
TREE_KEYS = 50_000
#: Ids of equal conversations that are joined into one piece of text.
PIECE_IDS = 20_000
OUT_ROWS = 20_000


class Node:
    """A radix tree node: the bytes below its branching byte, a value if a key
    ends there, and its children in one of three layouts.

    Up to 16 children are a sorted list with their bytes beside it, up to 48 a
    list with a table of places, and more a table of 256 children."""

    __slots__ = ("prefix", "value", "index", "kids")

    def __init__(self, prefix: bytes = b"", value: tuple | None = None):
        self.prefix, self.value, self.index, self.kids = prefix, value, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.kids) == 256:
            return self.kids[byte]
        place = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        return self.kids[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace a child, moving to the next layout when this one is full."""
        if len(self.kids) == 256:
            self.kids[byte] = node
        elif len(self.index) == 256:
            if self.index[byte]:
                self.kids[self.index[byte] - 1] = node
            elif len(self.kids) < 48:
                self.kids.append(node)
                self.index[byte] = len(self.kids)
            else:
                self.kids = [self.kids[place - 1] if place else None for place in self.index]
                self.kids[byte], self.index = node, bytearray()
        elif (place := self.index.find(byte)) >= 0:
            self.kids[place] = node
        elif len(self.kids) < 16:
            place = sum(b < byte for b in self.index)
            self.index.insert(place, byte)
            self.kids.insert(place, node)
        else:
            table = bytearray(256)
            for place, b in enumerate(self.index):
                table[b] = place + 1
            self.index = table
            self.put(byte, node)

    def children(self):
        return (kid for kid in self.kids if kid is not None)


def shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value: tuple) -> None:
    """Put ``value`` at ``key``, splitting a compressed path where the key leaves it."""
    above, node, at = None, root, 0
    while True:
        rest = key[at:at + len(node.prefix)]
        if rest != node.prefix:
            cut = shared(rest, node.prefix)
            fork = Node(node.prefix[:cut])
            fork.put(node.prefix[cut], node)
            node.prefix = node.prefix[cut + 1:]
            above.put(key[at - 1], fork)
            node = fork
        at += len(node.prefix)
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key[at + 1:], value))
            return
        above, node, at = node, below, at + 1


class _Sums:
    """What is known of the subtree below a place in the tree."""

    __slots__ = ("n", "conv", "saved", "leaves", "tops", "sample")

    def __init__(self):
        self.n, self.conv, self.saved, self.leaves, self.tops, self.sample = 0, None, 0, 0, [], None

    def take(self, n: int, conv: int, sample: tuple) -> None:
        self.n, self.conv = self.n + n, conv if self.conv is None else min(self.conv, conv)
        self.sample = sample

    def add(self, below: _Sums) -> None:
        self.take(below.n, below.conv, below.sample)
        self.saved += below.saved
        self.leaves += below.leaves
        if len(below.tops) > len(self.tops):
            self.tops, below.tops = below.tops, self.tops
        self.tops += below.tops


def node_rows(root: Node, first: bytes, last: bytes):
    """Rows for all turn-aligned places of the tree, children before parents.

    ``first`` and ``last`` are the smallest and largest key in it.  Nodes on the
    way to them stay open: they come with an id and sums without what other
    open nodes below them hold."""
    stack = [(root, 0, root.children(), _Sums())]
    while stack:
        node, start, kids, sums = stack[-1]
        end = start + len(node.prefix) + (node is not root)
        below = next(kids, None)
        if below is not None:
            stack.append((below, end, below.children(), _Sums()))
            continue
        stack.pop()
        if node.value is not None:
            sums.take(node.value[2], node.value[3], node.value)
        key, chars = sums.sample[:2]
        edge = max(shared(key, first), shared(key, last))
        # Byte depths at which turns end, deepest first; the root is the one at 0.
        for depth in range(end // WIDTH, start // WIDTH - (node is root), -1):
            ends = node.value[4] if node.value is not None and depth * WIDTH == end else None
            length = chars[depth - 1] if depth else 0
            if depth * WIDTH <= edge:
                me = hashlib.sha256(key[:depth * WIDTH]).digest()[:WIDTH]
                up = hashlib.sha256(key[:(depth - 1) * WIDTH]).digest()[:WIDTH] if depth else None
                for row in sums.tops:
                    yield (*row, None, None, me, None)
                yield (sums.conv, depth, sums.n, len(sums.tops), sums.leaves, sums.saved, ends, None, length, up, me)
                sums.tops, sums.leaves, sums.saved = [], 0, 0
            else:
                for row in sums.tops:
                    yield (*row, sums.conv, None, None, None)
                sums.leaves = sums.leaves or 1
                sums.saved += (sums.n - 1) * length
                sums.tops = [(sums.conv, depth, sums.n, len(sums.tops), sums.leaves, sums.saved, ends)]
        if stack:
            stack[-1][3].add(sums)


NODES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("ends", pa.binary()), ("parent_conv_id", pa.int64()), ("chars", pa.int64()),
                   ("up", pa.binary()), ("me", pa.binary())])
_NODES_DDL = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, parent_conv_id long, "
              "chars long, up binary, me binary")


PIECES = pa.schema([("key", pa.binary()), ("chars", pa.list_(pa.int32())), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])


def _in_batches(rows, schema: pa.Schema):
    """Tuples as record batches of up to OUT_ROWS rows."""
    rows = iter(rows)
    while part := list(islice(rows, OUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)


def _joined(batches):
    """The ids of equal conversations, which arrive sorted, joined into pieces."""
    key, chars, ids = None, None, []
    for batch in batches:
        for k, c, i in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if ids and (k != key or len(ids) == PIECE_IDS):
                yield key, chars, ids[0], len(ids), ",".join(map(str, ids))
                ids = []
            key, chars = k, c
            ids.append(i)
    if ids:
        yield key, chars, ids[0], len(ids), ",".join(map(str, ids))


def _tree(batches):
    """The nodes of one range of sorted keys."""
    root, first, key, value, digest = Node(), None, None, None, None
    for batch in batches:
        for k, chars, conv, n, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if k == key:
                digest.update(b",")
                digest.update(ids.encode())
                value = (key, value[1], value[2] + n, value[3])
                continue
            if key is not None:
                insert(root, key, (*value, digest.digest()))
            first = k if first is None else first
            key, value, digest = k, (k, chars, n, conv), hashlib.sha256(ids.encode())
    if key is not None:
        insert(root, key, (*value, digest.digest()))
        yield from _in_batches(node_rows(root, first, key), NODES)


def _close(batches):
    """Add up the open nodes, deepest first.  There are at most two for each task
    and depth."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    conv, below = {r["me"]: r["conv_id"] for r in rows}, {}
    for r in rows:
        children, leaves, saved = below.pop(r["me"], (0, 0, 0))
        r["n_children"] += children
        r["n_leaves"] = r["n_leaves"] + leaves or 1
        r["saved_tokens"] += saved + (r["n_convs"] - 1) * r["chars"]
        if r["up"] is not None:
            r["parent_conv_id"] = conv[r["up"]]
            children, leaves, saved = below.get(r["up"], (0, 0, 0))
            below[r["up"]] = (children + 1, leaves + r["n_leaves"], saved + r["saved_tokens"])
    yield from _in_batches((tuple(r[name] for name in NODES.names) for r in rows), NODES)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id,
    turn, role, text), from the empty one at depth 0 to whole conversations.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id``
    that of the beginning one turn shorter, ``n_convs`` how many begin so,
    ``n_children`` how many ways they go on and ``n_leaves`` how many of the
    longest beginnings lie below.  ``saved_tokens`` counts the characters that
    need not be stored or read again when common beginnings are shared, here
    and below.  ``ends_sha256`` digests the ids of the conversations that end
    here, in order and joined by commas.

    Turns are ordered by ``turn``, null first, then by role and text; each row
    is a turn, also a repeated one.  A null role or text counts as empty; rows
    without a conv_id take no part; other columns are ignored.  ``conversations``
    may name further conv_ids, which have no turns if ``turns`` holds none for
    them.  Without conversations there is no row, not even a root."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ident = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    # The start of the text orders turns with equal numbers, the id those that even start alike.
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 64).alias("head"), ident.alias("id"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = (rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select(F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.chars").alias("chars"), "conv_id"))
    pieces = stored(stored(whole, "conversations").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                    .mapInArrow(lambda batches: _in_batches(_joined(batches), PIECES), "key binary, chars array<int>, first long, n long, ids string"), "sequences")
    parts = max(1, -(-pieces.count() // TREE_KEYS))
    nodes = stored(pieces.repartitionByRange(parts, "key").sortWithinPartitions("key", "first").mapInArrow(_tree, _NODES_DDL), "nodes")
    merged = nodes.filter("me IS NOT NULL").groupBy("me").agg(
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.min("conv_id").alias("conv_id"),
        *(F.max(c).alias(c) for c in ("depth", "ends", "parent_conv_id", "chars", "up")))
    closed = stored(merged.repartition(1).sortWithinPartitions(F.desc("depth")).select(*NODES.names).mapInArrow(_close, _NODES_DDL), "open_nodes")
    parent = small_side(closed.select(F.col("me").alias("up"), F.col("conv_id").alias("open_parent")))
    rest = nodes.filter("me IS NULL AND up IS NULL").withColumn("open_parent", F.col("parent_conv_id"))
    rest = rest.unionByName(nodes.filter("me IS NULL AND up IS NOT NULL").join(parent, "up"))
    rest = rest.withColumn("parent_conv_id", F.col("open_parent")).drop("open_parent")
    ends = F.coalesce(F.lower(F.hex("ends")), F.lit(hashlib.sha256(b"").hexdigest()))
    return rest.unionByName(closed).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends.alias("ends_sha256"))
