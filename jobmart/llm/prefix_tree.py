"""The prefix tree of a set of conversations: where they share their first turns and where they part.

A trainer that computes shared turns once needs this tree.  Conversations are sorted by their
turns, so those with a common start are neighbours, and the number of turns that neighbours
share is an edge between them.  Joining neighbours along the edges in descending order, with
union-find, creates each branching node when its subtree is complete.

Each task does this for one range of the sorted conversations.  Only the nodes above a range's
first and last conversation may go on in another range.  These few are joined across ranges at
the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import materialize
from jobmart.operators.lookup import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
IDS_AT_ONCE = 65_536
NO_IDS = hashlib.sha256(b"").hexdigest()
NODES = ("node binary, above binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string")


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its turns by number: null numbers first, then by role and text.

    A null role or text becomes empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))


class Forest:
    """The nodes above a sorted list of different conversations.

    ``rows`` have ``path`` (a digest per turn, put together), ``words`` per turn, and ``conv_id``,
    ``n`` and ``ends`` of the conversations that end there.
    """

    def __init__(self, rows: list[dict]):
        self.rows, self.nodes = rows, []
        self.joined: list[int] = []
        tops = [self._node(i, len(row["path"]) // DIGEST, row["n"], row["conv_id"], row["ends"])
                for i, row in enumerate(rows)]
        shared = [self._shared(a["path"], b["path"]) for a, b in zip(rows, rows[1:])]
        # One conversation is the end of its group on either side; a group's node lies at both ends.
        left, right = list(range(len(rows))), list(range(len(rows)))
        for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
            first, last = left[i], right[i + 1]
            top = self._join(self._raise(tops[first], shared[i]), self._raise(tops[last], shared[i]))
            right[first], left[last] = last, first
            tops[first] = tops[last] = top
        if rows:
            self._raise(tops[0], 0)

    @staticmethod
    def _shared(a: bytes, b: bytes) -> int:
        low, high = 0, min(len(a), len(b)) // DIGEST
        while low < high:
            middle = (low + high + 1) // 2
            if a[:DIGEST * middle] == b[:DIGEST * middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _node(self, row: int, depth: int, n: int, conv_id: int | None, ends: str | None = None) -> int:
        self.nodes.append({"row": row, "depth": depth, "n_convs": n, "conv_id": conv_id, "ends_sha256": ends,
                           "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "parent": None,
                           "words": self.rows[row]["words"][depth - 1] if depth else 0,
                           "open": row in (0, len(self.rows) - 1)})
        self.joined.append(len(self.joined))
        return len(self.nodes) - 1

    def find(self, node: int) -> int:
        while self.joined[node] != node:
            self.joined[node] = node = self.joined[self.joined[node]]
        return node

    def _raise(self, at: int, depth: int) -> int:
        """The node above ``at`` at ``depth``; all nodes between are complete in this range."""
        while self.nodes[at]["depth"] > depth:
            node = self.nodes[at]
            node["parent"] = up = self._node(node["row"], node["depth"] - 1, node["n_convs"], node["conv_id"])
            above = self.nodes[up]
            above["open"] = node["open"]
            if not node["open"]:  # open nodes are added up when the ranges are joined
                complete(node)
                pass_up(node, above)
            at = up
        return at

    def _join(self, a: int, b: int) -> int:
        """Two parts of one node become one."""
        kept, gone = self.nodes[a], self.nodes[b]
        self.joined[b] = a
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            kept[name] += gone[name]
        kept["conv_id"] = least(kept["conv_id"], gone["conv_id"])
        kept["ends_sha256"] = kept["ends_sha256"] or gone["ends_sha256"]
        kept["open"] |= gone["open"]
        return a

    def _name(self, node: dict) -> bytes:
        return hashlib.md5(self.rows[node["row"]]["path"][:DIGEST * node["depth"]]).digest()

    def found(self) -> Iterator[dict]:
        """All nodes; open ones and those right below have names to be joined by."""
        for i, node in enumerate(self.nodes):
            if self.joined[i] != i:
                continue
            above = None if node["parent"] is None else self.nodes[self.find(node["parent"])]
            yield node | {"node": self._name(node) if node["open"] else None,
                          "above": self._name(above) if above and above["open"] else None,
                          "parent_conv_id": above["conv_id"] if above and not above["open"] else None}


def least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def complete(node: dict) -> None:
    """Add a node's own share once all its conversations are known."""
    node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
    node["n_leaves"] += not node["n_children"]


def pass_up(node: dict, above: dict) -> None:
    above["n_children"] += 1
    above["n_leaves"] += node["n_leaves"]
    above["saved_tokens"] += node["saved_tokens"]


def joined_ranges(parts: pa.Table) -> pa.Table:
    """Adds up the open nodes, deepest first; each has one row by now."""
    nodes = {node["node"]: node for node in parts.to_pylist()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        complete(node)
        if node["depth"]:
            pass_up(node, nodes[node["above"]])
    return pa.Table.from_pylist(list(nodes.values()), schema=parts.schema)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per different sequence of first turns, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns`` (``role`` and ``text`` each), in order.  Returns
    ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree: the words that need no second
    computation if shared turns are computed once.  ``ends_sha256`` is the SHA-256 of the ascending,
    comma-joined ids of the conversations that end at the node.

    A null list of turns is empty, a null role or text too.  Repeated ids count as conversations of
    their own; one without an id counts, but is never named.  No conversations give no nodes.
    Other columns are ignored.  One conversation's turns must fit into a row.
    """
    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("t")).select(
        "conv_id", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block"),
        F.unhex(F.array_join(F.transform("t", lambda t: F.md5(F.concat_ws(
            ":", F.length(t["role"]), t["role"], t["text"]))), "")).alias("path"),
        F.transform("t", lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("long")).alias("words"))
    # Ids are joined in blocks first, so that a very common conversation is spread over tasks.
    blocks = named.groupBy("path", "block").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    different = materialize(blocks.groupBy("path").agg(
        F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"),
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(
            F.when(F.col("ids") != "", F.struct("block", "ids")))), lambda b: b["ids"]), ","), 256).alias("ends")))

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        nodes = Forest(rows).found()
        while some := [node for _, node in zip(range(10_000), nodes)]:
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    arrow = pa.schema([(name, {"binary": pa.binary(), "string": pa.string()}.get(kind, pa.int64()))
                       for name, kind in (column.split() for column in NODES.split(", "))])
    nodes = materialize(different.repartitionByRange("path").sortWithinPartitions("path")
                        .mapInArrow(built, NODES))
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # A few rows per range, whatever the number of conversations.
    parts = nodes.filter("node is not null").groupBy("node").agg(
        *totals, *[F.max(c).alias(c) for c in ("above", "depth", "words", "ends_sha256", "parent_conv_id")],
        F.min("conv_id").alias("conv_id")).select(nodes.columns)
    across = materialize(parts.groupBy().applyInArrow(joined_ranges, NODES))
    above = across.select(F.col("node").alias("above"), F.col("conv_id").alias("named"))
    return nodes.filter("node is null").unionByName(across).join(bounded_broadcast(above), "above", "left") \
        .select("conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), "n_convs",
                "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
