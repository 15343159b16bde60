"""The prefix trie of a table of conversations: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node.  A node is named by a running
digest over its turns, so equal openings meet wherever they are stored.

Nodes that many different conversations pass through form the top of the
trie, which is small.  Below it hang branches that fit in memory; each is
handled whole by one task.  There a minimal perfect hash gives the branch's
digests consecutive slots, and the stored digest confirms each slot.  Counts are
scattered into flat arrays by slot, and added up through the slots of the
parents from the deepest turns to the first.  The branches' totals then enter
the top in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.llm.scratch import written
from clockwatch.llm.texts import WORD_PATTERN

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
NO_ID = -1
MIXER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio: spreads a number over all bits
# Turns of the different conversations below a node of the top, and turns that a task handles at once.
BRANCH_TURNS = 1_000_000

PATH_SCHEMA = "last binary, prefixes binary, words binary, n_convs bigint, conv_id bigint, ends_sha256 string"
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ", ".join(f"{name} bigint" for name in NODE_COLUMNS) + ", ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


class SlotTable:
    """A minimal perfect hash of distinct digests: each has its own slot from 0 to their number less one.

    On every level a digest that meets no other takes its place, and the rest
    go on to the next.  A digest that isn't in the table has slot -1.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        left, used = digests, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = np.cumsum(alone) - 1 + used
            placed = alone[places]
            self.digests[slots[places[placed]]] = left[placed]
            self.levels.append((alone, slots))
            left, used = left[~placed], used + int(alone.sum())

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)) * MIXER
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            places = self._places(digests[open_], level, len(alone))
            hit = alone[places]
            found[open_[hit]] = slots[places[hit]]
            open_ = open_[~hit]
        held = found >= 0
        held[held] = (self.digests[found[held]] == digests[held]).all(axis=1)
        return np.where(held, found, -1)


def as_numbers(digests: bytes) -> np.ndarray:
    """Digests as rows of two 64-bit numbers."""
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def add_up(values: np.ndarray, parents: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Each node's value and those of all nodes below it."""
    total = values.copy()
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        inner = level[parents[level] >= 0]
        np.add.at(total, parents[inner], total[inner])
    return total


def different_conversations(turns: DataFrame, ids: DataFrame | None, names: tuple[str, str, str, str]) -> DataFrame:
    """One row per different conversation: its prefixes' digests, its turns' words, and who holds it."""
    id_col, turn_col, role_col, text_col = names
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    conv_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("conv_id")
    rows = turns.select(conv_id, F.struct(
        F.col(turn_col).cast("bigint").alias("turn"),
        F.unhex(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("words"),
    ).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(conv_id), allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch["turns"].to_pylist():
                digests = [ROOT]
                for turn in turns:
                    digests.append(hashlib.sha256(digests[-1] + turn["digest"]).digest()[:DIGEST_BYTES])
                paths.append(b"".join(digests))
                words.append(np.array([0] + [turn["words"] for turn in turns], np.int64).tobytes())
            last = [path[-DIGEST_BYTES:] for path in paths]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(values, pa.binary()) for values in (last, paths, words))],
                ["conv_id", "last", "prefixes", "words"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal conversations follow each other, so a large group of copies streams through."""
        row, ends = None, None
        for batch in batches:
            done = []
            for conv_id, last, path, words in zip(*(column.to_pylist() for column in batch.columns)):
                if row and row[0] == last:
                    ends.update(b",%d" % conv_id)
                    row[3] += 1
                else:
                    if row:
                        done.append([*row, ends.hexdigest()])
                    row, ends = [last, path, words, 1, conv_id], hashlib.sha256(b"%d" % conv_id)
            if done:
                yield batch_of(done)
        if row:
            yield batch_of([[*row, ends.hexdigest()]])

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        types = [pa.binary()] * 3 + [pa.int64()] * 2 + [pa.string()]
        names = [part.split()[0] for part in PATH_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    return (
        gathered.mapInArrow(prefixes, "conv_id bigint, last binary, prefixes binary, words binary")
        .repartition("last").sortWithinPartitions("last", "conv_id").mapInArrow(merged, PATH_SCHEMA)
    )


class Branches:
    """The nodes of some whole branches, in flat arrays by slot."""

    def __init__(self, rows: list[dict]) -> None:
        """Each row has ``prefixes`` from the parent of its first node on, with ``words`` and ``depth`` to match."""
        sizes = np.array([len(row["words"]) // 8 for row in rows])
        entries = as_numbers(b"".join(row["prefixes"][DIGEST_BYTES:] for row in rows))
        above = as_numbers(b"".join(row["prefixes"][:-DIGEST_BYTES] for row in rows))
        order = np.lexsort(entries.T)
        new = np.ones(len(entries), bool)
        new[1:] = (np.diff(entries[order].view(np.int64), axis=0) != 0).any(axis=1)
        table = SlotTable(entries[order][new])
        slots, n = table.slots(entries), int(new.sum())
        first = np.cumsum(sizes) - sizes
        self.depths, self.words, self.parents = np.zeros((3, n), np.int64)
        self.depths[slots] = np.arange(len(entries)) - np.repeat(first - [row["depth"] for row in rows], sizes)
        self.words[slots] = np.frombuffer(b"".join(row["words"] for row in rows), np.int64)
        self.parents[slots] = table.slots(above)
        self.above = np.zeros((n, 2), np.uint64)
        self.above[slots] = above
        self.n_convs, self.conv_ids = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        np.add.at(self.n_convs, slots, np.repeat([row["n_convs"] for row in rows], sizes))
        np.minimum.at(self.conv_ids, slots, np.repeat([row["conv_id"] for row in rows], sizes))
        self.ends = [NO_ENDS] * n
        for row, slot in zip(rows, slots[first + sizes - 1].tolist()):
            self.ends[slot] = row["ends_sha256"] or NO_ENDS
        self.digests = table.digests

    def nodes(self, parent_ids: dict[bytes, int], below: dict[bytes, tuple[int, int, int]]) -> list[np.ndarray]:
        """The columns of ``NODE_COLUMNS``.

        ``parent_ids`` has the conversations of parents outside, ``below`` the children,
        leaves and saved tokens of branches that hang from a node.
        """
        inner = self.parents >= 0
        children = np.bincount(self.parents[inner], minlength=len(self.parents))
        leaves, saved = np.zeros_like(children), (self.n_convs - 1) * self.words
        if below:
            for slot, digest in enumerate(map(bytes, self.digests)):
                more = below.get(digest, (0, 0, 0))
                children[slot] += more[0]
                leaves[slot] += more[1]
                saved[slot] += more[2]
        leaves[children == 0] = 1
        parent_conv = np.where(inner, self.conv_ids[self.parents], 0).tolist()
        for slot in np.flatnonzero(~inner).tolist():
            parent_conv[slot] = parent_ids.get(bytes(self.above[slot]))
        return [
            self.conv_ids, self.depths, parent_conv, self.n_convs, children,
            add_up(leaves, self.parents, self.depths), add_up(saved, self.parents, self.depths),
        ]


def prefix_trie(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", branch_turns: int = BRANCH_TURNS,
) -> DataFrame:
    """One row per node of the trie over all conversations, the root without turns included.

    ``conv_id`` is the node's smallest conversation, ``depth`` its number of turns,
    ``parent_conv_id`` the smallest conversation of its parent (null at the root).
    ``n_convs`` counts the conversations that start with it, ``n_children`` and
    ``n_leaves`` its children and the childless nodes below it, itself included.
    ``saved_tokens`` adds up, over the node and all below it, the words of the last
    turn times the conversations less one.  ``ends_sha256`` is the digest of the
    ascending, comma-joined ids of the conversations that end there.

    Turns are taken in ascending ``turn_col``, null first, ties by content.  Null
    roles and texts are empty; rows without an id form the conversation -1.
    Conversations that only occur in ``ids`` end at the root.  Without any
    conversation there are no nodes.  Other columns are not used.
    """
    spark = turns.sparkSession
    paths = written(different_conversations(turns, ids, (id_col, turn_col, role_col, text_col)), "conversation-paths")

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, turns = [], []
            for path in batch["prefixes"].to_pylist():
                n = len(path) // DIGEST_BYTES
                digests += [path[i : i + DIGEST_BYTES] for i in range(0, len(path), DIGEST_BYTES)]
                turns += [n] * n
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(turns, pa.int64())], ["digest", "n"])

    heavy = paths.select("prefixes").mapInArrow(weights, "digest binary, n bigint").groupBy("digest").agg(
        F.sum("n").alias("n")
    ).where(F.col("n") > branch_turns).select("digest")
    # Few nodes can have that many turns below them, whatever the size of the table.
    top = spark.sparkContext.broadcast({ROOT} | {bytes(row.digest) for row in heavy.collect()})

    def depth_below_top(path: bytes) -> int:
        """Number of a path's nodes in the top; a node is never heavier than its parent."""
        n = len(path) // DIGEST_BYTES
        return next((d for d in range(n) if path[d * DIGEST_BYTES : (d + 1) * DIGEST_BYTES] not in top.value), n)

    def top_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                path, n = row["prefixes"], depth_below_top(row["prefixes"])
                words = np.frombuffer(row["words"], np.int64)[:n].tolist()
                for d in range(n):
                    at = d * DIGEST_BYTES
                    ends = row["ends_sha256"] if at + DIGEST_BYTES == len(path) else None
                    rows.append((
                        path[at : at + DIGEST_BYTES], path[at - DIGEST_BYTES : at], d, words[d], row["n_convs"],
                        row["conv_id"], ends,
                    ))
            types = [pa.binary()] * 2 + [pa.int64()] * 4 + [pa.string()]
            names = ["digest", "parent", "depth", "words", "n_convs", "conv_id", "ends_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    known = paths.mapInArrow(
        top_nodes, "digest binary, parent binary, depth bigint, words bigint, n_convs bigint, conv_id bigint,"
        " ends_sha256 string"
    ).groupBy("digest").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
    ).collect()
    if not known:
        return spark.createDataFrame([], NODE_SCHEMA)
    top_ids = spark.sparkContext.broadcast({bytes(row.digest): row.conv_id for row in known})

    def below_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                path, n = row["prefixes"], depth_below_top(row["prefixes"])
                if n * DIGEST_BYTES < len(path):
                    at = n * DIGEST_BYTES
                    rows.append((path[at : at + DIGEST_BYTES], n, path[at - DIGEST_BYTES :], row["words"][8 * n :],
                                 row["n_convs"], row["conv_id"], row["ends_sha256"]))
            if rows:
                types = [pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string()]
                names = ["branch", "depth", "prefixes", "words", "n_convs", "conv_id", "ends_sha256"]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    def branch_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > branch_turns and row["branch"] != rows[-1]["branch"]:
                    yield nodes_of(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["words"]) // 8
        if rows:
            yield nodes_of(rows)

    def nodes_of(rows: list[dict]) -> pa.RecordBatch:
        branches = Branches(rows)
        outside = [None if p >= 0 else bytes(a) for p, a in zip(branches.parents.tolist(), branches.above)]
        return pa.RecordBatch.from_arrays([
            *(pa.array(values, pa.int64()) for values in branches.nodes(top_ids.value, {})),
            pa.array(branches.ends, pa.string()), pa.array(outside, pa.binary()),
        ], [*NODE_COLUMNS, "ends_sha256", "hangs_from"])

    lower = written(
        paths.mapInArrow(
            below_top, "branch binary, depth bigint, prefixes binary, words binary, n_convs bigint, conv_id bigint,"
            " ends_sha256 string"
        ).repartition("branch").sortWithinPartitions("branch").mapInArrow(branch_nodes, NODE_SCHEMA + ", hangs_from binary"),
        "trie-branches",
    )
    hanging = lower.where("hangs_from IS NOT NULL").groupBy("hangs_from").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    ).collect()
    upper = Branches([
        {**row.asDict(), "prefixes": bytes(row.parent or b"\xff" * DIGEST_BYTES) + bytes(row.digest),
         "words": np.int64(row.words).tobytes()} for row in known
    ])
    columns = upper.nodes({}, {bytes(row.hangs_from): (row.n, row.leaves, row.saved) for row in hanging})
    rows = zip(*(np.array(values, object).tolist() for values in columns), upper.ends)
    return lower.drop("hangs_from").unionByName(spark.createDataFrame([*rows], NODE_SCHEMA))
