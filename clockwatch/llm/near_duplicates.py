"""Near duplicates by SimHash and BK-trees.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set.  Two fingerprints are linked if they differ in at
most ``radius`` bits, and linked texts form groups.

Each distinct fingerprint is compared once, whatever the number of its copies.
Cut into ``radius`` + 2 blocks, two linked fingerprints agree in at least two
blocks, so each pair of blocks deals the fingerprints into shards, and every
link lies within a shard.  A shard has a BK-tree: each child hangs under its
parent by its distance in bits, and a search only follows distances within the
radius of its own.  A shard reports links as stars, so a large group of near
copies gives as many rows as it has members.  Stars of different shards are
then joined into groups by repeated joins on small tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockwatch.llm.texts import utf8_values
from clockwatch.session import checkpoint_dir

HASH_SEED = 42
SEARCHED_AT_ONCE = 1 << 17
SHARD_ROWS = 1 << 18


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text; ASCII letters count as lower case, no words give 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer; null is the empty text."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [simhash(value, shingle_words) for value in utf8_values(texts)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return hashed(text)


class BKForest:
    """One BK-tree per shard, built and searched level by level for all shards at once."""

    def __init__(self, values: np.ndarray, shards: np.ndarray) -> None:
        """``values`` are distinct within a shard; each shard's first value is its root."""
        self.values = values
        _, first, place = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = first[place]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left = np.flatnonzero(self.roots != np.arange(len(values)))
        parent = self.roots[left]
        while len(left):
            # A node's children differ in distance, so node and distance name a child.
            edges = parent * 65 + np.bitwise_count(values[left] ^ values[parent])
            names, first, place = np.unique(edges, return_index=True, return_inverse=True)
            children = left[first]
            self.levels.append((names, children))
            parent = children[place]
            left, parent = left[parent != left], parent[parent != left]

    def neighbours(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose values lie within ``radius`` bits, in bounded portions."""
        n = len(self.values)
        open_ = [(0, np.arange(n), self.roots)]
        while open_:
            level, query, node = open_.pop()
            if len(query) > SEARCHED_AT_ONCE:
                half = len(query) // 2
                open_ += [(level, query[:half], node[:half]), (level, query[half:], node[half:])]
                continue
            apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (apart <= radius) & (query != node)
            yield query[near], node[near]
            if level == len(self.levels):
                continue
            names, children = self.levels[level]
            found = []
            for step in range(-radius, radius + 1):
                edge = node * 65 + apart + step
                at = np.minimum(np.searchsorted(names, edge), len(names) - 1)
                there = (names[at] == edge) & (apart + step > 0) & (apart + step <= 64)
                found.append((query[there], children[at[there]]))
            query, node = (np.concatenate(side) for side in zip(*found))
            if len(query):
                open_.append((level + 1, query, node))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same label, the smallest position of their group."""
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, higher := labels[labels]):
            labels[:] = higher


def shard_stars(values: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within shards, as each linked value and the centre of its group in the shard."""
    forest, labels = BKForest(values, shards), np.arange(len(values))
    for a, b in forest.neighbours(radius):
        join_labels(labels, a, b)
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return values[linked], values[labels[linked]]


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` between distinct fingerprints that connect everything within ``radius``."""
    bounds = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        for low, high in zip(bounds, bounds[1:])
    ]
    shards = F.array(*[
        F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(blocks, 2))
    ])

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            a, b = shard_stars(values, rows["shard"].to_numpy(), radius)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        # Rows come sorted by shard: work off whole shards as soon as there are enough rows.
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SHARD_ROWS:
                rows = pa.Table.from_batches(waiting)
                last = int(np.searchsorted(rows["shard"].to_numpy(), rows["shard"][-1].as_py()))
                if last:
                    yield found(rows.slice(0, last))
                waiting = rows.slice(last).combine_chunks().to_batches()
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    dealt = distinct.select("fingerprint", F.explode(shards).alias("shard"))
    return dealt.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(
        stars, "a bigint, b bigint"
    )


def groups(edges: DataFrame) -> DataFrame:
    """Connected components of edges ``(a, b)``: each node and the smallest node it reaches.

    Every round points each node's neighbours at its smallest neighbour, first
    the larger ones and then the smaller ones, until nothing changes.  Rounds
    are checkpointed, so a lost executor costs one round at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def digest(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.checkpoint()
    state = digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (
            edges.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        before, state = state, digest(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def grouped_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Each row's ``id`` and ``fingerprint``, and each fingerprint's ``root``, the name of its group."""
    checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    found = groups(links(distinct, radius))
    return hashed, distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id in the document's group, its own if it
    is alone.  Null texts count as empty; texts without words have fingerprint
    zero and are linked like any other.  Null ids never name a group.
    """
    hashed, rooted = grouped_fingerprints(docs, id_col, text_col, shingle_words, radius)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.select("fingerprint", "root").join(named, "root"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def representatives(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the smallest id, null last.

    Unrelated texts that share an id are told apart and both stay.  Of repeated
    rows one stays.
    """
    hashed, rooted = grouped_fingerprints(docs, id_col, text_col, shingle_words, radius)
    first = rooted.groupBy("root").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint")).alias("first")
    ).select("first.first_id", F.col("first.fingerprint").alias("first_fingerprint")).checkpoint()
    shared = hashed.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("shared")).where("shared OR id IS NULL")
    wanted = first.select("first_id").distinct().join(
        shared.select(F.col("id").alias("shared_id"), F.lit(True).alias("shared")),
        F.col("first_id").eqNullSafe(F.col("shared_id")), "left",
    ).select("first_id", F.coalesce("shared", F.lit(False)).alias("shared"))
    # Rows travel as one column, so their names can't meet those used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    kept = rows.join(wanted, F.col("id").eqNullSafe(F.col("first_id"))).select("row", "id", "shared")
    # Only where rows share an id does the text have to be looked at again.
    told_apart = kept.where("shared").withColumn(
        "fingerprint", fingerprints(F.col("row")[text_col], shingle_words)
    ).join(
        first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("fingerprint") == F.col("first_fingerprint")), "left_semi"
    ).dropDuplicates(["id", "fingerprint"])
    return kept.where("NOT shared").select("row").unionByName(told_apart.select("row")).select("row.*")
