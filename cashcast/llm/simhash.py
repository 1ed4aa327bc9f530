"""Near-duplicate documents by SimHash fingerprints, linked and grouped.

A fingerprint has one bit for each bit of a 64-bit hash, set where more than half of the
text's word shingles set it.  Texts are ASCII lower-cased and cut at ASCII white space; a
text with fewer words than a shingle is one shingle, a text without words gets
fingerprint zero and is linked like any other.

Search: equal fingerprints are one node.  Each is cut into so few segments that two
fingerprints within the allowed distance have a segment that differs in one bit at most.
Two segments differ in one bit at most exactly if, for some bit, they are equal without
it, so every fingerprint is stored under each of its segments with each bit left out in
turn.  Nodes that share such a key are compared, and only links that join something new
within their key are passed on, so a family of thousands of near copies gives about as
many links as members.  Keys shared by more than ``most`` fingerprints are not compared:
their members meet at all points that are half the distance away, which grows with
their number alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import blocks, read_table, stored, whole_groups
from cashcast.llm.components import connected

BITS = 64


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of one UTF-8 text, with XXH64 (seed 42) as the shingles' hash."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, h = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    if len(words) <= shingle:
        return h(joined, 42)
    stops = (ends[shingle - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    hashes = np.fromiter((h(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(stops))
    set_bits = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), 1 << 16):  # memory for long texts stays bounded
        set_bits += np.unpackbits(hashes[a:a + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long) of every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            values = np.array([fingerprint(t.as_py(), shingle) for t in b.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {id_type}, fp long")


def segment_keys(distance: int) -> list[tuple[int, int]]:
    """(segment mask without one bit, number of the key) for each bit of each segment.

    With ``distance // 2 + 1`` segments, one of them differs in one bit at most.
    """
    n = distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a), bit) for a, b in zip(edges, edges[1:]) for bit in range(a, b)]
    return [(mask & ~(1 << bit), bit) for mask, bit in masks]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _spanning(fp: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` that join the fingerprints of one key as far as they can be joined."""
    left, links = fp, []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found = left[near]
                links += [(one, x) for x in found]
                front += list(found)
                left = left[~near]
    return links


def links(nodes: DataFrame, distance: int = 4, most: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` of ``nodes`` within ``distance`` bits.

    Every chain of fingerprints within the distance is a chain of these links, and every
    link is within the distance, which is an even number.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    variants = nodes.select("fp", F.explode(F.array(*(
        F.xxhash64(F.lit(bit), F.col("fp").bitwiseAND(F.lit(_signed(mask)))) for mask, bit in segment_keys(distance)
    ))).alias("key"))
    large = stored(variants.groupBy("key").count().where(F.col("count") > most).select("key"), "simhash-large-keys")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, fp = table["key"].to_numpy(), table["fp"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
            several = np.flatnonzero(np.diff(cuts) > 1)
            found = [x for i in several for x in _spanning(fp[cuts[i]:cuts[i + 1]], distance)]
            if found:
                pairs = np.unique(np.sort(np.array(found, np.uint64), axis=1), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    compared = variants if large.isEmpty() else variants.join(large, "key", "left_anti")
    compared = compared.repartition("key").sortWithinPartitions("key").select("key", "fp").mapInArrow(run, "a long, b long")
    if large.isEmpty():
        return compared
    half = distance // 2
    flips = [0, *(sum(1 << i for i in c) for n in range(1, half + 1) for c in combinations(range(BITS), n))]
    crowded = variants.join(large, "key", "left_semi").select("fp").distinct()
    points = crowded.select("fp", F.explode(F.array(*(F.lit(_signed(x)) for x in flips))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
    centre = points.groupBy("point").agg(F.min("fp").alias("b"))
    met = points.join(centre, "point").select(F.col("fp").alias("a"), "b").where("a != b").distinct()
    return compared.union(met)


def groups(docs: DataFrame, shingle: int = 4, distance: int = 4, most: int = 20_000) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest id that chains of links reach."""
    found = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    nodes = stored(found.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    labels = connected(stored(links(nodes, distance, most), "simhash-links"))  # node, component
    # The label of a component is one of its fingerprints; its id is the smallest one of all members.
    named = nodes.join(labels, nodes["fp"] == labels["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_node = named.join(smallest, "component").select("fp", "component_id")
    return found.join(by_node, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    return groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group, with all their columns.

    Rows without an id all stay.  Of rows with the same id and text one stays; different texts
    with the same id may be different documents, and stay if the id is the smallest of a group.
    """
    firsts = stored(groups(docs).where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").count(), "simhash-firsts")
    once, repeated = firsts.where(F.col("count") == 1), firsts.where(F.col("count") > 1)
    kept = docs.join(once, "doc_id", "left_semi").unionByName(docs.where(F.col("doc_id").isNull()))
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(docs.columns)
