"""Exact n-gram Jaccard join of a corpus with itself, by adaptive multi-match prefixes.

Two texts link when their sets of word shingles have a Jaccard similarity of
at least the threshold.  Such sets share most of their elements, so they also
share elements among the first few of any fixed order.  Here the order is the
hash order, and the join runs in these steps:

1. Texts with equal shingle sets are one class; only classes are joined.
2. Each set is cut to a prefix.  With ``size - needed + k`` elements, where
   ``needed`` is the least overlap with any partner, two linked sets share at
   least ``k`` prefix elements.
3. Inside each family of near copies every set is compared with the family's
   most typical member.  Those that this links are connected already, and are
   not paired with each other again.
4. An element found in many families is costly: it would make many
   candidates.  Costly elements are not joined.  Instead, ``k`` was chosen
   larger by the number of costly elements that a prefix may hold, and a
   candidate needs correspondingly more shared elements.
5. Sets with more costly elements than that are ordered anew, among
   themselves, from the rarest element to the most frequent, and get the
   shortest prefix of that order.  A passage that many unlike texts share is
   hardly ever in it.  What is costly even there marks a group of texts that
   are much alike, which is searched by leaders instead of in pairs.
6. Every candidate pair is verified on the whole texts, but for those that a
   summary of 256 bits a set already rules out.

A class is named by a 64-bit hash of its set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecatch.llm.components import connected_components
from rarecatch.llm.leaders import components_in_groups
from rarecatch.llm.slots import in_table, slot_of, slot_table
from rarecatch.llm.words import mix, shingle_sets
from rarecatch.session import reliable_checkpoint

WORDS = 5
PERCENT = 80
COSTLY = 64  # families that hold an element, from which on it is not joined
PARITIES = ["p0", "p1", "p2", "p3"]
SPARE = 2  # prefix elements beyond the shortest prefix: these, and one for SPARE_SHARE elements
SPARE_SHARE = 40


def _set_hash(elements: np.ndarray) -> int:
    return int(np.add.reduce(mix(elements ^ np.uint64(0x5BD1E995))).view(np.int64)) if len(elements) else 0


def _needed(size: int, percent: int) -> int:
    """Least number of elements that a set of ``size`` shares with any linked set."""
    return -(-size * percent // 100)


def _parities(elements: np.ndarray) -> np.ndarray:
    """For each of 256 parts of the hash range, whether the set has an odd number of elements there."""
    odd = np.bincount((elements & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, size, node, p0 to p3)`` of each document; ``node`` is its set's hash, p the parities."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [(len(x), _set_hash(x), _parities(x)) for x in shingle_sets(part.column(1), words)]
            parities = np.array([x[2] for x in found], np.int64).reshape(-1, 4)
            columns = [part.column(0), pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.int64()), *map(pa.array, parities.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "node", *PARITIES])

    return docs.select("id", "text").mapInArrow(batches, "id long, size int, node long, " + ", ".join(f"{p} long" for p in PARITIES))


def _elements(docs: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """``(node, element)`` for all elements of each document's set, or for those of its prefix."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, part.num_rows, 1024):
                kept, nodes = [np.empty(0, np.uint64)], [0]
                for elements in shingle_sets(part.column(1).slice(first, 1024), words):
                    size = len(elements)
                    nodes.append(_set_hash(elements))
                    kept.append(elements if whole else elements[: size - _needed(size, percent) + 1 + SPARE + size // SPARE_SHARE])
                owner = np.repeat(np.array(nodes, np.int64), [len(x) for x in kept])
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(kept).view(np.int64))], ["node", "element"])

    return docs.select("id", "text").mapInArrow(batches, "node long, element long")


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids; most others are dropped before anything is shuffled."""
    slot = slot_of(F.xxhash64("id"))
    return docs.where(in_table(slot_table(ids.select(slot.alias("slot"))), slot)).join(ids, "id", "left_semi")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose whole sets are similar enough."""
    wanted = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "id")
    wanted = reliable_checkpoint(wanted)
    texts = _only(docs, wanted.select("id")).join(wanted, "id")
    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("of_b")), "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("of_a")), "a")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            similar = []
            for one, other in zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words), strict=True):
                shared = len(one) + len(other) - len(np.union1d(one, other))
                similar.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(batches, "a long, b long")


def _labelled(table: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """``table`` with the group of each node; a node that is in none is its own."""
    return table.join(groups, "node", "left").withColumn(name, F.coalesce(name, "node"))


def _with_leaders(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node and the leader with which it shares most elements.

    An element has a leader for each class of set size: the most typical node.
    Nodes that share less with a leader than near copies do are left to the
    general join.
    """
    table = shared.withColumn("class", F.floor(F.log(F.col("size")) / math.log(100 / percent)))
    leaders = table.groupBy("element", "class").agg(F.max_by("node", F.struct("typical", "node")).alias("leader"))
    near = table.join(leaders, ["element", "class"]).where(F.col("node") != F.col("leader"))
    near = near.groupBy("node", "leader").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    near = near.where(F.col("n") * 1000 >= F.col("size") * (100 - percent) * 5).groupBy("node").agg(F.max_by("leader", "n").alias("leader"))
    return reliable_checkpoint(near.select(F.col("node").alias("a"), F.col("leader").alias("b")))


def _pairs(prefixes: DataFrame, classes: DataFrame, enough: Column, percent: int, further: Column | None = None) -> DataFrame:
    """Pairs of nodes in different families that share enough of the given elements.

    An element only counts where ``further`` holds of its two rows.  Sets
    differ in at least as many elements as they differ in parities, which
    rules out most pairs that only have a passage in common.
    """
    prefixes = prefixes.join(classes.select("node", *PARITIES), "node")
    one, other = prefixes.alias("one"), prefixes.alias("other")
    sizes = F.col("one.size") * 100 >= F.col("other.size") * percent
    order = (F.col("one.size") < F.col("other.size")) | ((F.col("one.size") == F.col("other.size")) & (F.col("one.node") < F.col("other.node")))
    differences = sum((F.bit_count(F.col(f"one.{p}").bitwiseXOR(F.col(f"other.{p}"))) for p in PARITIES), F.lit(0))
    close = differences * (100 + percent) <= (F.col("one.size") + F.col("other.size")) * (100 - percent)
    further = close if further is None else close & further
    return (
        one.join(other, further & (F.col("one.element") == F.col("other.element")) & (F.col("one.family") != F.col("other.family")) & sizes & order)
        .groupBy(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
        .agg(F.count("*").alias("shared"), F.first(enough).alias("enough"))
        .where("shared >= enough")
        .select("a", "b")
    )


def jaccard_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest id reachable over links.  Documents with
    a null text or without words have no shingles and link with nothing.  Ids
    are whole numbers, one to a row.  Other columns of ``documents`` are
    ignored.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    summaries = reliable_checkpoint(_sets(docs, words))
    sets = summaries.drop(*PARITIES)
    classes = reliable_checkpoint(summaries.where("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), *[F.first(p).alias(p) for p in PARITIES]))

    prefixes = _elements(docs, words, percent, whole=False)
    found = prefixes.groupBy("element").agg(F.min("node").alias("least"), F.max("node").alias("last")).where("least < last").select("element")
    shared = reliable_checkpoint(prefixes.join(found, "element").distinct().join(classes.select("node", "size"), "node"))
    # The most typical member of a family has the fewest elements of its own.
    typical = shared.groupBy("node").agg((F.count("*") / F.first("size")).alias("typical"))
    shared = reliable_checkpoint(shared.join(typical, "node"))
    links = reliable_checkpoint(_verified(_with_leaders(shared, percent), classes, docs, words, percent))
    families = links.select(F.col("a").alias("node"), F.col("b").alias("family"))

    k = 1 + SPARE + F.floor(F.col("size") / SPARE_SHARE)
    needed = F.ceil(F.col("size") * percent / 100)
    least_k = 1 + SPARE + F.floor(needed / SPARE_SHARE)  # of the smallest partner
    labelled = _labelled(shared.drop("typical"), families, "family")
    spread = labelled.groupBy("element", "family").agg(F.lit(1).alias("one")).groupBy("element").agg(F.count("*").alias("families")).where("families > 1")
    labelled = reliable_checkpoint(labelled.join(spread, "element").withColumn("costly", F.col("families") > COSTLY).drop("families"))
    laden = labelled.where("costly").groupBy("node").agg(F.count("*").alias("costly_elements"), F.first("size").alias("size"))
    cheap = labelled.where("not costly").join(laden.drop("size"), "node", "left").withColumn("k", k - F.coalesce("costly_elements", F.lit(0)))
    candidates = _pairs(cheap.select("node", "family", "size", "k", "element"), classes, F.greatest(F.lit(1), F.least("one.k", "other.k")), percent)

    # Sets whose prefix holds more costly elements than it can spare meet again in order of frequency.
    heavy = reliable_checkpoint(laden.where(F.col("costly_elements") >= least_k).join(classes.select("node", "id"), "node").select("id"))
    whole = _elements(_only(docs, heavy), words, percent, whole=True)
    whole = reliable_checkpoint(_labelled(whole.join(classes.select("node", "size"), "node"), families, "family"))
    counts = whole.groupBy("element").agg(F.count("*").alias("found"))
    order = Window.partitionBy("node").orderBy("found", "element")
    rare = whole.join(counts, "element").withColumn("at", F.row_number().over(order)).where((F.col("at") <= F.col("size") - needed + 1) & (F.col("found") > 1))
    rare = reliable_checkpoint(rare)
    alike = components_in_groups(rare.where(F.col("found") > COSTLY).select(F.col("element").alias("key"), "node"), classes.select("node", "id"), docs, words, percent)
    # Sets share nothing before their first common element, so it must leave enough on both sides.
    left = F.least(F.col("one.size") - F.col("one.at"), F.col("other.size") - F.col("other.at")) + 1
    enough_left = left * (100 + percent) >= (F.col("one.size") + F.col("other.size")) * percent
    candidates = reliable_checkpoint(candidates.unionByName(_pairs(rare.where(F.col("found") <= COSTLY), classes, F.lit(1), percent, enough_left)).distinct())

    links = links.unionByName(_verified(candidates, classes, docs, words, percent)).unionByName(alike.toDF("a", "b"))
    members = _labelled(classes.select("node", "id"), connected_components(links).toDF("node", "component"), "component")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return (
        sets.join(members.join(smallest, "component").select("node", "component_id"), "node", "left")
        .select(F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    )
