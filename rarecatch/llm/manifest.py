"""A signed-off state of a dataset: a Merkle tree over its rows, one subtree a group.

The digest of a row is a leaf.  Within a group, leaves stand in ascending order
of their ids, and every eight neighbours are hashed into one node, level by
level, up to the group's root.  The groups' roots make one more tree, whose
root stands for the whole dataset.  Anyone who has the digests beside a leaf's
path can tell from the root alone whether that row is unchanged.

Leaves are never sorted.  Their ids are put into a bitmap for each group, kept
as its non-empty words of 64 ids.  Directories of population counts over 1,024
entries each, one on top of the other, say how many ids precede a word; the
bits below an id in its word add the rest of its rank.  With its rank, a leaf
has its slot in a block of 512, and each block is reduced by three levels at
once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecatch.session import reliable_checkpoint

FAN = 8
DEPTH = 3  # levels that one block holds
BLOCK = FAN**DEPTH
WORD_BITS = 6  # ids that share a bitmap word, as a power of two
DIRECTORY_BITS = 10  # entries of a directory, as a power of two
HEX = 64  # characters of a digest
PATH = "array<struct<slot:int,siblings:string>>"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _group_key(group: Column) -> Column:
    """Text that is never null and in whose order a null group comes first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _ranked_words(leaves: DataFrame) -> DataFrame:
    """``(group, word, bits, before)``: the bitmap words of each group, and how many of its ids precede them."""
    bit = F.expr(f"shiftleft(1L, cast(id & {(1 << WORD_BITS) - 1} as int))")
    words = reliable_checkpoint(leaves.groupBy("group", F.shiftright("id", WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits")))
    span = words.agg(F.min("word"), F.max("word")).first()
    first, last = span[0] or 0, (span[1] or 0) - (span[0] or 0)
    levels = [words.select("group", (F.col("word") - first).alias("entry"), F.bit_count("bits").cast("long").alias("n"))]
    while last:
        parents = levels[-1].groupBy("group", F.shiftright("entry", DIRECTORY_BITS).alias("entry")).agg(F.sum("n").alias("n"))
        levels.append(parents)
        last >>= DIRECTORY_BITS
    before = levels.pop().select("group", "entry", F.lit(0).cast("long").alias("before"))
    while levels:
        directory = Window.partitionBy("group", "parent").orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        entries = levels.pop().withColumn("parent", F.shiftright("entry", DIRECTORY_BITS))
        inside = entries.select("group", "parent", "entry", F.coalesce(F.sum("n").over(directory), F.lit(0)).alias("inside"))
        before = inside.join(before.withColumnRenamed("entry", "parent"), ["group", "parent"]).select("group", "entry", (F.col("before") + F.col("inside")).alias("before"))
    return words.join(before.select("group", (F.col("entry") + first).alias("word"), "before"), ["group", "word"])


def _with_rank(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` with the rank of their id in its group; ids that the bitmaps lack are left out."""
    place = F.expr(f"shiftleft(1L, cast(id & {(1 << WORD_BITS) - 1} as int))")
    found = rows.withColumn("word", F.shiftright("id", WORD_BITS)).join(words, ["group", "word"])
    found = found.where(F.col("bits").bitwiseAND(place) != 0)
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr(f"~shiftleft(-1L, cast(id & {(1 << WORD_BITS) - 1} as int))")))
    return found.withColumn("rank", F.col("before") + below).drop("word", "bits", "before")


def _levels(nodes: list[str], depth: int) -> list[list[str]]:
    """The nodes of a block, and those of the ``depth`` levels above them."""
    levels = [nodes]
    for _ in range(depth):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def _depth(nodes: int) -> int:
    """Levels that a block of a group with so many nodes is reduced by."""
    depth = 0
    while nodes > 1 and depth < DEPTH:
        nodes, depth = -(-nodes // FAN), depth + 1
    return depth


def _path(levels: list[list[str]], slot: int) -> list[dict]:
    """What stands beside the path from a slot to the top of its block, level by level."""
    steps = []
    for nodes in levels[:-1]:
        run, at = slot - slot % FAN, slot % FAN
        beside = nodes[run : run + FAN]
        steps.append({"slot": at, "siblings": "".join(beside[:at] + beside[at + 1 :])})
        slot //= FAN
    return steps


def fold(digest: str, path: list[dict]) -> str:
    """The digest at the end of a path, from the one at its beginning."""
    for step in path:
        cut = step["slot"] * HEX
        digest = _digest(step["siblings"][:cut] + digest + step["siblings"][cut:])
    return digest


def _per_row(work: Callable[[dict], list[dict]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow batches in and out, by a function from one row to several."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(part.num_rows):  # a row holds a whole block
                yield pa.RecordBatch.from_pylist(work(part.slice(at, 1).to_pylist()[0]), schema)

    return batches


def _blocks(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """``(group, block, total, digests)`` from ``(group, rank, digest)``; digests stand in their slots."""
    slots = F.sort_array(F.collect_list(F.struct((F.col("rank") % BLOCK).alias("slot"), "digest")))
    blocks = nodes.groupBy("group", F.floor(F.col("rank") / BLOCK).alias("block")).agg(slots["digest"].alias("digests"))
    return blocks.join(totals, "group").select("group", "block", "total", "digests")


def _tree(nodes: DataFrame, totals: DataFrame, size: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each stage from the leaves upwards, and ``(group, digest)`` of the roots.

    ``totals`` has the number of nodes of each group, ``size`` is the largest.
    """
    top = pa.schema([("group", pa.string()), ("rank", pa.int64()), ("digest", pa.string())])

    def reduced(row: dict) -> list[dict]:
        return [{"group": row["group"], "rank": row["block"], "digest": _levels(row["digests"], _depth(row["total"]))[-1][0]}]

    stages = []
    while True:
        stages.append(reliable_checkpoint(_blocks(nodes, totals)))
        nodes = stages[-1].mapInArrow(_per_row(reduced, top), "group string, rank long, digest string")
        if size <= BLOCK:
            return stages, nodes.select("group", "digest")
        size = -(-size // BLOCK)
        totals = totals.select("group", F.ceil(F.col("total") / BLOCK).alias("total"))


def _with_paths(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks, each with the path from its top node to the dataset's root.

    ``above`` has ``(group, path)`` from the groups' roots onwards.
    """
    schema = pa.schema([("group", pa.string()), ("block", pa.int64()), ("path", pa.list_(pa.struct([("slot", pa.int32()), ("siblings", pa.string())])))])

    def handed_down(row: dict) -> list[dict]:
        levels = _levels(row["digests"], _depth(row["total"]))
        return [{"group": row["group"], "block": row["block"] * BLOCK + slot, "path": _path(levels, slot) + row["path"]} for slot in range(len(row["digests"]))]

    blocks = stages[-1].join(above, "group")
    for below in reversed(stages[:-1]):
        paths = blocks.select("group", "block", "total", "digests", "path").mapInArrow(_per_row(handed_down, schema), f"group string, block long, path {PATH}")
        blocks = below.join(paths, ["group", "block"])
    return blocks


@dataclass
class Manifest:
    """What is kept of a dataset: bitmaps of its ids, its blocks of digests and its root.

    ``words`` ranks ids; ``blocks`` has 512 leaves a row, with the path above
    them and their group's root.  ``root`` is None for an empty dataset.
    """

    words: DataFrame
    blocks: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, id_column: str, group_column: str, digest_column: str) -> Manifest:
    """The manifest of rows whose digests are in ``digest_column``.

    Rows are told apart by group and id.  A repeated row is one leaf; if
    contents differ under one id, the least digest is the leaf.  Rows without
    an id have no place and are left out; those without a group form the
    first group.
    """
    leaves = rows.where(F.col(id_column).isNotNull()).select(_group_key(F.col(group_column)).alias("group"), F.col(id_column).cast("long").alias("id"), F.col(digest_column).alias("digest"))
    leaves = reliable_checkpoint(leaves.groupBy("group", "id").agg(F.min("digest").alias("digest")))
    words = reliable_checkpoint(_ranked_words(leaves))
    totals = reliable_checkpoint(words.groupBy("group").agg(F.sum(F.bit_count("bits")).alias("total")))
    stages, subroots = _tree(_with_rank(leaves, words), totals, totals.agg(F.max("total")).first()[0] or 0)

    order = Window.orderBy("name")  # one row a group
    roots = subroots.withColumnRenamed("group", "name").select("name", F.lit("").alias("group"), (F.row_number().over(order) - 1).cast("long").alias("rank"), "digest")
    roots = reliable_checkpoint(roots)
    upper, root = _tree(roots, roots.groupBy("group").agg(F.count("*").alias("total")), roots.count())
    ends = _with_paths(upper, rows.sparkSession.range(1).select(F.lit("").alias("group"), F.expr(f"cast(array() as {PATH})").alias("path")))
    named = roots.select("name", F.floor(F.col("rank") / BLOCK).alias("block"), (F.col("rank") % BLOCK).alias("slot")).join(ends, "block")

    schema = pa.schema([("group", pa.string()), ("path", pa.list_(pa.struct([("slot", pa.int32()), ("siblings", pa.string())])))])

    def from_root(row: dict) -> list[dict]:
        return [{"group": row["name"], "path": _path(_levels(row["digests"], _depth(row["total"])), row["slot"]) + row["path"]}]

    above = named.select("name", "slot", "total", "digests", "path").mapInArrow(_per_row(from_root, schema), f"group string, path {PATH}")
    top = root.first()
    blocks = _with_paths(stages, above).join(roots.select(F.col("name").alias("group"), F.col("digest").alias("subroot")), "group")
    return Manifest(words, reliable_checkpoint(blocks), top and top["digest"])


def check_rows(rows: DataFrame, manifest: Manifest, id_column: str, group_column: str, digest_column: str) -> DataFrame:
    """Whether rows are as the manifest has them: one result for each distinct group, id and digest.

    Gives ``(id, group, digest, leaf, subroot, root, proof, folded_root,
    verified)``.  ``leaf`` is the recorded digest, ``proof`` a digest of all
    that stands beside the path to the root, and ``folded_root`` the root that
    follows from the row as it is now.  Rows that the manifest does not know,
    such as those without an id, have nulls there and are not verified.
    """
    given = rows.select(_group_key(F.col(group_column)).alias("group"), F.col(id_column).cast("long").alias("id"), F.col(digest_column).alias("digest")).distinct()
    given = reliable_checkpoint(given)
    ranked = _with_rank(given.where("id is not null"), manifest.words)
    asked = ranked.groupBy("group", F.floor(F.col("rank") / BLOCK).alias("block")).agg(F.collect_list(F.struct("id", "digest", (F.col("rank") % BLOCK).cast("int").alias("slot"))).alias("asked"))
    names = ["group", "id", "digest", "leaf", "subroot", "proof", "folded_root"]

    def checked(row: dict) -> list[dict]:
        levels = _levels(row["digests"], _depth(row["total"]))
        above = "".join(step["siblings"] for step in row["path"])
        found = []
        for one in row["asked"]:
            beside = _path(levels, one["slot"])
            proof = _digest("".join(step["siblings"] for step in beside) + above)
            found.append({"group": row["group"], "id": one["id"], "digest": one["digest"], "leaf": row["digests"][one["slot"]], "subroot": row["subroot"], "proof": proof, "folded_root": fold(one["digest"], beside + row["path"])})
        return found

    schema = pa.schema([(name, pa.int64() if name == "id" else pa.string()) for name in names])
    results = asked.join(manifest.blocks, ["group", "block"]).mapInArrow(_per_row(checked, schema), ", ".join(f"`{f.name}` {'long' if f.name == 'id' else 'string'}" for f in schema))
    unknown = given.join(results.select("group", "id"), ["group", "id"], "left_anti").select("group", "id", "digest", *[F.lit(None).cast("string").alias(n) for n in names[3:]])
    root = F.lit(manifest.root).cast("string")
    return results.unionByName(unknown).select(
        F.col("id").alias(id_column),
        F.when(F.col("group") != "", F.substr("group", F.lit(2))).alias(group_column),
        F.col("digest").alias(digest_column),
        "leaf",
        "subroot",
        F.when(F.col("leaf").isNotNull(), root).alias("root"),
        "proof",
        "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
