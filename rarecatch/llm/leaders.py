"""Components of similar texts within given groups, without comparing all members with each other.

Given groups of texts, each text is compared with one leader of its group.
That connects most near copies.  From then on a text is described by how it
differs from its leader: elements that it adds, and elements that it lacks.

What two texts share lies partly inside the leader.  A text that has too
little in common with the leader to be linked with anything through that part
alone can only link with members that share one of its added elements.  They
meet in a new, smaller group, which gets a leader of its own, and the elements
of that one count as covered too.  Texts that are covered well enough to be
linked by covered elements alone meet in one more group; below the first
leader this can only concern texts nearly linked with it, and smaller ones.

In groups that follow and have a few members only, those not connected yet are
compared with each other at once.  How many counts as few grows from one level
to the next, so the levels are few as well.  A leader never enters the groups that
follow from it, so this ends.  The work grows with the number of members, also
where thousands of texts share a passage or are edited copies of one another,
and no component is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecatch.llm.components import union_find
from rarecatch.llm.slots import in_table, slot_of, slot_table
from rarecatch.llm.words import shingle_sets
from rarecatch.session import reliable_checkpoint

ROWS_AT_ONCE = 256
FEW = 24  # members up to which a group that follows from a comparison is settled at once,
GROWTH = 3  # and by how much this grows each time, while fewer and fewer groups are left
ROWS_IN_PART = 200_000
FEW_ROWS = 50_000  # up to which a table of numbers is sent to all tasks, so that its partner stays in place
# first: elements of the first leader.  adds: those that the text has beside them, beginning with
# n_open that no later leader has either; covered: number of the text's other elements.
# part: elements of the first leader that the text lacks, or has, whichever are fewer.
# reach: size of the largest partner that covered elements suffice for, if there can be one;
# smaller: whether they suffice for partners of at least the same size.
PLACE = "path long, node long, leader long, weight double, linked boolean, size int, first int, adds array<long>, part array<long>, lacking boolean, n_open int, covered int, smaller boolean, reach int"
NAMES = [column.split()[0] for column in PLACE.split(", ")]


def parts_for(rows: DataFrame) -> int:
    """Partitions for tables of about this size: one for each core at least, and no more than their rows fill."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_IN_PART)


def stored(table: DataFrame, parts: int) -> DataFrame:
    """The table, written to the checkpoint folder in so many partitions at most."""
    return reliable_checkpoint(table.coalesce(parts))


def _shared(table: DataFrame, parts: int) -> DataFrame:
    """The same; joins broadcast the table if it has few rows."""
    table = stored(table, parts)
    return F.broadcast(table) if table.count() <= FEW_ROWS else table


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, text)`` for ``(node, id)``; most other documents are dropped before anything is shuffled."""
    if wanted.count() <= FEW_ROWS:
        return docs.join(F.broadcast(wanted), "id").select("node", "text")
    slot = slot_of(F.xxhash64("id"))
    return docs.where(in_table(slot_table(wanted.select(slot.alias("slot"))), slot)).join(wanted, "id").select("node", "text")


def _is_in(elements: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each element whether it is among the others; both are sorted."""
    if not len(others):
        return np.zeros(len(elements), bool)
    return others[np.minimum(np.searchsorted(others, elements), len(others) - 1)] == elements


def _least(size: int, percent: int) -> int:
    """Elements that a set of this size shares with any linked one."""
    return -(-percent * size // 100)


def _reach(size: int, covered: int, percent: int) -> int | None:
    """Largest partner with which covered elements alone can make a link."""
    reach = (100 + percent) * covered // percent - size
    return reach if reach >= _least(size, percent) else None


def _beside_first(own: np.ndarray, leader: np.ndarray, percent: int) -> tuple:
    """``PLACE`` from ``linked`` on, for a set and the first leader that it meets."""
    inside = _is_in(own, leader)
    shared = int(np.count_nonzero(inside))
    linked = 100 * shared >= percent * (len(own) + len(leader) - shared)
    adds = own[~inside]
    # One of two texts linked inside the leader is not linked with it, so the other is smaller than it.
    smaller = len(own) < len(leader)
    reach = _reach(len(own), shared, percent) if smaller or not linked else None
    lacking = 2 * shared >= len(leader)
    part = leader[~_is_in(leader, own)] if lacking else own[inside]
    return linked, len(own), len(leader), adds, part, lacking, len(adds), shared, smaller and reach is not None and reach >= len(own), reach


def _shared_inside(one: dict, other: dict) -> int:
    """Elements of the first leader that two texts have in common."""
    if one["lacking"] and other["lacking"]:
        return one["first"] - len(one["part"]) - int(np.count_nonzero(~_is_in(other["part"], one["part"])))
    if one["lacking"]:
        one, other = other, one
    found = _is_in(one["part"], other["part"])
    return int(np.count_nonzero(~found if other["lacking"] else found))


def _beside_later(own: dict, leader: dict, percent: int) -> tuple:
    """The same for a leader below the first; both are given by their differences from that one."""
    adds, was_open = own["adds"], own["adds"][: own["n_open"]]
    taken = _is_in(adds, np.sort(leader["adds"]))
    shared = _shared_inside(own, leader) + int(np.count_nonzero(taken))
    linked = bool(100 * shared >= percent * (own["size"] + leader["size"] - shared))
    closed = taken[: own["n_open"]]
    adds = np.concatenate([was_open[~closed], was_open[closed], adds[own["n_open"] :]])
    n_open = len(was_open) - int(np.count_nonzero(closed))
    covered = own["covered"] + len(was_open) - n_open
    reach = _reach(own["size"], covered, percent)
    return linked, own["size"], own["first"], adds, own["part"], own["lacking"], n_open, covered, reach is not None and reach >= own["size"], reach


def _places(keys: list[pa.Array], found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.bool_(), pa.int32(), pa.int32(), None, None, pa.bool_(), pa.int32(), pa.int32(), pa.bool_(), pa.int32()]
    columns = []
    for values, kind in zip(zip(*found, strict=True), kinds, strict=True):
        if kind is None:
            bounds = np.cumsum([0, *map(len, values)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values).view(np.int64))))
        else:
            columns.append(pa.array(values, kind))
    return pa.RecordBatch.from_arrays([*keys, *columns], NAMES)


def _in_slices(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, part.num_rows, ROWS_AT_ONCE):
                yield work(part.slice(first, ROWS_AT_ONCE))

    return batches


def _placed_by_text(asked: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """``PLACE`` of each text beside its first leader, from ``(path, node, leader, weight)``."""
    wanted = _shared(asked.select(F.explode(F.array("node", "leader")).alias("node")).distinct(), parts)
    texts = texts_of(docs, stored(classes.join(wanted, "node").select("node", "id"), parts))
    leaders = texts.join(asked.select(F.col("leader").alias("node")).distinct(), "node", "left_semi").select(F.col("node").alias("leader"), F.col("text").alias("of_leader"))

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        named = pc.dictionary_encode(rows.column(5))
        leading = list(shingle_sets(named.dictionary, words))
        return _places(rows.columns[:4], [_beside_first(own, leading[i], percent) for own, i in zip(shingle_sets(rows.column(4), words), named.indices.to_pylist(), strict=True)])

    both = asked.join(texts, "node").join(leaders, "leader")
    return both.select("path", "node", "leader", "weight", "text", "of_leader").mapInArrow(_in_slices(compared), PLACE)


def _placed_by_differences(asked: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """``PLACE`` beside later leaders, from ``(path, next_path, node, leader, weight)`` and the places before."""
    parts = ["size", "first", "adds", "part", "lacking", "n_open", "covered"]
    own = places.select("path", "node", F.struct(*parts).alias("own"))
    leading = own.select("path", F.col("node").alias("leader"), F.col("own").alias("of_leader"))

    def described(column: pa.StructArray) -> list[dict]:
        fields = {}
        for name in parts:
            values = column.field(name)
            if name in ("adds", "part"):
                flat, bounds = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
                fields[name] = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            else:
                fields[name] = values.to_pylist()
        return [dict(zip(parts, row, strict=True)) for row in zip(*fields.values(), strict=True)]

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in rows.columns], rows.schema.names)
        return _places(rows.columns[:4], [_beside_later(a, b, percent) for a, b in zip(described(rows.column(4)), described(rows.column(5)), strict=True)])

    both = asked.join(own, ["path", "node"]).join(leading, ["path", "leader"])
    return both.select(F.col("next_path").alias("path"), "node", "leader", "weight", "own", "of_leader").mapInArrow(_in_slices(compared), PLACE)


def _with_component(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _open_places(places: DataFrame, groups: DataFrame | None, parts: int) -> DataFrame:
    """Places under leaders whose members are not all connected by now."""
    labelled = _with_component(places.where("path is not null").select("path", "node"), groups)
    still = labelled.groupBy("path").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("path")
    return places.join(_shared(still, parts), "path", "left_semi")


def _next_groups(places: DataFrame, percent: int) -> DataFrame:
    """``(path, key, node, weight)`` of the groups in which members can still have links."""
    needed = F.greatest(F.lit(1), F.ceil(F.col("size") * percent / 100).cast("int") - F.col("covered"))
    keys = F.slice("adds", F.lit(1), F.greatest(F.lit(0), F.col("n_open") - needed + 1))
    outside = places.select("path", F.explode(keys).alias("key"), "node", "weight")
    inside = places.where("reach is not null")
    least = inside.where("smaller").groupBy("path").agg(F.min("size").alias("least"))
    inside = inside.join(least, "path").where("reach >= least")
    # One of two linked texts can be the smaller partner; only such texts may lead.
    return outside.unionByName(inside.select("path", F.lit(0).cast("long").alias("key"), "node", F.when(F.col("smaller"), F.col("weight")).otherwise(-F.col("weight")).alias("weight")))


def _comparisons(rows: DataFrame, few: int, parts: int) -> DataFrame:
    """``(path, next_path, node, leader, weight)``: whom to compare with whom, and the path of the groups that may follow."""
    about = rows.groupBy("path", "key").agg(
        F.max_by("node", F.struct("weight", "node")).alias("leader"), F.max("weight").alias("most"), F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    about = _shared(about.where("low < high and most > 0").drop("most", "low", "high"), parts)
    open_rows = rows.join(about, ["path", "key"])
    led = open_rows.where((F.col("n") > few) & (F.col("node") != F.col("leader"))).groupBy("path", "leader", "node").agg(F.max(F.abs("weight")).alias("weight"))
    led = led.select("path", F.xxhash64("path", "leader").alias("next_path"), "node", "leader", "weight")
    if not few:
        return led
    small = stored(open_rows.where(F.col("n") <= few).select("path", "key", "node", "component"), parts)
    other = small.select("path", "key", F.col("node").alias("leader"), F.col("component").alias("of_leader"))
    pairs = small.join(other, ["path", "key"]).where("component < of_leader").select("path", "node", "leader").distinct()
    return led.unionByName(pairs.select("path", F.lit(None).cast("long").alias("next_path"), "node", "leader", F.lit(0.0).alias("weight")))


def components_in_groups(members: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, component)`` of all texts with links in their groups.

    ``members`` has ``(key, node)``, one row for each text of a group;
    ``classes`` has ``(node, id)`` of each distinct set and ``docs`` the texts
    by ``id``.  Texts link when their sets of shingles have a Jaccard
    similarity of ``percent`` or more.
    """
    parts = parts_for(members)
    counts = _shared(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), parts)
    shared = stored(members.join(counts, "key"), parts)
    # The most typical member, in the fullest groups, is the best leader.
    weights = _shared(shared.groupBy("node").agg(F.sum("n").cast("double").alias("weight")), parts)
    rows = shared.join(weights, "node").select(F.lit(0).cast("long").alias("path"), "key", "node", "weight")
    groups, places, few = None, None, 0
    while True:
        asked = _shared(_comparisons(stored(_with_component(rows, groups), parts), few, parts), parts)
        if asked.isEmpty():
            break
        if places is None:
            first = asked.select(F.col("next_path").alias("path"), "node", "leader", "weight")
            places = stored(_placed_by_text(first, classes, docs, words, percent, parts), parts)
        else:
            places = stored(_placed_by_differences(asked, places, percent), parts)
        links = places.where("linked").select(F.col("node").alias("a"), F.col("leader").alias("b"))
        if not links.isEmpty():
            known = links if groups is None else links.unionByName(groups.toDF("a", "b"))
            groups = _shared(union_find(known), parts)
        places = stored(_open_places(places, groups, parts), parts)
        rows, few = _next_groups(places, percent), few * GROWTH or FEW
    return docs.sparkSession.createDataFrame([], "node long, component long") if groups is None else groups
