"""Near-duplicate documents by SuperMinHash signatures.

A document's set of word shingles is summarised by a signature.  For every
element, a random order of the signature's places is drawn, one place after
the other, and the element offers its first place a number in [0, 1), its
second one in [1, 2), and so on; each place keeps the least offer.  As an
element's ranks differ from place to place, the share of equal places in two
signatures strays less from the similarity of the sets than with independent
hashes.  Once all places hold less than the next round can offer, a set is
done: a long text needs a single round.

Signatures are cut into bands.  Documents that agree in a band are a group to
search for links; of two documents at the threshold, fewer than one pair in
100,000 agrees in no band.  Links are confirmed on the full sets, and joined
into components by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecatch.llm.leaders import components_in_groups, parts_for, stored
from rarecatch.llm.words import mix, shingle_sets
from rarecatch.session import reliable_checkpoint

WORDS = 4
PERCENT = 80
BANDS = 30
BAND_PLACES = 5
OFFER_BITS = 33
ELEMENTS_AT_ONCE = 1 << 17


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """The SuperMinHash signature of each set, one row a set; those of empty sets are all equal."""
    signature = np.full((len(sets), places), np.iinfo(np.uint64).max, np.uint64)
    offers = signature.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    order = None
    for round_ in range(places):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((round_ + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        at = round_ + ((draw >> np.uint64(OFFER_BITS)) % np.uint64(places - round_)).astype(np.int64)
        each = np.arange(len(elements))
        place = at if order is None else order[each, at]
        np.minimum.at(offers, owner * places + place, np.uint64(round_ << OFFER_BITS) | (draw & np.uint64((1 << OFFER_BITS) - 1)))
        going_on = (signature.max(axis=1) >= np.uint64(round_ + 1 << OFFER_BITS))[owner]
        elements, owner = elements[going_on], owner[going_on]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint16), (len(elements), 1))
        else:
            order = order[going_on]
        # The place just used is swapped behind the ones that are left.
        order[np.arange(len(elements)), at[going_on]] = order[:, round_]
    return signature


def _summaries(docs: DataFrame, words: int, bands: int, band_places: int) -> DataFrame:
    """``(id, size, node, bands)`` of each document; ``node`` is its set's hash."""

    def summarised(sets: list[np.ndarray]) -> tuple[list[int], np.ndarray, np.ndarray]:
        nodes = np.array([np.add.reduce(mix(x ^ np.uint64(0x5BD1E995))) if len(x) else 0 for x in sets], np.uint64)
        keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), 1))
        parts = signatures(sets, bands * band_places).reshape(len(sets), bands, band_places)
        for i in range(band_places):
            keys = mix(keys * np.uint64(31) + parts[:, :, i])
        return [len(x) for x in sets], nodes.view(np.int64), keys.view(np.int64)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            done, held, sets = 0, 0, []
            for row, one in enumerate(shingle_sets(part.column(1), words), 1):
                sets.append(one)
                held += len(one)
                if held >= ELEMENTS_AT_ONCE or row == part.num_rows:
                    sizes, nodes, keys = summarised(sets)
                    bounds = np.arange(0, keys.size + 1, bands, dtype=np.int32)
                    columns = [part.column(0).slice(done, len(sets)), pa.array(sizes, pa.int32()), pa.array(nodes), pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.reshape(-1)))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "size", "node", "bands"])
                    done, held, sets = row, 0, []

    return docs.select("id", "text").mapInArrow(batches, "id long, size int, node long, bands array<long>")


def near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
    bands: int = BANDS,
    band_places: int = BAND_PLACES,
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    Two documents link when their sets of shingles have a Jaccard similarity
    of ``percent`` or more.  ``component_id`` is the smallest id reachable over
    links, and the document that has it is the one to keep.  Documents with a
    null text or without words have no shingles and link with nothing.  Ids
    are whole numbers, one to a row; a row without an id has no component and
    is not kept.  Other columns of ``documents`` are ignored.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    summaries = reliable_checkpoint(_summaries(docs, words, bands, band_places))
    sets = summaries.drop("bands")
    filled = summaries.where("size > 0 and id is not null")
    classes = filled.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    classes = stored(classes, parts_for(summaries))
    groups = components_in_groups(classes.select(F.explode("bands").alias("key"), "node"), classes.drop("bands"), docs, words, percent)
    members = classes.select("node", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        sets.join(members.join(smallest, "component").select("node", "component_id"), "node", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), component))
        .select(F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"), "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )
