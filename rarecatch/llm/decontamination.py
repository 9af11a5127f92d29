"""Benchmark items that leaked into a corpus, also with other numbers and names.

Texts are brought to a template: numbers, names and units become typed
placeholders.  Windows of template words that a document shares with an item
are found by a hash join.  What the placeholders stand for must then match one
to one over the whole passage, as it does when a question was copied or
re-parameterised, and not when its wording only happens to recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecatch.functions.barriers import computed_once, rows_where
from rarecatch.llm.slots import in_table, slot_of, slot_table, with_scalar
from rarecatch.session import reliable_checkpoint

WINDOW = 8  # words; an item with fewer is one window
LEAST_COVERED = 0.5  # share of an item's windows that a document must hold
UNITS = "mm cm m km in ft yd mi mg g kg lb lbs oz t ml l kb mb gb tb s sec min h hr hrs ms w kw kwh v hz khz mhz ghz % $ € £ usd eur gbp °c °f".split()

NUMBER, NAME, UNIT = "0number", "0name", "0unit"
MARK = "0mark"  # a dash, bullet or other sign that stands alone; not a word
_NUMBERS = r"\p{N}++(?:[.,:/]\p{N}++)*+"  # possessive, so that long lists need no stack
_NAMES = r"(?<=[\p{Ll}\p{N},;] )\p{Lu}\p{Ll}[\p{Ll}’'-]*(?!\p{L})"  # capitalised inside a sentence
_UNIT_AFTER_NUMBER = r"(?i)(?<=" + NUMBER + r"\x20?)(?:" + "|".join(x.replace("$", r"\$") for x in sorted(UNITS, key=len, reverse=True)) + r")(?![\p{L}\p{N}])"


def _typed(text: Column) -> Column:
    """Template words and marks, one for each piece of the text between white space."""
    typed = F.regexp_replace(text, _NAMES, NAME)
    typed = F.regexp_replace(typed, r"(?<![\p{L}\p{N}])" + _NUMBERS, NUMBER)
    typed = F.regexp_replace(typed, _UNIT_AFTER_NUMBER, UNIT)
    typed = F.regexp_replace(typed, r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", MARK)
    return F.split(F.lower(F.regexp_replace(typed, r"[^\p{L}\p{N}\s]+", "")), r"\s+")


def _template(typed: Column) -> Column:
    """The template words without marks."""
    return F.filter(typed, lambda word: ~word.isin("", MARK))


def _written(text: Column, typed: Column) -> Column:
    """For each template word, the word of the text that it stands for."""
    return F.filter(F.split(text, r"\s+"), lambda word, i: ~F.get(typed, i).isin("", MARK))


def _windows(rows: DataFrame, length: int, table: Column | None = None) -> DataFrame:
    """``(id, at, window, words, values)`` of each run of ``length`` words; only those in ``table`` if given."""
    text = F.trim(F.coalesce("text", F.lit("")))
    rows = computed_once(rows.select("id", text.alias("text"), _typed(text).alias("typed")))
    rows = computed_once(rows.withColumn("hashes", F.transform(_template(F.col("typed")), lambda word: F.xxhash64(word))))
    last = F.size("hashes") - length + 1
    every = F.transform(F.when(last > 0, F.sequence(F.lit(1), last)), lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("hashes", at, F.lit(length))).alias("window")))
    if table is None:
        rows = rows.withColumn("found", every)
    else:
        rows = with_scalar(rows, table, "found", lambda held: F.filter(every, lambda x: in_table(held, slot_of(x["window"]))))
    # The words as written are only needed where a window was found.
    rows = rows_where(computed_once(rows), F.size("found") > 0).withColumns({"words": _template(F.col("typed")), "written": _written(F.col("text"), F.col("typed"))})
    rows = computed_once(rows).select("id", "words", "written", F.explode("found").alias("found"))
    cut = [F.slice(c, F.col("found.at"), F.lit(length)).alias(name) for c, name in (("words", "words"), ("written", "written"))]
    return rows.select("id", "found.at", "found.window", *cut)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW, covered: float = LEAST_COVERED) -> DataFrame:
    """``(id, item, covered)`` for every document and benchmark item that it holds enough of.

    ``covered`` is the share of the item's windows found in the document.
    Rows with a null text, and texts without words, match nothing.
    """
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    items = reliable_checkpoint(items.withColumn("length", F.least(F.lit(window), F.size(_template(_typed(F.trim("text")))))))
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = None
    for length in [row["length"] for row in items.select("length").distinct().collect()]:  # at most ``window`` lengths
        asked = reliable_checkpoint(_windows(items.where(F.col("length") == length), length))
        sizes = asked.groupBy(F.col("id").alias("item")).agg(F.countDistinct("window").alias("windows"))
        held = _windows(docs, length, slot_table(asked.select(slot_of(F.col("window")).alias("slot"))))
        asked = asked.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window", F.col("written").alias("item_written"))
        both = held.join(asked, "window").withColumn("shift", F.col("at") - F.col("item_at"))
        slots = F.filter(F.arrays_zip("words", "written", "item_written"), lambda x: x["words"].rlike("^0(number|name|unit)"))
        both = both.withColumn("slots", F.transform(slots, lambda x: F.struct(x["item_written"].alias("asked"), x["written"].alias("held"))))
        # A passage is what one item and one document share at one distance; it is no longer than the item.
        passages = both.groupBy("id", "item", "shift").agg(F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
        one_to_one = (F.size(F.array_distinct("slots.asked")) == F.size("slots")) & (F.size(F.array_distinct("slots.held")) == F.size("slots"))
        matched = passages.where(one_to_one).select("id", "item", F.explode("windows").alias("window")).groupBy("id", "item").agg(F.countDistinct("window").alias("matched"))
        leaks = matched.join(sizes, "item").withColumn("covered", F.col("matched") / F.col("windows")).where(F.col("covered") >= covered)
        leaks = leaks.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "covered")
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        return docs.limit(0).join(items.select(F.col("id").alias("item")), F.lit(False)).select(F.col("id").alias(id_column), F.col("item").alias(item_column), F.lit(0.0).alias("covered"))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(find_leaks(documents, benchmark, id_column).select(id_column).distinct(), id_column, "left_anti")
