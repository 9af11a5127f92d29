"""I-Match fingerprints: hashes of a text's terms that fall into random parts of a lexicon.

The lexicon holds the terms within a band of document frequency: neither
words that are everywhere nor words that are almost nowhere.  It is split at
random, at several rates, into small subsets.  A text's distinct terms are
sorted and those in each subset hashed together.  Two texts agree in a subset
exactly if they use the same of its terms, so near copies agree in many
subsets and unrelated texts in hardly any.

Terms are counted by slot in a table of fixed size, which any number of
distinct terms fits in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecatch.functions.barriers import computed_once
from rarecatch.llm.slots import in_table, slot_of, slot_table, with_scalar

LEAST_SHARE = 0.0005  # of all distinct texts that a lexicon term is found in
MOST_SHARE = 0.2
# Of ``rate`` random parts of the lexicon, the first ``count`` are subsets.
# Coarse parts suit short texts, fine parts long ones.
SUBSETS = [(8, 8), (64, 16), (512, 32)]


def _terms(text: Column) -> Column:
    """Slots of the distinct lower-cased words of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda word: slot_of(F.xxhash64(word))))


def lexicon(documents: DataFrame, text_column: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """The terms within a band of document frequency, as a scalar for ``signature``.

    Each distinct text counts once, however many copies it has.  A term also
    needs to be in two of them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = [F.xxhash64(text).alias("one"), F.xxhash64(text, F.lit(1)).alias("two")]
    terms = computed_once(documents.select(*key, _terms(text).alias("terms"))).groupBy("one", "two").agg(F.first("terms").alias("terms")).select(F.explode("terms").alias("term"))
    found = terms.groupBy("term").agg(F.count("*").alias("found"))
    texts_in_all = documents.select(*key).distinct().agg(F.count("*")).scalar()
    return slot_table(found.where((F.col("found") >= F.greatest(F.lit(2), texts_in_all * least)) & (F.col("found") <= texts_in_all * most)).select("term"))


def with_signature(rows: DataFrame, terms: Column, text_column: str = "text", name: str = "signature") -> DataFrame:
    """``rows`` with an array of one hash for each subset of the lexicon ``terms``.

    A hash is null where the text has no term of the subset.  Equal texts have
    equal signatures; a null text counts as empty.
    """

    def known(lexicon_terms: Column) -> Column:
        return F.array_sort(F.filter(_terms(F.col(text_column)), lambda term: in_table(lexicon_terms, term)))

    def at_rate(known: Column, rate: int, count: int) -> Column:
        parts = F.transform(known, lambda term: F.struct(F.pmod(F.xxhash64(term, F.lit(rate)), F.lit(rate)).alias("part"), term.alias("term")))
        drawn = F.filter(parts, lambda x: x["part"] < count)

        def hashed(drawn: Column, part: Column) -> Column:
            own = F.filter(drawn, lambda x: x["part"] == part)
            return F.when(F.size(own) > 0, F.xxhash64(own))

        # One-element arrays keep an intermediate result from being computed for every part.
        return F.flatten(F.transform(F.array(drawn), lambda d: F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda part: hashed(d, part))))

    return with_scalar(rows, terms, name, lambda scalar: F.flatten(F.transform(F.array(known(scalar)), lambda k: F.concat(*[at_rate(k, rate, count) for rate, count in SUBSETS]))))


def printed(signature: Column) -> Column:
    """The signature as text: eight hexadecimal digits a subset, or a dash where it has no term."""
    digits = F.transform(signature, lambda x: F.coalesce(F.lpad(F.lower(F.hex(x.bitwiseAND(0xFFFFFFFF))), 8, "0"), F.lit("-")))
    return F.array_join(digits, ".")


def likeness(one: Column, other: Column) -> Column:
    """Share of agreeing subsets among those that either text has terms of, from 0 to 1.

    Two texts without any term of the lexicon are alike: 1.
    """
    pairs = F.zip_with(one, other, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), F.when(a == b, 1).otherwise(0)))
    used = F.filter(pairs, lambda x: x.isNotNull())
    return F.when(F.size(used) > 0, F.aggregate(used, F.lit(0), lambda total, x: total + x) / F.size(used)).otherwise(1.0)
