"""Fill-in-middle examples against a plain loop over tokens, and their way back."""

from __future__ import annotations

import hashlib
import re

from corpus_tables import corpus  # a fixture
from pyspark.sql import functions as F

from rarecatch.llm.infilling import fill_in_middle, restored

TEXTS = [None, "", " ", "\n\t ", "one", " one two  three ", "a<P>b c d", "<", "x <S y <M z S> P>", "é ü ß 漢字 😀 ok", "w " * 50_000, " " * 100_000, "x" * 100_000, "Same text twice.", "Same text twice."]


def expected(i, text, seed=42):
    text = text or ""
    digits = hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    before, middle, after = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return n, "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return n, "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_examples_and_restored_texts(corpus):
    rows = [(i, text) for i, text in enumerate(TEXTS * 8)]
    made = fill_in_middle(corpus(rows)).withColumn("back", restored(F.col("output"), F.col("form")))
    found = {r["doc_id"]: r for r in made.collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r = found[i]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(i, text)
        assert r["back"] == (text or "")
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_shares_are_parameters(corpus):
    rows = [(i, "some words to cut") for i in range(50)]
    assert {r["form"] for r in fill_in_middle(corpus(rows), percent_cut=0).collect()} == {"plain"}
    assert {r["form"] for r in fill_in_middle(corpus(rows), percent_cut=100, percent_suffix_first=0).collect()} == {"psm"}


def test_no_rows_and_rows_without_id(corpus):
    assert fill_in_middle(corpus([])).collect() == []
    first, second = fill_in_middle(corpus([(None, "a b c"), (None, "a b c")])).collect()
    assert first == second
