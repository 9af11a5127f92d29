"""SuperMinHash near copies and links by leaders against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from corpus_tables import corpus  # a fixture

from rarecatch.llm import leaders
from rarecatch.llm.near_copies import near_copies, signatures

VOCABULARY = [f"w{i}" for i in range(400)]


def expected(rows, length=4):
    sets = {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies(df).collect()}


def edited(draw, words, edits):
    """A copy with some words replaced, added or left out."""
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + draw.choice([0, 1, 1, 1])] = [draw.choice(VOCABULARY)] * draw.choice([0, 1, 1, 1])
    return " ".join(words)


def test_odd_texts(corpus):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "one"), (7, "a b c d"), (8, "a b c d"), (9, "a b c e"), (10, " "), (11, "x " * 30000), (12, "y" * 100_000)]
    assert result(corpus(rows)) == expected(rows)


def test_empty_table_and_rows_without_id(corpus):
    assert result(corpus([])) == {}
    found = near_copies(corpus([(None, "a b c d e"), (None, None), (5, "a b c d e"), (5, "a b c d e")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, False), (0, 0, False), (5, 5, True), (5, 5, True)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_families_of_edited_copies(corpus, seed):
    """Many copies lie just beyond the threshold from the original, and link only with each other."""
    draw = random.Random(seed)
    passage = draw.choices(VOCABULARY, k=25)
    bases = [draw.choices(VOCABULARY, k=k) for k in (20, 60, 60, 150)]
    rows = [(i, edited(draw, (base := draw.choice(bases)) + passage * (i % 5 == 0), draw.randrange(0, 2 + len(base) // 20))) for i in range(350)]
    assert result(corpus(rows)) == expected(rows)


def compared_rows(corpus, monkeypatch, n):
    seen = []
    choose = leaders._comparisons

    def counted(*rows):
        chosen = choose(*rows)
        seen.append(chosen.count())
        return chosen

    monkeypatch.setattr(leaders, "_comparisons", counted)
    draw = random.Random(7)
    base = draw.choices(VOCABULARY, k=60)
    near_copies(corpus([(i, edited(draw, base, draw.randrange(5))) for i in range(n)])).count()
    return sum(seen)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    strays = []
    for _ in range(100):
        union = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
        a, b = signatures([np.sort(union[:180]), np.sort(union[20:])], 150)
        strays.append((a == b).mean() - 0.8)
    assert abs(np.mean(strays)) < 0.01
    assert np.std(strays) < 0.033  # that of independent hashes
