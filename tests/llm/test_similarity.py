"""The n-gram Jaccard join and its connected components against brute force."""

from __future__ import annotations

import random
import re

import pytest
from corpus_tables import corpus  # a fixture

from rarecatch.llm import components
from rarecatch.llm.similarity_join import jaccard_components


def expected(rows):
    sets = {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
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
    return {i: (len(sets[i]), root(i)) for i in ids}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(df).collect()}


def test_odd_texts(corpus):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "one"), (7, "a b c d e"), (8, "a b c d e"), (9, "a b c d f"), (10, " "), (11, "x " * 30000)]
    assert result(corpus(rows)) == expected(rows)


def test_empty_table(corpus):
    assert result(corpus([])) == {}


@pytest.mark.parametrize("seed", [1, 2])
def test_families_and_common_passages(corpus, seed, monkeypatch):
    """Near copies of a few texts, and one passage in most documents, with a low bar for costly elements."""
    monkeypatch.setattr("rarecatch.llm.similarity_join.COSTLY", 3)
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=14))
    bases = [draw.choices(vocabulary, k=draw.choice([8, 20, 60, 150])) for _ in range(12)]
    rows = []
    for i in range(160):
        words = list(draw.choice(bases))
        for _ in range(draw.randrange(0, 1 + len(words) // 25)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        text = " ".join(words[: draw.choice([len(words), len(words) - 2])])
        rows.append((i, f"{text} {passage}" if i % 3 else f"{passage} {' '.join(draw.choices(vocabulary, k=draw.randrange(5)))}"))
    assert result(corpus(rows)) == expected(rows)


def test_components_of_a_path_and_a_star(spark, monkeypatch):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}

    def found(method, links):
        return {r["node"]: r["component"] for r in method(spark.createDataFrame(links, "a long, b long")).collect()}

    assert found(components.connected_components, [*links, (200, None)]) == expected
    assert found(components.union_find, links) == expected
    monkeypatch.setattr(components, "IN_ONE_TASK", 10)
    assert found(components.union_find, links) == expected
