"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rarecatch.llm import manifest as merkle

SCHEMA = "doc_id long, lang string, text string, digest string, rank long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(i, lang, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)])


def climb(nodes):
    """The root of some nodes, and for each node its siblings from the bottom up."""
    beside = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    beside[i] += [nodes[j] for j in run if j != k]
        nodes, under = [h(*[nodes[k] for k in run]) for run in runs], [[i for k in run for i in under[k]] for run in runs]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for i, lang, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((i, leaf(i, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([digest for _, digest in groups[g]]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    return root, {(i, g): (digest, trees[g][0], h(*trees[g][1][k], *above[n])) for n, g in enumerate(names) for k, (i, digest) in enumerate(groups[g])}


def table(spark, rows):
    frame = spark.createDataFrame([(i, lang, text, "clash", 1) for i, lang, text in rows], SCHEMA)
    return frame.withColumn("digest", merkle.row_digest("doc_id", "lang", "text"))


def checked(now, manifest):
    return {(r["doc_id"], r["lang"]): r for r in merkle.check_rows(now, manifest, "doc_id", "lang", "digest").collect()}


@pytest.mark.parametrize("sizes", [[1], [9], [8, 1, 64], [1300, 3, 520, 1]])
def test_tree_and_changed_rows(spark, sizes):
    draw = random.Random(len(sizes))
    far = [*range(1 << 40, (1 << 40) + 500), (1 << 62) + 63] if len(sizes) == 3 else []
    ids = draw.sample([*range(-70, 4000), *far], sum(sizes))
    langs = [lang for lang, n in zip([None, "en", "é", "a=b"], sizes, strict=False) for _ in range(n)]
    rows = [(i, lang, draw.choice([None, "", "Same", f"Text {i}"])) for i, lang in zip(ids, langs, strict=True)]
    manifest = merkle.build_manifest(table(spark, rows), "doc_id", "lang", "digest")
    root, wanted = expected(rows)
    assert manifest.root == root
    changed = [(i, lang, text.lower() if text and i % 3 == 0 else text) for i, lang, text in rows]
    found = checked(table(spark, changed), manifest)
    assert {k: (r["leaf"], r["subroot"], r["proof"]) for k, r in found.items()} == wanted
    for (i, lang, text), (_, _, now) in zip(rows, changed, strict=True):
        result = found[i, lang]
        assert result["verified"] == (text == now) == (result["folded_root"] == root)


def test_many_groups(spark):
    rows = [(i, f"g{i % 600}", "x") for i in range(700)]
    manifest = merkle.build_manifest(table(spark, rows), "doc_id", "lang", "digest")
    root, wanted = expected(rows)
    assert manifest.root == root
    assert {k: (r["leaf"], r["subroot"], r["proof"]) for k, r in checked(table(spark, rows), manifest).items()} == wanted


def test_repeated_unknown_and_missing_rows(spark):
    rows = [(1, "en", "a"), (2, "en", "b"), (3, "fr", None)]
    manifest = merkle.build_manifest(table(spark, [*rows, *rows, (None, "en", "no id")]), "doc_id", "lang", "digest")
    assert manifest.root == expected(rows)[0]
    found = checked(table(spark, [*rows, *rows, (None, "en", "no id"), (9, "en", "new"), (2, "fr", "moved")]), manifest)
    assert {k: r["verified"] for k, r in found.items()} == {(1, "en"): True, (2, "en"): True, (3, "fr"): True, (None, "en"): False, (9, "en"): False, (2, "fr"): False}
    assert found[9, "en"]["leaf"] is None and found[9, "en"]["root"] is None


def test_conflicting_contents_of_one_id(spark):
    rows = [(1, "en", "a"), (1, "en", "b")]
    manifest = merkle.build_manifest(table(spark, rows), "doc_id", "lang", "digest")
    results = merkle.check_rows(table(spark, rows), manifest, "doc_id", "lang", "digest").orderBy("digest").collect()
    assert [r["verified"] for r in results] == [True, False]


def test_no_rows(spark):
    manifest = merkle.build_manifest(table(spark, []), "doc_id", "lang", "digest")
    assert manifest.root is None
    assert checked(table(spark, []), manifest) == {}
    assert [r["verified"] for r in checked(table(spark, [(1, "en", "a")]), manifest).values()] == [False]


def test_digest_of_a_row(spark):
    row = spark.range(1).select(merkle.row_digest(F.lit(12), F.lit("é"), F.lit(None), F.lit("")).alias("digest")).first()
    assert row["digest"] == h("2:12", "2:é", "-", "0:")
