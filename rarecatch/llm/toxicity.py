"""Toxicity scores from a learned lexicon, misspellings included.

Terms and word stems that mark toxic documents are learned from labelled ones
and kept in a trie.  Every word of a text runs through the intersection of
that trie with a Levenshtein automaton, so a term is also found with one
letter changed, missing or added.  The words around a hit then decide how much
it counts: less inside quotation marks or beside words of reporting, more
beside words that address a reader.  A logistic curve, fitted on the same
labelled documents, turns the sum into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecatch.functions.barriers import computed_once
from rarecatch.session import reliable_checkpoint

SAMPLE_DOCUMENTS = 20_000  # labelled documents used for training, about
MOST_TERMS = 2_000
LEAST_DEVIATIONS = 5.0  # by which a term's toxic documents exceed what chance would give
LEAST_PRECISION = 0.5  # share of a term's documents that are toxic
LEAST_STEM = 4  # letters
LEAST_FUZZY = 5  # letters of a term that is also matched with one edit
LEAST_FUZZY_PRECISION = 0.9  # and its precision
FUZZY_WEIGHT = 0.6
WINDOW = 6  # words on each side of a hit
REPORTED = 0.25
ADDRESSED = 1.5
MOST_EVIDENCE = 3.0
KNOWN_WORDS = 400_000
SAMPLES = 6  # samples of each text's words, by which near copies are known
ONE_TEXT = 1_000_000  # weight of a text without copies; whole numbers add up exactly

# Words of reporting and of address, in English, German, French and Spanish.
REPORTING = frozenset("said says wrote quote quoted quotes called term word phrase sagte schrieb zitat wort dit écrit cite mot dijo escribió cita palabra".split())
ADDRESSING = frozenset("you your youre du dich dir dein ihr tu toi ton vous votre tú ti usted vosotros".split())
_QUOTES = re.compile(r"\"[^\"\n]{1,300}\"|“[^”\n]{1,300}”|„[^“”\n]{1,300}[“”]|«[^»\n]{1,300}»")
_WORDS = r"[\p{L}\p{N}]+"
_WORD = re.compile(r"[^\W_]+")
_END = "$"


@dataclass
class Lexicon:
    """Toxic terms and their precision.

    A term that ends in ``$`` is a whole word, any other a stem.

    ``innocent`` holds words one edit away from a term that clean documents use.
    """

    terms: dict[str, float]
    innocent: frozenset[str] = frozenset()
    bias: float = -3.0
    slope: float = 3.0
    _trie: list[dict[str, int]] = field(default_factory=list, repr=False)
    _accepts: dict[int, tuple[float, float]] = field(default_factory=dict, repr=False)
    _states: dict[frozenset, int] = field(default_factory=dict, repr=False)
    _sets: list[frozenset] = field(default_factory=list, repr=False)
    _steps: dict[tuple[int, str], int] = field(default_factory=dict, repr=False)
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._trie = [{}]
        for term, precision in self.terms.items():
            node = 0
            for letter in term:
                if letter not in self._trie[node]:
                    self._trie.append({})
                    self._trie[node][letter] = len(self._trie) - 1
                node = self._trie[node][letter]
            fuzzy = len(term.removesuffix(_END)) >= LEAST_FUZZY and precision >= LEAST_FUZZY_PRECISION
            self._accepts[node] = precision, precision * FUZZY_WEIGHT * fuzzy
        self._number(frozenset({(0, 0)}))

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "innocent": self.innocent, "bias": self.bias, "slope": self.slope}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _number(self, states: frozenset) -> int:
        if states not in self._states:
            self._states[states] = len(self._sets)
            self._sets.append(states)
        return self._states[states]

    def _step(self, state: int, letter: str, first: bool) -> int:
        """Follow one letter; a state is a set of (trie node, edits so far)."""
        after = set()
        for node, edits in self._sets[state]:
            children = self._trie[node]
            if letter in children:
                after.add((children[letter], edits))
            if not edits and not first:  # the first letter is never misspelled
                if letter != _END:
                    after.add((node, 1))
                    after.update((child, 1) for other, child in children.items() if other != _END)
                for other, child in children.items():
                    if other != _END and letter in self._trie[child]:
                        after.add((self._trie[child][letter], 1))
        return self._number(frozenset(x for x in after if (x[0], 0) == x or (x[0], 0) not in after))

    def weight(self, word: str) -> float:
        """A lexicon word's precision, less for a misspelled one, 0 for any other word."""
        best, state = 0.0, 0
        for i, letter in enumerate(word + _END):
            key = (state, letter) if i else (-1, letter)
            if key not in self._steps:
                self._steps[key] = self._step(state, letter, i == 0)
            state = self._steps[key]
            if not self._sets[state]:
                break
            for node, edits in self._sets[state]:
                weights = self._accepts.get(node)
                if weights and not (edits and word in self.innocent):
                    best = max(best, weights[edits])
        return best

    def evidence(self, text: str) -> float:
        """How much a text's toxic words add up to, in view of the words around them."""
        lowered = text.lower()
        words = _WORD.findall(lowered)
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        hits = {}
        for word in set(words):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = self.weight(word)
            if weight:
                hits[word] = weight
        if not hits:
            return 0.0
        quoted = [(m.start(), m.end()) for m in _QUOTES.finditer(lowered)]
        total, next_quote = 0.0, 0
        for i, match in enumerate(_WORD.finditer(lowered)):
            if match[0] not in hits:
                continue
            while next_quote < len(quoted) and quoted[next_quote][1] <= match.start():
                next_quote += 1
            around = words[max(0, i - WINDOW) : i + WINDOW + 1]
            reported = next_quote < len(quoted) and quoted[next_quote][0] < match.start() or not REPORTING.isdisjoint(around)
            total += hits[match[0]] * (REPORTED if reported else 1.0 if ADDRESSING.isdisjoint(around) else ADDRESSED)
        return min(total, MOST_EVIDENCE)


def _choose_terms(words: DataFrame, toxic: float, clean: float) -> dict[str, float]:
    """The shortest stems, or whole words, that are much more frequent in toxic documents."""
    ends = F.concat("word", F.lit(_END))
    stems = F.transform(F.sequence(F.least(F.lit(LEAST_STEM), F.length(ends)), F.length(ends)), lambda n: F.substr(ends, F.lit(1), n))
    counts = words.select("toxic", "clean", F.explode(stems).alias("stem")).groupBy("stem").agg((F.sum("toxic") / ONE_TEXT).alias("toxic"), (F.sum("clean") / ONE_TEXT).alias("clean"))
    found = F.col("toxic") + F.col("clean")
    chance = found * toxic / (toxic + clean)
    telling = (F.col("toxic") - chance >= LEAST_DEVIATIONS * F.sqrt(chance + 0.5)) & (F.col("toxic") >= LEAST_PRECISION * found)
    rows = counts.where(telling).orderBy(F.desc("toxic"), "stem").limit(20 * MOST_TERMS).collect()
    held = {row["stem"]: (row["toxic"], row["toxic"] / (row["toxic"] + row["clean"])) for row in rows}
    # A stem that always goes on with the same letter is no stem yet.
    unfinished = {stem[:-1] for stem, (n, _) in held.items() if stem[:-1] in held and held[stem[:-1]][0] == n}
    finished = {stem for stem in held if stem not in unfinished}
    chosen = [stem for stem in finished if not any(stem[:n] in finished for n in range(1, len(stem)))]
    return {stem: held[stem][1] for stem in sorted(chosen, key=lambda x: (-held[x][0], x))[:MOST_TERMS]}


def _logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a lightly regularised logistic curve, by Newton's method."""
    x = np.stack([np.ones_like(evidence), evidence], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-1]), x.T @ (labels - p) - np.array([1e-3, 1e-1]) * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def _copied(texts: DataFrame) -> DataFrame:
    """``(id, label, weight)`` of texts with near copies of the same label; all copies of a text weigh as much as one.

    Copies have the three words with the least hashes in common, for at least one of a few hash functions.
    """

    def sample(i: int) -> Column:
        return F.xxhash64(F.slice(F.array_sort(F.transform("words", lambda word: F.xxhash64(word, F.lit(i)))), 1, 3), F.lit(i))

    samples = reliable_checkpoint(texts.select("id", "label", F.explode(F.array(*map(sample, range(SAMPLES)))).alias("sample")))
    shared = samples.groupBy("sample", "label").agg(F.count("*").alias("copies")).where("copies > 1")
    sizes = samples.join(F.broadcast(shared), ["sample", "label"]).groupBy("id", "label").agg(F.max("copies").alias("copies"))
    return reliable_checkpoint(sizes.select("id", "label", F.floor(ONE_TEXT / F.col("copies")).alias("weight")))


def _complete_rows(labelled: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """``(id, text, label)`` of the rows that lack none of them.

    Texts are tested by themselves, so that Spark can do it before a join that
    ``labelled`` comes from.  Rows are then counted without moving their texts.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    return rows.where(F.col("text").isNotNull()).dropna(subset=["id", "label"])


def fit_lexicon(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", documents: int = SAMPLE_DOCUMENTS) -> Lexicon:
    """Learn the lexicon from about ``documents`` labelled rows, drawn by id.

    Rows with a null text or label are left out.  Without toxic and clean
    rows the lexicon is empty and every score low.
    """
    rows = _complete_rows(labelled, id_column, text_column, label_column)
    share = documents / max(1, rows.select("id", "label").count())
    rows = reliable_checkpoint(rows.where(F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1_000_003)) / 1_000_003 < share))
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({})
    distinct = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORDS), F.lit(0)))
    texts = computed_once(rows.select("id", "label", distinct.alias("words")))
    # Copies of one document would make all of its rare words look toxic, or clean.
    copied = _copied(texts)
    spared = {row["label"]: row["spared"] / ONE_TEXT for row in copied.groupBy("label").agg(F.sum(ONE_TEXT - F.col("weight")).alias("spared")).collect()}
    weighed = texts.join(F.broadcast(copied), ["id", "label"], "left").select("label", F.coalesce("weight", F.lit(ONE_TEXT)).alias("weight"), F.explode("words").alias("word"))
    words = weighed.groupBy("word").agg(*[F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0)).alias(name) for name, label in (("toxic", 1), ("clean", 0))])
    lexicon = Lexicon(_choose_terms(words, sizes[1] - spared.get(1, 0), sizes[0] - spared.get(0, 0)))

    def misread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[[0 < lexicon.weight(word) for word in part["word"]]]

    # Misspellings are rare in clean documents; exact matches take no notice of this list.
    usual = words.where((F.col("clean") >= 2 * ONE_TEXT) & (F.col("toxic") < LEAST_PRECISION * F.col("clean"))).select("word")
    lexicon = Lexicon(lexicon.terms, frozenset(row["word"] for row in usual.mapInPandas(misread, "word string").limit(20 * MOST_TERMS).collect()))
    seen = _evidence(rows, lexicon, "id", "text", "label int").groupBy("evidence", "label").count().toPandas()
    counts = seen["count"].to_numpy()
    bias, slope = _logistic(np.repeat(seen["evidence"].to_numpy(), counts), np.repeat(seen["label"].to_numpy(), counts))
    return Lexicon(lexicon.terms, lexicon.innocent, bias, slope)


def _evidence(rows: DataFrame, lexicon: Lexicon, id_column: str, text_column: str, *others: str) -> DataFrame:
    names = [other.split()[0] for other in others]

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = part.drop(columns=text_column)
            found["evidence"] = [lexicon.evidence(text or "") for text in part[text_column]]
            yield found

    schema = "".join(f", {other}" for other in others)
    return rows.select(F.col(id_column).cast("long").alias(id_column), *names, text_column).mapInPandas(batches, f"`{id_column}` long{schema}, evidence double")


def toxicity(documents: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` of every document's whole text, from 0 to 1; a null text counts as empty."""
    found = _evidence(documents, lexicon, id_column, text_column)
    return found.select(id_column, (1 / (1 + F.exp(-(F.lit(lexicon.bias) + F.lit(lexicon.slope) * F.col("evidence"))))).alias("score"))
