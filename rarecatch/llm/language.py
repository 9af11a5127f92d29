"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts says how likely each next byte is.
A byte not seen after the longest known context escapes to the next shorter
one, with the probability that PPM's method C gives, and without the bytes
that the longer context has ruled out.  The statistics are frozen after
training, so a text's code length under a language is a plain sum over its
bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecatch.llm.words import text_slices

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 400  # expected size of the training sample of each language
LEAST_COUNT = 4  # a context is kept if the sample holds it so often
MOST_CONTEXTS = 20_000
ORDER = 3
BITS_OF_NO_MODEL = 8.0  # bits for a byte of which nothing is known
_NEW_LINE = 10


@dataclass
class LanguageModel:
    """Frozen context trees of some languages.

    ``symbol`` numbers the bytes seen in training from 1; 0 stands for all
    others.  ``context`` maps three packed symbols to the longest context kept,
    and ``bits[context, next symbol, language]`` is a byte's code length.
    """

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length in bits of each text under each language."""
        n = self.bits.shape[1]
        symbols = self.symbol[data].astype(np.int32)
        packed = np.zeros(len(data), np.int32)
        for back in range(ORDER, 0, -1):
            before = np.full(len(data), self.symbol[_NEW_LINE], np.int32)
            before[back:] = symbols[:-back] if back < len(data) else symbols[:0]
            for i in range(back):  # nothing of the previous text is seen
                at = offsets[:-1] + i
                before[at[at < len(data)]] = self.symbol[_NEW_LINE]
            packed = packed * n + before
        bits = self.bits.reshape(-1, self.bits.shape[2])[self.context[packed] * n + symbols]
        total = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(bits, axis=0, out=total[1:], dtype=np.float64)
        return total[offsets[1:]] - total[offsets[:-1]]


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities in contexts with these counts, escaping to shorter contexts."""
    seen = counts > 0
    total, kinds = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    rest_sum = rest.sum(1, keepdims=True)
    escape = np.where(rest_sum > 0, kinds / np.maximum(total + kinds, 1), 0)
    known = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, known + escape * rest / np.where(rest_sum > 0, rest_sum, 1), shorter)


def train(texts: dict[str, list[str]]) -> LanguageModel:
    """Context trees of the given languages from the given whole texts."""
    languages = sorted(texts)
    corpora = [np.frombuffer("\n".join(["", "", "", *texts[x]]).encode(), np.uint8) for x in languages]
    seen = np.unique(np.concatenate([*corpora, np.array([_NEW_LINE], np.uint8)]))
    symbol = np.zeros(256, np.uint8 if len(seen) < 255 else np.int16)
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    # Contexts of 1 to 3 symbols that are frequent enough in all languages together; () is context 0.
    coded = [symbol[x].astype(np.int64) for x in corpora]
    kept = [np.zeros(1, np.int64)]
    for order in range(1, ORDER + 1):
        packed = np.concatenate([_packed(x, order, n) for x in coded])
        values, counts = np.unique(packed, return_counts=True)
        room = max(0, MOST_CONTEXTS - sum(map(len, kept)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        kept.append(np.sort(values[often[np.argsort(-counts[often], kind="stable")][:room]]))
    first = np.cumsum([0, *map(len, kept)])
    bits = np.zeros((first[-1], n, len(languages)), np.float32)
    unseen = 256 - len(seen)
    flat = np.full(n, 1 / 256)
    flat[0] = unseen / 256
    longest = np.zeros(1, np.int64)
    shorter_contexts = []
    for order in range(1, ORDER + 1):  # the context that each packed tuple of symbols falls to
        every = np.arange(n**order)
        fallback = longest[every % n ** (order - 1)]
        at = np.minimum(np.searchsorted(kept[order], every), max(0, len(kept[order]) - 1))
        hit = kept[order][at] == every if len(kept[order]) else np.zeros(len(every), bool)
        shorter_contexts.append(fallback[kept[order]])
        longest = np.where(hit, first[order] + at, fallback)
    for number, data in enumerate(coded):
        chances = np.zeros((first[-1], n))
        for order in range(ORDER + 1):
            counts = np.zeros((len(kept[order]), n))
            context = _packed(data, order, n)
            at = np.minimum(np.searchsorted(kept[order], context), max(0, len(kept[order]) - 1))
            if len(kept[order]):
                hit = kept[order][at] == context
                np.add.at(counts, (at[hit], data[ORDER:][hit]), 1)
            below = np.broadcast_to(flat, counts.shape) if order == 0 else chances[shorter_contexts[order - 1]]
            chances[first[order] : first[order + 1]] = _escape(counts, below)
        bits[:, :, number] = -np.log2(np.maximum(chances, 1e-12))
    bits[:, 0, :] += np.log2(max(unseen, 1))
    return LanguageModel(languages, symbol, longest.astype(np.int32), bits)


def _packed(data: np.ndarray, order: int, n: int) -> np.ndarray:
    """The ``order`` symbols before each position from the fourth on, as one number."""
    packed = np.zeros(max(0, len(data) - ORDER), np.int64)
    for back in range(order, 0, -1):
        packed = packed * n + data[ORDER - back : len(data) - back]
    return packed


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel | None:
    """Train on a sample of about ``per_language`` whole documents of each language.

    The sample depends only on the ids.  Rows with a null text or language are
    left out; without any other row there is no model.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna(subset=["text", "language"])
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("language") == language, per_language / count).otherwise(share)
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003 < share
    texts: dict[str, list[str]] = {}
    for row in rows.where(drawn).select("language", "text").toLocalIterator():
        texts.setdefault(row["language"], []).append(row["text"])
    return train(texts) if texts else None


def identify(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score, bits_per_byte)`` of every document's whole text.

    ``score`` is the language's posterior probability if all are equally
    likely beforehand.  A text that is null or has no letter is ``und`` with
    score 0, as is every text if there is no model.
    """
    column = F.col(text_column)
    letters = F.coalesce(column.rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(id_column).cast("long").alias(id_column), F.when(letters, column).alias("text"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            names, scores, rates = [], [], []
            for first, data, offsets in text_slices(part.column(1)):
                texts = len(offsets) - 1
                if model is None:
                    best, score, rate = np.zeros(texts, int), np.zeros(texts), np.full(texts, BITS_OF_NO_MODEL)
                else:
                    bits = model.code_lengths(data, offsets)
                    best = bits.argmin(1)
                    least = bits[np.arange(texts), best]
                    score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                    rate = least / np.maximum(np.diff(offsets), 1)
                known = part.column(1).slice(first, texts).is_valid().to_numpy(zero_copy_only=False) & (model is not None)
                names += [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, known, strict=True)]
                scores.append(np.where(known, score, 0.0))
                rates.append(np.where(known, rate, BITS_OF_NO_MODEL))
            if names:
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rates))], [id_column, "lang_pred", "score", "bits_per_byte"])

    return rows.mapInArrow(batches, f"`{id_column}` long, lang_pred string, score double, bits_per_byte double")


def with_known_language(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents written in a language that the model knows.

    Rejected are texts without letters and texts that no language's model
    codes in fewer bits than plain bytes need.  Rows are told apart by id and
    text, so that an id may be null or repeated.  Without a model all texts
    with letters are kept.
    """
    if model is None:
        return documents.where(F.col(text_column).rlike(r"\p{L}"))
    keyed = documents.withColumn("_row", F.xxhash64(id_column, text_column))
    found = identify(keyed, model, "_row", text_column)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < BITS_OF_NO_MODEL))
    return keyed.join(kept.select("_row"), "_row", "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])
