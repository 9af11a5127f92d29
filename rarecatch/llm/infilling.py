"""Fill-in-middle examples: a text cut in three, with the middle moved to its end.

A model that reads such texts learns to fill a gap from both sides.  A text is
cut between tokens: a word with the white space before it, or the white space
at the end.  One match of ``(token)*`` against the whole text keeps the end of
every repetition, which gives the number of tokens and both places to cut.

Every choice follows from a hash of the seed and the row's id, so a repeated
run cuts each text at the same places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
PERCENT_CUT = 50  # of all texts
PERCENT_SUFFIX_FIRST = 80  # of the texts that are cut
ROWS_AT_ONCE = 512

TOKENS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


def _draws(seed: int, row_id: int | None) -> list[int]:
    """Four whole numbers below 2**32 that depend on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, draws: list[int], percent_cut: int = PERCENT_CUT, percent_suffix_first: int = PERCENT_SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """``(tokens, form, prefix length, middle length, output)`` of one text."""
    ends = [0, *TOKENS.fullmatch(text).ends(1)] if text else [0]
    n = len(ends) - 1
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or draws[2] % 100 >= percent_cut:
        return n, "plain", None, None, text
    first, last = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    before, middle, after = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < percent_suffix_first:
        return n, "spm", first, last - first, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", first, last - first, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = SEED,
    percent_cut: int = PERCENT_CUT,
    percent_suffix_first: int = PERCENT_SUFFIX_FIRST,
) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` for every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for texts left as they are: those not drawn, empty or null ones,
    and those that hold a marker themselves.  ``n`` counts tokens; lengths are
    in code points and null for plain texts.  Repeated rows give equal results,
    and rows without an id share one draw.  Other columns are ignored.
    """
    schema = f"`{id_column}` long, n long, form string, prefix_chars long, middle_chars long, output string"

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for part in parts:
            for start in range(0, part.num_rows, ROWS_AT_ONCE):
                rows = part.slice(start, ROWS_AT_ONCE)
                made = [rearrange(text or "", _draws(seed, i), percent_cut, percent_suffix_first) for i, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True)]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*made, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], [id_column, "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col(id_column).cast("long").alias(id_column), F.col(text_column).alias("text")).mapInArrow(batches, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form.

    A marker cannot arise where a part of the text meets another marker, so
    the first of each is the one that was put in.
    """

    def between(opening: str, closing: str | None) -> Column:
        start = F.instr(output, opening) + len(opening)
        end = F.length(output) + 1 if closing is None else F.instr(output, closing)
        return F.substr(output, start, end - start)

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
