"""License notices in texts: MinHash retrieval over text windows, then exact containment.

A notice of m shingles always lies whole within one of the windows of 2m
shingles that start every m shingles.  Their Jaccard similarity is then at
least one half, so with 24 bands of one MinHash value each, the notice is
retrieved with a probability of more than 0.9999999; a notice of which only
four fifths are left, with 0.9999.  Retrieved windows are verified on their
shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecatch.llm.words import hash_runs, hash_words, mix, text_slices

WORDS = 5
CONTAINED = 0.8
BANDS = 24

# Usual notices by SPDX identifier, as authors put them into texts and files.  Words in braces
# tell a license or version from others with nearly the same notice; all of them must be there.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials {provided with the distribution. THIS SOFTWARE IS PROVIDED BY}",
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "CC0-1.0": ["This work is dedicated to the public domain under {CC0 1.0 Universal}.", "This work is marked with {CC0 1.0 Universal}."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "AGPL-3.0": [
        "This work is licensed under the {GNU Affero General Public License, version 3}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License as published} by the Free Software Foundation, {either version 3 of the License}",
    ],
    "GPL-2.0": [
        "This work is licensed under the {GNU General Public License, version 2}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License as published} by the Free Software Foundation, {either version 2 of the License}",
    ],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License, version 3}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License as published} by the Free Software Foundation, {either version 3 of the License}",
    ],
    "LGPL-2.1": [
        "This work is licensed under the {GNU Lesser General Public License, version 2.1}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License as published} by the Free Software Foundation, {either version 2.1 of the License}",
    ],
    "LGPL-3.0": [
        "This work is licensed under the {GNU Lesser General Public License, version 3}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License as published} by the Free Software Foundation, {either version 3 of the License}",
    ],
    "ISC": [
        "{Released under the ISC License}.",
        "{Licensed under the ISC License}.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# Names for notices that leave open which license it is; not reported where one of these licenses is.
OPEN = {"BSD": ("BSD-2-Clause", "BSD-3-Clause")}

# White space and ASCII punctuation part words here, so that "BY-NC" and "2.0." are two words each.
_PARTING = np.array([c <= 32 or 33 <= c < 48 or 58 <= c < 65 or 91 <= c < 97 or 123 <= c < 128 for c in range(256)])
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def _shingles(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_runs(hash_words(data, np.array([0, len(data)]), _PARTING).hashes, WORDS)


class _Notices:
    """Shingles and MinHash values of the notices, grouped by the size of their windows."""

    def __init__(self, notices: dict[str, list[str]]):
        self.shingles = [(name, np.unique(_shingles(text))) for name, texts in notices.items() for text in texts]
        self.telling = [np.unique(np.concatenate([np.empty(0, np.uint64), *map(_shingles, re.findall(r"\{(.*?)\}", text))])) for texts in notices.values() for text in texts]
        self.by_step: dict[int, list[int]] = {}
        for i, (_, shingles) in enumerate(self.shingles):
            if len(shingles):
                self.by_step.setdefault(1 << max(0, int(len(shingles) - 1).bit_length()), []).append(i)

    def retrieve(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """``(notice, start, width)`` of windows with a MinHash value in common with a notice."""
        found = set()
        for seed in _SEEDS:
            least, width = mix(shingles ^ seed), 1
            for step in sorted(self.by_step):
                while width < 2 * step:
                    shifted = np.full_like(least, np.iinfo(np.uint64).max)
                    shifted[: max(0, len(least) - width)] = least[width:]
                    least, width = np.minimum(least, shifted), 2 * width
                windows = least[::step]
                for notice in self.by_step[step]:
                    wanted = mix(self.shingles[notice][1] ^ seed).min()
                    found.update((notice, int(at) * step, width) for at in np.flatnonzero(windows == wanted))
        return found


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: dict[str, list[str]] | None = None, contained: float = CONTAINED) -> DataFrame:
    """``(id, license, contained, at_word)`` for each license of which a document holds a notice.

    ``contained`` is the largest share of a notice's shingles found in one
    window, ``at_word`` the first word, from 0, of the first such window.
    Texts that are null or shorter than a shingle hold no notice.
    """
    wanted = NOTICES if notices is None else notices

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Notices(wanted)
        for part in parts:
            rows = []
            ids = part.column(0).to_pylist()
            for first, data, offsets in text_slices(part.column(1)):
                words = hash_words(data, offsets, _PARTING)
                shingles = hash_runs(words.hashes, WORDS)
                best: dict[tuple[int, str], tuple[float, int]] = {}
                for notice, start, width in sorted(known.retrieve(shingles), key=lambda x: x[1]):
                    name, own = known.shingles[notice]
                    # A window may run over the end of a text; each text's part is verified alone.
                    texts = np.unique(np.searchsorted(words.bounds, [start, min(start + width, len(shingles)) - 1], side="right") - 1)
                    for text in range(texts[0], texts[-1] + 1):
                        begin, end = max(start, words.bounds[text]), min(start + width, words.bounds[text + 1] - WORDS + 1)
                        share = len(np.intersect1d(own, shingles[begin:end])) / len(own) if end > begin else 0.0
                        key = (text, name)
                        told = np.isin(known.telling[notice], shingles[begin:end]).all() if end > begin else False
                        if told and share >= contained and share > best.get(key, (0.0, 0))[0]:
                            best[key] = share, int(begin - words.bounds[text])
                rows += [(ids[first + text], name, share, at) for (text, name), (share, at) in best.items() if not any((text, other) in best for other in OPEN.get(name, ()))]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], [id_column, "license", "contained", "at_word"])

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(batches, f"`{id_column}` long, license string, contained double, at_word long")
