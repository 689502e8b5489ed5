"""Licence notices in documents, found by winnowed fingerprints and banded alignment."""

from __future__ import annotations

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ticklab.llm.tables import in_small_batches
from ticklab.llm.words import PUNCTUATION, find_words, shingle_hashes, text_slices

#: Notices and opening clauses by SPDX name; a name may have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
]

NOTICES += [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES "
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]

for _name, _title, _version, _work, _mark in [
    ("GPL-2.0", "General", "2", "program", ";"),
    ("LGPL-2.0", "Library General", "2", "library", ";"),
    ("LGPL-2.1", "Lesser General", "2.1", "library", ";"),
    ("LGPL-3.0", "Lesser General", "3", "program", ":"),
    ("AGPL-3.0", "Affero General", "3", "program", ":"),
]:
    NOTICES += [
        (_name, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
        (
            f"{_name}-or-later",
            f"This {_work} is free software{_mark} you can redistribute it and/or modify it under the terms of the GNU {_title} Public "
            f"License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        ),
    ]

for _code, _title in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _kind in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")]:
        NOTICES += [
            (f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}."),
            (f"CC-{_code}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_kind} License."),
        ]
NOTICES = list(dict.fromkeys(NOTICES))

#: Whole licence texts, a file for each SPDX name.
TEXTS = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted((files("ticklab.llm") / "license_texts").iterdir(), key=lambda f: f.name)]

TEMPLATES = NOTICES + TEXTS

#: Words in a fingerprint, and runs among which one is kept.
RUN, WINDOW = 3, 3

#: Least part of a notice's words that must be found in order.
COVERAGE = 0.85

#: Least part of a template's fingerprints that must lie near a diagonal before it is aligned there.
MIN_PRINTS = 0.05

#: Cells of an alignment hold three numbers of this many bits; no template has as many words.
_BITS = 20


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest value in each window of runs, the last of equal ones."""
    window = min(window, len(runs))
    return np.unique([i + window - 1 - int(np.argmin(runs[i : i + window][::-1])) for i in range(len(runs) - window + 1)]) if window else np.zeros(0, int)


def _index(templates: list[tuple[str, str]]) -> tuple[list[np.ndarray], dict[int, list[tuple[int, int]]]]:
    """Word hashes of each template, and the templates and places of each fingerprint."""
    texts, places = [], {}
    for number, (_, text) in enumerate(templates):
        _, data, offsets = next(text_slices(pa.array([text])))
        words = find_words(data, offsets, PUNCTUATION)
        runs, first = shingle_hashes(words, RUN)
        texts.append(words.hashes)
        for i in winnow(runs, WINDOW):
            places.setdefault(int(runs[i]), []).append((number, int(first[i])))
    return texts, places


def align(template: np.ndarray, document: np.ndarray, start: int, band: int) -> tuple[int, int, int]:
    """Align a template with a document whose word `start` should be its first, give or take `band`.

    Returns how many of the template's words occur in order, and the first and the last place
    where one does. Only places within the band around the diagonal are compared.
    """
    # A cell holds the count, then first and last place counted down, so the largest is the best.
    width, low, one = 2 * band + 1, (1 << _BITS) - 1, 1 << 2 * _BITS
    begin = start - band
    near = np.zeros(len(template) + width, dtype=np.uint64)
    inside = document[max(0, begin) : max(0, begin + len(near))]
    near[max(0, -begin) : max(0, -begin) + len(inside)] = inside
    above = np.zeros(width + 1, dtype=np.int64)
    down = low - np.arange(len(near))
    for i, word in enumerate(template):
        row, before = above[1:].copy(), above[:-1]
        hit = np.flatnonzero(near[i : i + width] == word)
        if len(hit):
            place, cell = down[i + hit], before[hit]
            step = np.where(cell > 0, (cell & ~low) + one, one | place << _BITS) | place
            row[hit] = np.maximum(row[hit], step)
            row = np.maximum.accumulate(row)
        above[:-1], above[-1] = row, 0
    best = int(above.max())
    return best >> 2 * _BITS, begin + low - (best >> _BITS & low), begin + low - (best & low)


def _starts(diagonals: np.ndarray, band: int, least: float) -> list[int]:
    """Where a template may start: the middles of bands that hold enough fingerprints."""
    diagonals, out = np.sort(diagonals), []
    votes = np.searchsorted(diagonals, diagonals + band, side="right") - np.arange(len(diagonals))
    left = np.flatnonzero(votes >= least)
    while len(left):
        near = left[diagonals[left] <= diagonals[left[0]] + band]
        best = near[np.argmax(votes[near])]
        out.append(int(diagonals[best + votes[best] // 2]))
        left = left[diagonals[left] > out[-1] + band]
    return out


def _scan(templates: list[tuple[str, str]], coverage: float):
    texts, places = _index(templates)
    prints = np.sort(np.fromiter(places, np.uint64, len(places)))
    least = MIN_PRINTS * np.bincount([number for found in places.values() for number, _ in found], minlength=len(texts))

    def spans_of(words, begin, end, hits):
        """The notices of one text: (template, matched words, first and last word)."""
        document, diagonals, found = words.hashes[begin:end], {}, []
        for run, at in hits:
            for number, place in places[run]:
                diagonals.setdefault(number, []).append(at - place)
        for number, own in diagonals.items():
            if len(own) < least[number]:
                continue
            band = 3 + len(texts[number]) // 10
            for start in _starts(np.array(own), band, least[number]):
                count, first, last = align(texts[number], document, start, band)
                if count >= coverage * len(texts[number]):
                    found.append((count, count / len(texts[number]), number, first, last))
        kept = []
        for _, part, number, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if all(last < a or first > b for _, _, a, b in kept):
                kept.append((part, number, first, last))
        return sorted(kept, key=lambda f: f[2])

    def run(batches):
        for batch in batches:
            ids, rows = [], []
            for row, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, PUNCTUATION)
                runs, first = shingle_hashes(words, RUN)
                hit = np.flatnonzero(prints[np.minimum(np.searchsorted(prints, runs), len(prints) - 1)] == runs)
                text = words.text[first[hit]]
                for t in np.unique(text):
                    begin, end = words.bounds[t], words.bounds[t + 1]
                    own = hit[text == t]
                    for part, number, a, b in spans_of(words, begin, end, zip(runs[own].tolist(), (first[own] - begin).tolist())):
                        whole = data[offsets[t] : words.end[begin + b]]
                        letters = np.cumsum((whole & 0xC0) != 0x80)
                        ids.append(row + t)
                        rows.append((templates[number][0], number, part, int(letters[words.start[begin + a] - offsets[t]]) - 1, int(letters[-1])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "license", "template", "coverage", "start", "end"],
            )

    return run


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Find licence notices in documents (doc_id, text).

    Returns a row for each notice found: doc_id, license, template (its number), coverage
    (part of the template's words found in order) and its span in the text, from character
    `start` up to `end`. Of overlapping notices the one with most words counts. Punctuation,
    case and a few words more or less don't matter. Null and empty texts hold none. The
    templates are notices and whole licence texts kept by hand, which every task holds.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        _scan(templates, coverage), f"doc_id {kind}, license string, template int, coverage double, start long, end long"
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in all documents."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
