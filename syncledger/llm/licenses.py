"""Licence detection: notices compared with templates, and inheritance down the directory tree.

Every passage of a file around a word that speaks of a licence, wherever it begins, is compared
with the notices of common licences by the cosine of their TF-IDF vectors; the inverse
document frequencies are counted over all files. A passage must also have the words that name
the licence, if the notice has them. An SPDX line names its licence outright. A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, in_batches
from syncledger.session import materialize

# Words that tell a licence from others; a passage like a notice that has them must have them, too.
NAMING = {
    "MIT": "mit", "Apache-2.0": "apache 2", "GPL-3.0": "general 3", "GPL-2.0": "general 2", "LGPL-3.0": "lesser 3", "LGPL-2.1": "lesser 2 1",
    "AGPL-3.0": "affero 3", "BSD-3-Clause": "bsd", "BSD-2-Clause": "bsd 2", "MPL-2.0": "mozilla 2", "EPL-2.0": "eclipse 2",
    "BSL-1.0": "boost", "ISC": "isc", "Zlib": "zlib", "Artistic-2.0": "artistic 2", "CC0-1.0": "cc0", "CC-BY-4.0": "by 4",
    "CC-BY-SA-4.0": "sa sharealike 4", "CC-BY-NC-4.0": "nc noncommercial 4", "CC-BY-ND-4.0": "nd noderivatives 4",
    "CC-BY-NC-SA-4.0": "nc sa noncommercial sharealike 4", "CC-BY-NC-ND-4.0": "nc nd noncommercial noderivatives 4",
}
NAMES = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]
GNU = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Notices by SPDX identifier, as they stand in file headers and at the start of licence files.
NOTICES = [
    *[(licence, f"{verb} under the {name}.") for licence, name in NAMES for verb in ("Released", "This work is licensed")],
    *[(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")],
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", GNU.format("This program", "General", 3)),
    ("GPL-2.0", GNU.format("This program", "General", 2)),
    *[("LGPL-3.0", GNU.format(work, "Lesser General", 3)) for work in ("This library", "This program")],
    *[("LGPL-2.1", GNU.format(work, "Lesser General", 2.1)) for work in ("This library", "This program")],
    ("AGPL-3.0", GNU.format("This program", "Affero General", 3)),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
    ),
    ("MPL-2.0", "This source code is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("ISC", f"{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", f"{PERMISSION}. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
CUE = re.compile(r"licen[sc]e|redistribut|permission (?:is|to)\b|public domain|creative commons", re.I)
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
GNU_SUFFIX = re.compile(r"(GPL-[\d.]+)(?:-only|-or-later|\+)")
TERM = re.compile(r"[^\W_]+")
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)([.-][^/]*)?$"
LEAST_COSINE = 0.8


def terms_of(text: str) -> list[str]:
    return TERM.findall(text.lower())


class Templates:
    """Unit TF-IDF vectors of the notices over their own terms; any other term counts as met in no notice."""

    def __init__(self, documents: int, frequency: dict[str, int]) -> None:
        self.names = [name for name, _ in NOTICES]
        counts = [Counter(terms_of(notice)) for _, notice in NOTICES]
        self.lengths = [len(terms_of(notice)) for _, notice in NOTICES]
        self.naming = [set(terms_of(NAMING.get(name, ""))) & set(count) for name, count in zip(self.names, counts, strict=True)]
        self.column = {term: k for k, term in enumerate(sorted(set().union(*counts)))}
        self.idf = np.array([np.log((1 + documents) / (1 + frequency.get(term, 0))) + 1 for term in self.column])
        self.other = float(np.log(1 + documents) + 1) / 2
        self.rows = np.zeros((len(counts), len(self.column)))
        for row, count in zip(self.rows, counts, strict=True):
            for term, n in count.items():
                row[self.column[term]] = n * self.idf[self.column[term]]
        self.rows /= np.linalg.norm(self.rows, axis=1, keepdims=True)
        # What one occurrence of each term adds to the product with each notice; the last column is for any other term.
        self.shares = np.hstack([self.rows * self.idf, np.zeros((len(counts), 1))])

    def cosines(self, words: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
        """For every length of a notice: the cosine of each notice (row) with each passage of that length (column)."""
        columns = np.array([self.column.get(word, -1) for word in words])
        numbers: dict[str, int] = {}
        terms = np.array([numbers.setdefault(word, len(numbers)) for word in words])
        weights = np.where(columns >= 0, self.idf[columns], self.other)
        products = np.zeros((len(self.rows), len(words) + 1))
        np.cumsum(self.shares[:, columns], axis=1, out=products[:, 1:])
        # A passage's squared length is the sum of squared weights over all pairs of equal words in it.
        pairs = np.zeros((len(words) + 1, len(words) + 1))
        pairs[1:, 1:] = np.where(terms[:, None] == terms, weights**2, 0).cumsum(axis=0).cumsum(axis=1)
        for size in sorted({min(size, len(words)) for size in self.lengths}):
            first = np.arange(len(words) - size + 1)
            after = first + size
            squares = pairs[after, after] - 2 * pairs[first, after] + pairs[first, first]
            yield size, (products[:, size:] - products[:, : len(first)]) / np.sqrt(squares)

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence of an SPDX line, else of the notice most like any passage, and the cosine; None below ``LEAST_COSINE``."""
        stated = SPDX.search(text)
        if stated:
            return GNU_SUFFIX.sub(r"\1", stated[1]), 1.0
        text = text.lower()
        cues = [cue.start() for cue in CUE.finditer(text)]
        if not cues:
            return None, 0.0
        found = [(m.start(), m[0]) for m in TERM.finditer(text)]
        starts, words = [start for start, _ in found], [word for _, word in found]
        reach = max(self.lengths)
        name, best, most = None, (0.0, 0), 0.0
        stretches: list[list[int]] = []
        for at in sorted({bisect_right(starts, cue) - 1 for cue in cues}):
            if stretches and at <= stretches[-1][0] + reach:
                stretches[-1][1] = at
            else:
                stretches.append([at, at])
        # neighbouring cues share a passage, and a passage that repeats is compared once
        for around in {tuple(words[max(0, start - reach + 1) : end + reach]) for start, end in stretches}:
            for size, cosines in self.cosines(around):
                most = max(most, float(cosines.max()))
                for k, first in np.argwhere(cosines >= max(LEAST_COSINE, best[0] - 1e-9)).tolist():
                    # Of equally similar notices, the longest says most.
                    rank = (round(float(cosines[k, first]), 9), self.lengths[k])
                    if rank > best and self.naming[k].issubset(around[first : first + size]):
                        name, best = self.names[k], rank
        return (name, best[0]) if name else (None, most)


def term_frequencies(texts: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of all texts, and of those with each of the notices' terms."""
    known = {term for _, notice in NOTICES for term in terms_of(notice)}
    schema = pa.schema([("term", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            seen[""] += batch.num_rows
            for text in batch["text"].to_pylist():
                seen.update(known.intersection(terms_of(text or "")))
        yield batch_of(schema, list(seen), list(seen.values()))

    rows = in_batches(texts.select("text")).mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row["term"]: row["n"] for row in rows}
    return found.pop("", 0), found


def inherited(files: DataFrame) -> DataFrame:
    """``directory, licence`` for each directory of ``files`` with a licence file in it or above it."""
    directories = files.select("directory").distinct().where("directory IS NOT NULL")
    steps = F.split("directory", "/")
    above = directories.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps)))).select(
        "directory", "depth", F.when(F.col("depth") == 0, "").otherwise(F.array_join(F.slice(steps, 1, F.col("depth")), "/")).alias("ancestor")
    )
    owned = (
        files.where("is_licence AND own IS NOT NULL").groupBy(F.col("directory").alias("owner"))
        .agg(F.max_by("own", F.struct("similarity", "own")).alias("licence"))
    )
    return (
        above.join(owned, F.col("ancestor") == F.col("owner")).groupBy("directory")
        .agg(F.max_by("licence", "depth").alias("above"))
        .withColumnRenamed("directory", "below")
    )


def scan_licenses(files: DataFrame, *, path_column: str = "path", text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``path, licence, origin, similarity`` of every file, after those of its own columns that ``keep`` names.

    ``origin`` is ``notice`` for a licence named in the file, ``directory`` for one taken
    from the nearest licence file above (``LICENSE``, ``COPYING`` and the like), else NULL
    with a NULL ``licence``. ``similarity`` is the best cosine of the file's own passages.
    NULL and empty texts have no notice; a NULL path inherits nothing; repeated rows get a
    row each.
    """
    kept = F.struct(F.lit(0).alias("_"), *keep).alias("kept")
    texts = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"), kept)
    templates = Templates(*term_frequencies(texts))

    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([templates.best(text or "") for text in texts], columns=["own", "similarity"])

    name = F.element_at(F.split("path", "/"), -1)
    matched = materialize(
        in_batches(texts).withColumn("found", F.pandas_udf(match, "own string, similarity double")("text"))
        .select(
            "path", "kept", "found.own", "found.similarity",
            F.regexp_replace("path", "/?[^/]*$", "").alias("directory"), name.rlike(LICENCE_FILE).alias("is_licence"),
        )
    )
    return matched.join(inherited(matched), F.col("directory") == F.col("below"), "left").select(
        *[F.col("kept")[name].alias(name) for name in keep],
        "path",
        F.coalesce("own", "above").alias("licence"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("above").isNotNull(), "directory").alias("origin"),
        "similarity",
    )
