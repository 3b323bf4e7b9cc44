"""Find licence notices in documents.

A logistic regression over sparse word unigrams and bigrams sorts every paragraph, and the text around
every line break within a block, into a licence family or "unknown".  So notices are found on a single
line as well as wrapped over several, as in the comments of source files.  It is trained on variants of
known notices and, for the unknown class, on a bounded sample of paragraphs from the corpus; its
temperature is calibrated on held-out paragraphs.  A predicted family counts only if one of its templates
confirms it: the passage must hold most of the template, and word for word the names that tell this
licence and its version from others.  A negated notice ("not released under ...") is none.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _gnu(short: str, name: str, *versions: str) -> dict[str, list[str]]:
    terms = "you can redistribute it and/or modify it under the terms of the"
    return {
        f"{short}-{v}": [
            f"under the {{{name}, version {v}}}",
            f"under {{version {v} of the {name}}}",
            f"{terms} {{{name}}} as published by the Free Software Foundation, either {{version {v}}} of the License",
            *(f"under the {{{x}}}" for x in (f"{short} {v}", f"{short}v{v}", f"{short}v{v.removesuffix('.0')}", f"{short}-{v}-only", f"{short}-{v}-or-later")),
            *(f"SPDX-License-Identifier: {{{short}-{v}{end}}}" for end in ("-only", "-or-later")),
        ]
        for v in versions
    }


def _creative_commons(short: str, name: str) -> dict[str, list[str]]:
    return {f"CC-{short}-{v}": [f"under a {{Creative Commons {name} {v}}} License", f"under {{CC {short} {v}}}"] for v in ("3.0", "4.0")}


#: Common notices of each family.  Braces hold the words that must occur just so.
TEMPLATES = {
    "Apache-1.1": ["under the {Apache License, Version 1.1}", "{Apache Software License, Version 1.1}"],
    "Apache-2.0": ["under the {Apache License, Version 2.0}", "You may obtain a copy of the License at {http://www.apache.org/licenses/LICENSE-2.0}"],
    "BSD": [
        *(f"under the {{{x}}}" for x in ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-2-Clause", "BSD-3-Clause")),
        *(f"SPDX-License-Identifier: {{{x}}}" for x in ("BSD-2-Clause", "BSD-3-Clause")),
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted",
    ],
    "BSL-1.0": ["under the {Boost Software License, Version 1.0}"],
    "CC0-1.0": ["under {CC0 1.0}"],
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    **_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    "EPL-1.0": ["under the terms of the {Eclipse Public License v1.0}"],
    "EPL-2.0": ["under the terms of the {Eclipse Public License v2.0}"],
    **_gnu("AGPL", "GNU Affero General Public License", "3.0"),
    **_gnu("GPL", "GNU General Public License", "2.0", "3.0"),
    **_gnu("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
    "ISC": ["under the {ISC License}", "Permission to use, copy, modify, and/or distribute this software for any {purpose with or without fee is hereby granted}"],
    "MIT": ["under the {MIT License}", "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software"],
    "MPL-1.1": ["subject to the {Mozilla Public License Version 1.1}", "under the {Mozilla Public License Version 1.1}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}", "under the {Mozilla Public License, v. 2.0}"],
    "Unlicense": ["This is {free and unencumbered software} released into the public domain"],
}
for _family, _notices in TEMPLATES.items():
    _notices += [f"under {{{_family}}}", f"SPDX-License-Identifier: {{{_family}}}"]
FAMILIES = ["unknown", *TEMPLATES]
#: Bounds of the sample that the unknown class is trained on.
SAMPLE_DOCUMENTS = 200
SAMPLE_PARAGRAPHS = 2000
SAMPLE_CHARS = 2000
MIN_PROBABILITY = 0.5
MIN_COVER = 0.8
#: Families that templates are compared for, the most probable first.
CANDIDATES = 5
NEGATIONS = {"not", "never", "isn", "aren", "wasn", "longer"}
NEGATION_REACH = 6
#: Words that start a comment; the other comment marks have no letters and never count as words.
COMMENT_WORD = re.compile(r"^\s*(?:dnl|rem)\s", re.IGNORECASE)
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")
SKIPPED = {"a", "an", "the", "v", "version"}


def plain(words: list[str]) -> list[str]:
    """Words without articles, and with versions written alike: "version 2.0", "v. 2" and "v2" are all "2"."""
    return [m[1] if (m := VERSION.fullmatch(w)) else w for w in words if w not in SKIPPED]


def features(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:]))}


class Template:
    def __init__(self, notice: str):
        self.words = plain(WORD.findall(notice.lower()))
        self.features = features(self.words)
        self.names = [f" {' '.join(plain(WORD.findall(x)))} " for x in re.findall(r"{(.*?)}", notice.lower())]
        self.anchor = max(self.names[0].split(), key=len)  # no passage without this word can confirm the template

    def confirms(self, found: set[str], passage: str) -> bool:
        """Whether a passage, given as its features and as words between blanks, holds this notice and does not negate it."""
        if len(self.features & found) < MIN_COVER * len(self.features):
            return False
        first = passage.find(self.names[0])
        while first >= 0:
            at = first
            for name in self.names[1:]:
                at = at if at < 0 else passage.find(name, at)
            if at >= 0 and NEGATIONS.isdisjoint(passage[:first].split()[-NEGATION_REACH:]):
                return True
            first = passage.find(self.names[0], first + 1)
        return False


class LicenceModel:
    """The weights of a fitted classifier; features outside the vocabulary weigh nothing."""

    def __init__(self, others: list[str], seed: int = 5):
        chance = random.Random(seed)
        self.templates = {family: [Template(t) for t in ts] for family, ts in TEMPLATES.items()}
        known = [t for ts in self.templates.values() for t in ts]
        names = sorted({f for t in known for f in t.features})
        self.columns = {f: i for i, f in enumerate(names)}
        self.anchors = {t.anchor for t in known}
        self.reach = max(len(t.words) for t in known) + len(SKIPPED)
        others = [plain(WORD.findall(t.lower())) for t in others]
        filler = [w for t in others for w in t] or ["text"]
        samples = [(t, 0) for t in others]
        for label, family in enumerate(FAMILIES[1:], 1):
            for template in self.templates[family]:
                for n in range(12):  # shortened a little, or with other words around it
                    words = [w for w in template.words if n == 0 or chance.random() > 0.05]
                    around = chance.choices(filler, k=chance.randrange(0, 30))
                    cut = chance.randint(0, len(around))
                    samples.append(([*around[:cut], *words, *around[cut:]], label))
        chance.shuffle(samples)
        x = np.zeros((len(samples), len(names) + 1), np.float32)
        for row, (words, _) in zip(x, samples):
            row[[self.columns[f] for f in features(words) if f in self.columns]] = 1
            row[-1] = 1
        y = np.array([label for _, label in samples])
        held = np.arange(len(samples)) % 5 == 0
        seen, target = x[~held], np.eye(len(FAMILIES), dtype=np.float32)[y[~held]]
        share = 1 / np.maximum(1, target.sum(axis=0))[y[~held], None]  # every family weighs the same
        self.weights = np.zeros((len(names) + 1, len(FAMILIES)), np.float32)
        steepness = np.full_like(self.weights, 1e-8)
        for _ in range(150):  # steps shrink for features that have moved much, so rare ones learn as fast
            slope = seen.T @ (share * (self._softmax(seen @ self.weights) - target)) + 1e-4 * self.weights
            steepness += slope**2
            self.weights -= 0.3 * slope / np.sqrt(steepness)
        scores = x[held] @ self.weights
        loss = lambda t: -np.log(self._softmax(scores / t)[np.arange(held.sum()), y[held]] + 1e-12).mean()
        self.weights /= min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def classify(self, words: list[str], before: list[str] = ()) -> tuple[str, float]:
        """Family and probability of a passage; "unknown" unless a template confirms the family.

        ``before`` holds the words ahead of the passage, where a negation may stand."""
        if self.anchors.isdisjoint(words):
            return "unknown", 1.0
        words = plain(words)
        found = {f for f in features(words) if f in self.columns}
        p = self._softmax(self.weights[[self.columns[f] for f in found]].sum(axis=0) + self.weights[-1])
        if 1 - p[0] >= MIN_PROBABILITY:
            passage = f" {' '.join([*plain(before)[-NEGATION_REACH:], *words])} "
            for best in 1 + np.argsort(-p[1:], kind="stable")[:CANDIDATES]:
                if any(t.confirms(found, passage) for t in self.templates[FAMILIES[best]]):
                    return FAMILIES[best], float(p[best])
        return "unknown", float(p[0])

    def notices(self, text: str) -> tuple[int, list[tuple[int, str, float]]]:
        """The number of non-blank lines, and for each notice the line it starts on, its family and probability."""
        found, block, number = [], [], 0
        for line in [*text.split("\n"), ""]:
            words = WORD.findall(COMMENT_WORD.sub("", line).lower())
            if words:
                block.append((number, words))
            elif block:
                found += self._in_block(block)
                block = []
            number += bool(line.strip())
        return number, found

    def _in_block(self, block: list[tuple[int, list[str]]]) -> list[tuple[int, str, float]]:
        if all(self.anchors.isdisjoint(words) for _, words in block):
            return []
        found = [(i, *self.classify(words, block[k - 1][1] if k else ())) for k, (i, words) in enumerate(block)]
        found = [x for x in found if x[1] != "unknown"]
        taken = {(i, family) for i, family, _ in found}
        for k in reversed(range(len(block) - 1)):  # backwards, so that a notice starts on its own first line
            after, end = [], k + 1
            while end < len(block) and len(after) < self.reach:
                after += block[end][1][: self.reach - len(after)]
                end += 1
            family, p = self.classify(block[k][1][-self.reach :] + after, block[k - 1][1] if k else ())
            lines = {(i, family) for i, _ in block[k:end]}
            if family != "unknown" and not lines & taken:
                found.append((block[k][0], family, p))
                taken |= lines
        return sorted(found)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_paragraphs, licences) for every row; ``licences`` lists each notice found as (paragraph, family, probability).

    Paragraphs are the non-blank lines, numbered from 0; a notice that is wrapped over several counts for the
    first.  Lines without words end a block, and no notice reaches beyond its block.  Null and empty texts
    have none, and repeated rows get equal results.  Every paragraph of every document is classified.

    The unknown class is trained on up to ``SAMPLE_PARAGRAPHS`` paragraphs, of at most ``SAMPLE_CHARS``
    characters each, that do not mention licences.  They come from ``SAMPLE_DOCUMENTS`` documents, chosen by
    the hash of their id."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    chosen = [r["id"] for r in rows.select("id").where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).collect()]
    lines = rows.where(F.col("id").isin(chosen)).select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.length("line").between(1, SAMPLE_CHARS)).where("NOT lower(line) RLIKE 'licen[cs]e|permission|redistribution'")
    model = LicenceModel([r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(SAMPLE_PARAGRAPHS).collect()])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, notices = [], []
            for text in batch["text"]:
                count, found = model.notices(text)
                counts.append(count)
                notices.append([{"paragraph": i, "family": f, "probability": p} for i, f, p in found])
            yield pd.DataFrame({"id": batch["id"], "n_paragraphs": counts, "licences": notices})

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInPandas(run, f"id {kind}, n_paragraphs long, licences array<struct<paragraph: int, family: string, probability: double>>")
    return out.withColumnRenamed("id", id_col)
