"""Finding licence notices by a trained paragraph classifier.

A multinomial logistic regression over hashed words and word pairs tells licence families from
ordinary text. It learns from well-known notices, damaged and continued in many ways, and from
a bounded sample of the corpus's own paragraphs as the unknown class. Its scores are calibrated
on notices and paragraphs that it hasn't seen, and a prediction counts only if the paragraph
also holds most of the words of one of the family's notices. Notices of related families differ in
a word or two, such as "Lesser"; among the likeliest families the best covered notice decides.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.arrow_text import ALPHANUMERIC, Words, mixed, with_columns
from cartwheel.sources.tables import read_table

#: Common public notices by family.
NOTICES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc0": [
        "Released under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "epl": [
        "Released under the Eclipse Public License",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "isc": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
}
#: The Creative Commons licences that ask for attribution, and what else they ask for.
TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
NOTICES |= {
    f"cc-{code.lower()}": [
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
        f"SPDX-License-Identifier: CC-{code}-4.0",
    ]
    for code, name in TERMS.items()
}
UNKNOWN = "unknown"
FEATURES = 1 << 16
SAMPLE = 4000
VARIANTS = 120
LEAST_CHANCE = 0.5
#: Families whose notices are compared with a paragraph.
LIKELIEST = 4
LEAST_COMMON = 0.75
#: Words of an ordinary paragraph that the model learns from.
LEARNED_WORDS = 60
#: Ordinary words around a notice in training; a run of lines holds about as many.
MOST_AROUND = 30
#: Characters on both sides of a line end that are searched for a notice wrapped there.
REACH = max(len(text) for family in NOTICES.values() for text in family) * 5 // 4


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of words in order, and where each text's begin (and the end)."""
    second = np.roll(words.hashes, -1)
    last = np.zeros(len(second), bool)
    last[(words.bounds[1:] - 1)[words.counts > 0]] = True
    pair = mixed(words.hashes * np.uint64(3) + np.where(last, np.uint64(0), second))
    both = np.stack([words.hashes, pair], 1).ravel() & np.uint64(FEATURES - 1)
    return both.astype(np.int64), 2 * words.bounds


class Notice:
    """The words of a notice, and those that tell it apart from similar notices of other families."""

    def __init__(self, label: int, words: set[str]):
        self.label, self.words, self.telling = label, words, []

    def compare(self, notices: list[Notice]) -> None:
        rivals = [n for n in notices if n.label != self.label and 2 * len(n.words & self.words) >= len(self.words)]
        own = [{w for w in self.words - n.words if not w.isdigit()} for n in rivals]
        self.telling = [words for words in own if words]

    def covered(self, text: set[str]) -> float:
        """Share of the notice's words in ``text``; 0 if nothing there tells it from a similar notice."""
        return len(self.words & text) / len(self.words) if all(words & text for words in self.telling) else 0.0


class LicenceModel:
    """Weights of every feature for every family, with a calibrated scale for the scores."""

    def __init__(self, ordinary: list[str], seed: int = 1):
        rnd, self.families = random.Random(seed), [*sorted(NOTICES), UNKNOWN]
        own = [words for text in ordinary if (words := text.split())] or [["text"]]
        self.notices = [Notice(label, set(self._words(t))) for label, family in enumerate(self.families[:-1]) for t in NOTICES[family]]
        for notice in self.notices:
            notice.compare(self.notices)
        telling = set().union(*(words for notice in self.notices for words in notice.telling))
        texts, labels = [" ".join(words[:LEARNED_WORDS]) for words in own], [len(NOTICES)] * len(own)
        for label, family in enumerate(self.families[:-1]):
            for k in range(VARIANTS):
                words = NOTICES[family][k % len(NOTICES[family])].split()
                words = [w for w in words if rnd.random() > 0.08 or telling & set(self._words(w))] if k > 2 else words
                around = rnd.choice(own)[: rnd.randrange(MOST_AROUND)] if k % 2 else []
                texts.append(" ".join([*around, *words] if k % 4 == 1 else [*words, *around]))
                labels.append(label)
        order = rnd.sample(range(len(texts)), len(texts))
        texts, labels = [texts[i] for i in order], np.array([labels[i] for i in order])
        self.weights, self.scale = np.zeros((FEATURES, len(self.families)), np.float32), 1.0
        cut = len(texts) * 4 // 5
        self._train(texts[:cut], labels[:cut])
        scores = self._scores(Words(pa.array(texts[cut:]), ALPHANUMERIC))
        self.scale = min((0.25, 0.5, 1, 2, 4), key=lambda s: -np.log(self._chances(scores * s)[np.arange(len(scores)), labels[cut:]] + 1e-9).sum())

    @staticmethod
    def _words(text: str) -> list[str]:
        return re.findall(r"[a-z0-9]+", text.lower())

    @staticmethod
    def _chances(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _train(self, texts: list[str], labels: np.ndarray, rounds: int = 60, rate: float = 3.0) -> None:
        places, bounds = features(Words(pa.array(texts), ALPHANUMERIC))
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        share = (1 / np.sqrt(np.maximum(np.diff(bounds), 1)))[text_of].astype(np.float32)
        weight = (1 / np.bincount(labels, minlength=len(self.families)).clip(1))[labels][:, None]
        for _ in range(rounds):
            miss = self._chances(self._scores_of(places, bounds))
            miss[np.arange(len(texts)), labels] -= 1
            slope = (miss * weight)[text_of] * share[:, None]
            for family in range(len(self.families)):
                self.weights[:, family] -= rate * np.bincount(places, slope[:, family], FEATURES)

    def _scores_of(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums, filled = np.zeros((len(bounds) - 1, len(self.families))), np.diff(bounds) > 0
        if filled.any():
            sums[filled] = np.add.reduceat(self.weights[places], bounds[:-1][filled], axis=0)
        return sums / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None]

    def _scores(self, words: Words) -> np.ndarray:
        return self._scores_of(*features(words)) * self.scale

    def find(self, paragraphs: pa.Array) -> list[tuple[int, str, float]]:
        """Number and family of the paragraphs that hold a confirmed notice, and the chance that it is one."""
        chances, found = self._chances(self._scores(Words(paragraphs, ALPHANUMERIC))), []
        known = 1 - chances[:, -1]
        for row in np.flatnonzero(known >= LEAST_CHANCE):
            own, likely = set(self._words(paragraphs[row].as_py())), set(np.argsort(-chances[row, :-1])[:LIKELIEST])
            covered = [(n.covered(own), len(n.words), n.label) for n in self.notices if n.label in likely]
            share, _, label = max(covered)
            if share >= LEAST_COMMON:
                found.append((int(row), self.families[label], float(known[row])))
        return found


def train_licence_model(docs: DataFrame, sample: int = SAMPLE) -> LicenceModel:
    """A model whose unknown class is at most ``sample`` paragraphs of ``docs``, one for a text.

    It learns from the first ``LEARNED_WORDS`` words in the first 500 characters of each.
    """
    paragraphs = F.split("text", "\n")
    one = F.element_at(paragraphs, (F.pmod(F.xxhash64("text"), F.size(paragraphs)) + 1).cast("int"))
    rows = docs.filter("text IS NOT NULL").select(F.substring(one, 1, 500).alias("p")).orderBy(F.xxhash64("p"), "p").limit(sample).collect()
    return LicenceModel([r["p"] for r in rows if not re.search("licen[sc]e|copyright|redistribut", r["p"], re.I)])


def wrapped_runs(lines: list[str]) -> list[tuple[int, int, str]]:
    """First line, end and text of the run of lines that starts at each line, if the next isn't blank.

    A run ends at a blank line or when it reaches ``REACH`` characters beyond its first line.
    """
    runs = []
    for first in range(len(lines) - 1):
        if lines[first].strip() and lines[first + 1].strip():
            end, size, parts = first + 1, 0, [lines[first][-REACH:]]
            while end < len(lines) and lines[end].strip() and size < REACH:
                parts.append(lines[end][: REACH - size])
                size, end = size + len(parts[-1]), end + 1
            runs.append((first, end, " ".join(parts)))
    return runs


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Adds ``licences`` to ``docs``: paragraph number (from 0), family and chance of each notice.

    Paragraphs end at line ends. A notice that is wrapped over several lines has the number of the
    first line of the run of lines it was found in. A null or empty text has no notices.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [(t or "").split("\n") for t in batch.column("text").to_pylist()]
        lines = [(text, at, at + 1, line) for text, own in enumerate(texts) for at, line in enumerate(own)]
        runs = [(text, *run) for text, own in enumerate(texts) for run in wrapped_runs(own)]
        out: list[list[dict]] = [[] for _ in texts]
        taken = set()
        for places in (lines, runs):
            found = shared.value.find(pa.array([p[3] for p in places], pa.string()))
            for row, family, chance in sorted(found, key=lambda f: (-f[2], f[0])):
                text, first, end, _ = places[row]
                own = {(text, family, at) for at in range(first, end)}
                if not own & taken:  # a notice is found in several runs, and the best one counts
                    taken |= own
                    out[text].append({"paragraph": first, "family": family, "chance": chance})
        for notices in out:
            notices.sort(key=lambda n: (n["paragraph"], n["family"]))
        return [pa.array(out, pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("chance", pa.float64())])))]

    return with_columns(docs, "licences array<struct<paragraph:int,family:string,chance:double>>", compute)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document names, with the notices found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_licences(docs, train_licence_model(docs))
    families = F.array_sort(F.array_distinct(F.transform("licences", lambda x: x["family"])))
    return found.select("doc_id", F.array_join(families, ",").alias("families"), F.size("licences").alias("n_notices"), "licences")
