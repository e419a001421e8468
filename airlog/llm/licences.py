"""Licence notices in texts, found paragraph by paragraph with a trained classifier.

Paragraphs are separated by blank lines.  Wherever a paragraph has words in the order of
a customary notice, overlapping windows around them are classified by a logistic
regression over hashed words and word pairs.  It tells the licence families, other
licences and ordinary text apart; the limit for ordinary text is calibrated on held-out
windows.  A family is only reported if the window also has word pairs in a row that its
notices have and no other family's; any other licence is ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.llm.byte_pairs import blocks

#: Customary notices of each licence family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under MIT.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Released under the Apache License 2.0.",
        "Licensed under Apache 2.0."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Released under the BSD License."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 2 or version 3.",
        "Released under the GNU General Public License.",
        "Licensed under GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released into the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0"],
}
FAMILIES = [*NOTICES]
#: What a licence of no listed family is reported as.
UNKNOWN = "unknown"
#: Words that name a family; notices with other names in their place are examples of other licences.
NAMES = set(b"mit apache bsd style gnu general lesser affero gpl lgpl agpl mozilla mpl creative commons attribution "
            b"sharealike noncommercial international cc by sa nc cc0".split())
LICENCE_WORDS = set(b"license licence licensed licenced licenses".split())
FEATURES_BITS = 15
#: Most words of a window, and how many it has on each side of those that stand as in a notice.
WINDOW, MARGIN = 16, 4
#: Words between the windows of a long notice.
STRIDE = 8
#: Word pairs in a row that make a notice likely; a paragraph that has no others needs fewer.
MIN_PAIRS = 2
#: Least probability of a family for its notices to be compared with a window.
MIN_PROBABILITY = 0.1
#: Documents that give examples of ordinary text, and the most characters to take from each.
ORDINARY_DOCUMENTS, EXCERPT_CHARS = 300, 20_000
#: Parts of each notice to train on, per word.
PARTS = 4
#: Windows of notice words in random order to train on.
SHUFFLED = 200
#: Shares of held-out ordinary windows that may pass the limits: before notices are compared, and for unknown licences.
FALSE_ALARMS, UNKNOWN_FALSE_ALARMS = 0.01, 0.0005
PUNCTUATION = bytes.maketrans(b"\t\r\"'(),.:;/-", b" " * 12)
BLANK_LINES = re.compile(rb"\n\s*\n")

FOUND = "array<struct<paragraph:int,family:string,probability:float,similarity:float>>"


def _tokens(text: bytes) -> list[bytes]:
    return text.lower().translate(PUNCTUATION).split()


def _hashed(paragraphs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all paragraphs, and the place where each paragraph starts, followed by the end."""
    flat = [word for words in paragraphs for word in words]
    known = {word: xxhash.xxh3_64_intdigest(word) for word in dict.fromkeys(flat)}
    return np.fromiter(map(known.__getitem__, flat), dtype=np.uint64, count=len(flat)), np.cumsum([0, *map(len, paragraphs)])


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the next."""
    return (words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _features(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all windows' words and word pairs, and the window of each."""
    at = starts[:, None] + np.arange(WINDOW)
    window = np.broadcast_to(np.arange(len(starts))[:, None], at.shape)
    single, double = at < ends[:, None], at + 1 < ends[:, None]
    hashes = np.concatenate([words[at[single]], _pairs(words)[at[double]]])
    return (hashes >> np.uint64(64 - FEATURES_BITS)).astype(np.int64), np.concatenate([window[single], window[double]])


def _notice_pairs() -> list[np.ndarray]:
    """The different word pairs of each family's notices."""
    return [np.unique(np.concatenate([_pairs(_hashed([_tokens(n.encode())])[0]) for n in notices])) for notices in NOTICES.values()]


@dataclass
class LicenceModel:
    """Weights per feature and class (families, other licences, ordinary text), and the limit for ordinary text."""

    weights: np.ndarray
    bias: np.ndarray
    limit: float = 0.5
    #: The limit for licences of no listed family, which no notice can confirm.
    unknown_limit: float = 0.9

    def __post_init__(self):
        self.pairs = _notice_pairs()
        self.all_pairs = reduce(np.union1d, self.pairs)
        number = sum(np.isin(self.all_pairs, own).astype(int) for own in self.pairs)
        self.shared_pairs = self.all_pairs[number > 1]
        self.licence_words = _hashed([[*LICENCE_WORDS]])[0]

    def probabilities(self, features: np.ndarray, window: np.ndarray, windows: int) -> np.ndarray:
        norm = np.sqrt(np.maximum(np.bincount(window, minlength=windows), 1))
        scores = np.stack([np.bincount(window, weights=column[features], minlength=windows) for column in self.weights.T], axis=1)
        scores = scores / norm[:, None] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def notice_runs(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paragraph, start and end of all runs of word pairs that notices have."""
        pairs = _pairs(words)
        at = np.minimum(np.searchsorted(self.all_pairs, pairs), len(self.all_pairs) - 1)
        marks = self.all_pairs[at] == pairs
        inner = bounds[(bounds > 0) & (bounds < len(words))]
        marks[inner - 1] = False
        first, end = _runs(marks)
        return np.searchsorted(bounds, first, side="right") - 1, first, end

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paragraph, start and end of the windows around words that stand as in a notice."""
        paragraph, first, end = self.notice_runs(words, bounds)
        whole = (first == bounds[paragraph]) & (end == bounds[paragraph + 1] - 1)
        likely = (end - first >= MIN_PAIRS) | whole
        first, end, paragraph = first[likely], end[likely], paragraph[likely]
        number = -(-(end - first) // STRIDE)
        step = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        paragraph = np.repeat(paragraph, number)
        start = np.maximum(np.repeat(first, number) + step * STRIDE - MARGIN, bounds[paragraph])
        end = np.minimum(np.repeat(end, number) + 1 + MARGIN, bounds[paragraph + 1])
        return paragraph, start, np.minimum(start + WINDOW, end)

    def _similarity(self, pairs: np.ndarray, family: int) -> float:
        """Share of a window's pairs that the family's notices have; 0 without a run of them that tells it from other families."""
        own = np.isin(pairs, self.pairs[family])
        telling = own & ~np.isin(pairs, self.shared_pairs)
        confirmed = any(telling[a:b].any() and b - a >= min(MIN_PAIRS, len(pairs)) for a, b in zip(*_runs(own)))
        return float(own.mean()) if confirmed else 0.0

    def find(self, paragraphs: list[bytes]) -> list[tuple[int, str, float, float]]:
        """Paragraph, family, probability and similarity of all notices, each family once per paragraph."""
        words, bounds = _hashed([_tokens(p) for p in paragraphs])
        paragraph, start, end = self.windows(words, bounds)
        chances = self.probabilities(*_features(words, start, end), len(start))
        found: dict[int, dict[str, tuple[float, float]]] = {}
        for w in np.flatnonzero(1 - chances[:, -1] > self.limit):
            own = words[start[w]:end[w]]
            likely = [f for f in np.argsort(-chances[w, :len(FAMILIES)]) if chances[w, f] >= MIN_PROBABILITY]
            confirmed = [(f, similarity) for f in likely if (similarity := self._similarity(_pairs(own), f))]
            if confirmed:
                family, similarity = confirmed[0]
                notice = FAMILIES[family], float(chances[w, family]), similarity
            elif 1 - chances[w, -1] > self.unknown_limit and np.isin(own, self.licence_words).any():
                notice = UNKNOWN, float(1 - chances[w, -1]), float(np.isin(_pairs(own), self.all_pairs).mean())
            else:
                continue
            here = found.setdefault(int(paragraph[w]), {})
            here[notice[0]] = max(here.get(notice[0], (0.0, 0.0)), notice[1:])
        # Parts of a notice that do not name its licence belong to the one that is named beside them.
        return [(at, family, *values) for at, here in found.items() for family, values in here.items() if family != UNKNOWN or len(here) == 1]


def _examples(rng: np.random.Generator, ordinary: list[list[bytes]]) -> Iterator[tuple[list[bytes], int]]:
    """Windows with parts of notices between ordinary words, and their classes.

    With another name in place of the family's, a part is an example of other licences;
    without the words for a licence as well, one of ordinary text.
    """
    usual = [word for words in ordinary for word in words] or [b""]

    def some(most: int) -> list[bytes]:
        return [usual[k] for k in rng.integers(0, len(usual), int(rng.integers(0, max(most, 0) + 1)))]

    for family, notices in enumerate(NOTICES.values()):
        for words in (_tokens(notice.encode()) for notice in notices):
            for _ in range(PARTS * len(words)):
                size = min(len(words), int(rng.integers(5, WINDOW + 1)))
                start = int(rng.integers(0, len(words) - size + 1))
                part, before = words[start:start + size], some(min(MARGIN, WINDOW - size))
                after = some(min(MARGIN, WINDOW - size - len(before)))
                yield before + part + after, family
                names = [k for k, word in enumerate(part) if word in NAMES]
                if names:
                    other = [rng.bytes(4).hex().encode() for _ in range(int(rng.integers(1, 3)))]
                    part = part[:names[0]] + other + [word for word in part[names[0]:] if word not in NAMES]
                    yield (before + part + after)[:WINDOW], len(FAMILIES)
                    yield (before + [usual[int(rng.integers(len(usual)))] if word in LICENCE_WORDS else word for word in part] + after)[:WINDOW], len(FAMILIES) + 1


def train(ordinary: list[bytes], rounds: int = 80) -> LicenceModel:
    """Fit the classifier to the notices and to windows of ordinary paragraphs, of which every other one sets the limit."""
    rng = np.random.default_rng(11)
    classes = len(FAMILIES) + 2
    model = LicenceModel(np.zeros((1 << FEATURES_BITS, classes)), np.zeros(classes))
    paragraphs = [_tokens(p) for p in ordinary]
    windows = [p[at:at + WINDOW] for p in paragraphs for at in range(0, len(p), WINDOW)]
    # Windows that speak of licences in the words of a notice are no examples of ordinary text.
    number, first, end = model.notice_runs(*_hashed(windows))
    notices = {int(w) for w in number[end - first > MIN_PAIRS] if not LICENCE_WORDS.isdisjoint(windows[w])}
    windows = [w for k, w in enumerate(windows) if k not in notices]
    held_out, windows = windows[::2], windows[1::2]
    # Notice words in random order teach that single words are not enough.
    mixed = [word for notices in NOTICES.values() for notice in notices for word in _tokens(notice.encode())]
    shuffled = [[mixed[k] for k in rng.integers(0, len(mixed), WINDOW)] for _ in range(SHUFFLED)]
    examples = [*_examples(rng, windows), *((w, classes - 1) for w in windows + shuffled)]
    words, bounds = _hashed([w for w, _ in examples])
    target = np.eye(classes)[[number for _, number in examples]]
    # Notices and ordinary text weigh the same in total.
    usual = target[:, -1] == 1
    weight = np.where(usual, 0.5 / usual.sum(), 0.5 / (~usual).sum())[:, None]

    features, window = _features(words, bounds[:-1], bounds[1:])
    norm = np.sqrt(np.maximum(np.bincount(window, minlength=len(target)), 1))[:, None]
    speed = np.zeros_like(model.weights)
    for _ in range(rounds):
        error = (model.probabilities(features, window, len(target)) - target) * weight
        pull = (error / norm)[window]
        gradient = np.stack([np.bincount(features, weights=column, minlength=1 << FEATURES_BITS) for column in pull.T], axis=1)
        speed = 0.9 * speed - 20 * gradient
        model.weights += speed
        model.bias -= 3 * error.sum(axis=0)
    if held_out:
        words, bounds = _hashed(held_out)
        alarms = 1 - model.probabilities(*_features(words, bounds[:-1], bounds[1:]), len(held_out))[:, -1]
        model.limit = float(np.clip(np.quantile(alarms, 1 - FALSE_ALARMS), 0.3, 0.7))
        model.unknown_limit = float(np.clip(np.quantile(alarms, 1 - UNKNOWN_FALSE_ALARMS), 0.8, 0.95))
    return model


def train_on(docs: DataFrame, text_column: str = "text", documents: int = ORDINARY_DOCUMENTS) -> LicenceModel:
    """A model whose ordinary text comes from about ``documents`` different texts, drawn by their hash, and an excerpt of each."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    share = documents / max(documents, docs.count())
    start = F.pmod("draw", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    drawn = (docs.select(text.alias("text"), F.xxhash64(text).alias("draw")).where(F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30)))
             .select("draw", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("text"))
             .groupBy("draw").agg(F.first("text").alias("text")).orderBy("draw"))
    return train([row.text.encode() for row in drawn.collect()])


def licences(text: str | Column, model: LicenceModel) -> Column:
    """The licence notices of a text: ``paragraph`` (from 0), ``family``, ``probability`` and ``similarity``.

    The whole text is searched.  A paragraph gives one entry per family that it names, or
    one of the family ``unknown``.  NULL and empty texts give an empty array.
    """
    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float32()), ("similarity", pa.float32())]))

    def of_block(texts: list[str]) -> list[list[dict]]:
        paragraphs = [BLANK_LINES.split(text.encode()) for text in texts]
        starts = np.cumsum([0, *map(len, paragraphs)])
        result: list[list[dict]] = [[] for _ in texts]
        for at, *found in model.find([p for of_text in paragraphs for p in of_text]):
            text = int(np.searchsorted(starts, at, side="right")) - 1
            result[text].append(dict(zip(("paragraph", "family", "probability", "similarity"), (at - int(starts[text]), *found))))
        return result

    @F.arrow_udf(FOUND)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([found for block in blocks(texts) for found in of_block(block)], kind)

    return of(text)
