"""Licence notices in texts, by a classifier over word n-grams.

A logistic regression over single words and word pairs tells licence families and ``other``
text apart, one stretch of a paragraph at a time.  It is trained from short notices of each
family, whole and damaged, and from the whole text of one half of the corpus.  How sure it must
be is calibrated on the whole text of the other half.  A prediction only counts when the
stretch also shares enough word pairs with a known notice of the same family.  Notices that
name no known licence are reported as ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents, text_bytes
from quarry.sources.paths import staged

OTHER, UNKNOWN = "other", "unknown"
STRETCH = 24

# Usual notices of each licence family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("apache", "Released under the Apache License 2.0"),
    ("apache", "This project is licensed under the terms of the Apache 2.0 license"),
    ("mit", "Released under the MIT License"),
    ("mit", "This project is licensed under the terms of the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "Licensed under the GNU GPL v2 or later"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Released under the BSD 3-Clause License"),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("creative-commons", "Licensed under CC BY-NC 4.0"),
    ("creative-commons", "Licensed under CC BY-SA 3.0"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "Copyright by the authors. All rights reserved"),
    ("reserved", "No part of this publication may be reproduced without the prior written permission of the publisher"),
]
# Names and SPDX identifiers of each family; they are put into ``PHRASES``.
NAMES = [
    ("agpl", "GNU Affero General Public License", "AGPL-3.0-or-later"),
    ("apache", "Apache License, Version 2.0", "Apache-2.0"),
    ("artistic", "Artistic License 2.0", "Artistic-2.0"),
    ("artistic", "Artistic License", "Artistic-1.0"),
    ("boost", "Boost Software License, Version 1.0", "BSL-1.0"),
    ("bsd", "BSD 2-Clause License", "BSD-2-Clause"),
    ("bsd", "New BSD License", "BSD-3-Clause"),
    ("creative-commons", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("creative-commons", "Creative Commons Attribution 3.0 License", "CC-BY-4.0"),
    ("creative-commons", "Creative Commons Attribution-ShareAlike License", "CC-BY-SA-3.0"),
    ("creative-commons", "Creative Commons license", "CC-BY-NC-4.0"),
    ("eclipse", "Eclipse Public License, Version 2.0", "EPL-2.0"),
    ("gpl", "GNU General Public License", "GPL-3.0-or-later"),
    ("gpl", "GNU GPL version 2", "GPL-2.0-only"),
    ("isc", "ISC License", "ISC"),
    ("lgpl", "GNU Lesser General Public License", "LGPL-2.1-or-later"),
    ("lgpl", "GNU Library General Public License", "LGPL-3.0-only"),
    ("mit", "MIT License", "MIT"),
    ("mozilla", "Mozilla Public License, Version 2.0", "MPL-2.0"),
    ("public-domain", "CC0 1.0 Universal Public Domain Dedication", "CC0-1.0"),
    ("public-domain", "The Unlicense", "Unlicense"),
    ("zlib", "zlib License", "Zlib"),
]
PHRASES = ["SPDX-License-Identifier: {spdx}", "{name}", "Licensed under the {name}",
           "Distributed under the terms of the {name}"]
MORE_NOTICES = [
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("eclipse", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
    ("public-domain", "CC0 1.0 Universal"),
    ("public-domain", "Released into the public domain"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("mit", "The MIT License (MIT)"),
    ("reserved", "All rights reserved"),
    (UNKNOWN, "Licensed under the terms of the license agreement"),
    (UNKNOWN, "This software is licensed under the license in the LICENSE file"),
    (UNKNOWN, "See the LICENSE file for license terms"),
    (UNKNOWN, "SPDX-License-Identifier"),
    (UNKNOWN, "Licensed under the"),
]


def known_notices() -> list[tuple[str, str]]:
    """(family, notice) of everything the classifier learns from."""
    named = [(family, phrase.format(name=name, spdx=spdx)) for family, name, spdx in NAMES for phrase in PHRASES]
    return list(dict.fromkeys([*NOTICES, *named, *MORE_NOTICES]))


# Text that shares words with notices without being one.
PLAIN = [
    "He got his driving license last year", "Permission to enter was granted by the general",
    "The public library is free of charge for any person", "She works under the terms of a new contract",
    "This version of the file is without modification", "We use the source of the river in summer",
    "The license plate of the car", "A copy of the work is in the museum", "The terms of the peace",
    "Apache helicopters flew over the town", "The authors thank the reviewers for this work",
]

# Words are runs of letters, digits and dots inside numbers; a line break ends a paragraph.
_SPACED = bytes(c if chr(c).isalnum() or c == 10 else 32
                for c in bytes(range(128)).lower()) + bytes(range(128, 256))
BREAK = b"\x01"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_SPACED).replace(b"\n", b" \x01 ").split()


def class_scores(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Score of each class for stretches with ``sizes`` features each; the last weights are biases."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.stack([np.bincount(owner, column[features], len(sizes)) + column[-1]
                     for column in np.ascontiguousarray(weights.T)], 1)


def slopes(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray, label: np.ndarray | int,
           weight: np.ndarray | float) -> np.ndarray:
    """Slopes of the stretches' weighted cross-entropy by each of the ``weights``."""
    p = class_scores(weights, features, sizes)
    p = np.exp(p - p.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    p[np.arange(len(p)), label] -= 1
    p *= np.reshape(weight, (-1, 1))
    found = np.stack([np.bincount(features, np.repeat(column, sizes), len(weights)) for column in p.T], 1).astype(float)
    found[-1] = p.sum(0)
    return found


class LicenceModel:
    """Weights per word and word pair of the notices' vocabulary; other words weigh nothing."""

    def __init__(self, paragraphs: list[bytes], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        notices = [(family, words_of(text.encode())) for family, text in known_notices()]
        self.families = [OTHER, *sorted({family for family, _ in notices})]
        vocabulary = sorted({w for _, ws in notices for w in ws})
        self.ids = {w: k for k, w in enumerate(vocabulary, 1)} | {BREAK: 0}
        size = len(self.ids)
        self.pairs = np.zeros((size, size), np.int64)  # 0: not a pair of any notice
        known = sorted({(self.ids[a], self.ids[b]) for _, ws in notices for a, b in zip(ws, ws[1:])})
        for k, (a, b) in enumerate(known, 1):
            self.pairs[a, b] = k
        self.templates = [(self.families.index(f), self._pair_set(self.numbers(ws))) for f, ws in notices]
        # Pairs that only one family's notices have tell where its notice stands.
        owners = [{f for f, t in self.templates if k in t} for k in range(len(known) + 1)]
        self.own_pairs = np.array([[o == {f} for f in range(len(self.families))] for o in owners])
        self._use(np.zeros((size + len(known) + 2, len(self.families))))

        examples = []
        for family, ws in notices:
            for _ in range(12):  # cut short or with words missing
                at = rng.integers(0, max(1, len(ws) // 3))
                part = [w for w in ws[at:at + STRETCH] if rng.random() > 0.08]
                examples.append((self.families.index(family), self.numbers(part)))
        other = [self.numbers(words_of(p)[:STRETCH]) for p in paragraphs]
        other = [n for n in other if self.likeness(n) < 0.5]  # notices stay out of ``other``
        examples += [(0, self.numbers(words_of(p.encode()))) for p in PLAIN for _ in range(10)]
        self._fit([*examples, *((0, n) for n in other[::2])], 200)
        self.examples = examples
        # A stretch must beat what 1 in 10,000 unseen other stretches reach, and even odds.
        unseen = [self.odds(n).max() for n in other[1::2]]
        self.set_threshold(float(np.quantile(unseen, 0.9999)) if unseen else 0.0)

    def _use(self, weights: np.ndarray) -> None:
        """Take ``weights`` of all words, then of all pairs, then the biases."""
        size = len(self.ids)
        self.weights = weights
        self.words, self.pair_weights, self.bias = weights[:size], weights[size:-1], weights[-1]

    def set_threshold(self, threshold: float) -> None:
        """Count only notices whose log-odds are above ``threshold``, and above even odds."""
        self.threshold = max(0.0, threshold)
        gain_words = self.words[:, 1:].max(1) - self.words[:, 0]
        gain_pairs = self.pair_weights[:, 1:].max(1) - self.pair_weights[:, 0]
        self.gain_words, self.gain_pairs = np.maximum(gain_words, 0), np.maximum(gain_pairs, 0)
        self.least_gain = self.threshold + self.bias[0] - self.bias[1:].max()

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary numbers of words; any other word is 0."""
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))

    def _pair_set(self, numbers: np.ndarray) -> frozenset:
        return frozenset(self.pairs[numbers[:-1], numbers[1:]].tolist()) - {0}

    def likeness(self, numbers: np.ndarray, family: int | None = None,
                 telling: frozenset = frozenset()) -> float:
        """Largest share of a notice's word pairs, or of the stretch's own, that both have.

        With ``telling`` pairs, only notices that have one of them count.
        """
        own = self._pair_set(numbers)
        least = max(1, min(len(numbers) - 1, STRETCH - 1))
        return max((len(own & t) / max(min(2, len(t)), min(least, len(t))) for f, t in self.templates
                    if family in (None, f) and (not telling or telling & t)), default=0.0)

    def features(self, numbers: np.ndarray) -> np.ndarray:
        """Rows of ``weights`` for the words and word pairs of a stretch that weigh something."""
        pairs = self.pairs[numbers[:-1], numbers[1:]]
        return np.concatenate([numbers[numbers > 0], pairs[pairs > 0] + len(self.ids)])

    def _fit(self, examples: list[tuple[int, np.ndarray]], steps: int, more=None, rate: float = 0.5) -> None:
        """Descend along the slopes of ``examples``, in which all classes weigh the same.

        ``more(weights)`` gives the mean slopes of further other text, which then weighs nine
        times the other text among the examples.
        """
        found = [self.features(n) for _, n in examples]
        features, sizes = np.concatenate(found), np.array([len(f) for f in found])
        label = np.array([y for y, _ in examples])
        classes = len(self.families)
        weight = 1 / np.bincount(label, minlength=classes)[label] / classes
        if more:
            weight[label == 0] /= 10
        weights = self.weights.copy()
        for _ in range(steps):
            slope = slopes(weights, features, sizes, label, weight)
            if more:
                slope += 0.9 / classes * more(weights)
            slope[:-1] += 1e-4 * weights[:-1]
            weights -= rate * slope
        self._use(weights)

    def learn(self, more, steps: int = 10) -> None:
        """Go on learning with further other text; see ``_fit`` for ``more``."""
        self._fit(self.examples, steps, more)

    def other_stretches(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Features of the stretches of whole ``text``, end to end, and how many each has.

        Stretches that a notice reaches into are left out.
        """
        numbers = self.numbers(words := words_of(text))
        ends = np.append(np.flatnonzero(np.fromiter(map(BREAK.__eq__, words), bool, len(words))), len(words))
        starts = np.append(0, ends[:-1] + 1)
        # Stretches overlap by half: a notice cut by the end of one is in the middle of the next.
        many = -(-(ends - starts) // (STRETCH // 2))
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        start = np.repeat(starts, many) + place * (STRETCH // 2)
        end = np.minimum(start + STRETCH, np.repeat(ends, many))
        pairs = self.pairs[numbers[:-1], numbers[1:]]

        at = np.flatnonzero(pairs)
        owner = np.searchsorted(start, at, "right") - 1
        again = place[owner] > 0
        at, owner = np.append(at, at[again]), np.append(owner, owner[again] - 1)
        inside = at + 2 <= end[owner]
        kinds = len(self.own_pairs)
        owner, pair = np.divmod(np.unique(owner[inside] * kinds + pairs[at[inside]]), kinds)
        noted = np.zeros(len(start) + 2, bool)
        if len(owner):
            some, first = np.unique(owner, return_index=True)
            shared = np.array([[k in t for _, t in self.templates] for k in range(kinds)], np.int16)[pair]
            sizes = np.array([len(t) for _, t in self.templates])
            least = np.clip(end[some] - start[some] - 1, 1, STRETCH - 1)[:, None]
            needed = np.maximum(np.minimum(2, sizes), np.minimum(least, sizes))
            noted[some + 1] = (2 * np.add.reduceat(shared, first) >= needed).any(1)
        inner = np.concatenate([place > 0, [False]])[:len(start) + 1]
        near = noted[1:-1] | (noted[:-2] & inner[:-1]) | (noted[2:] & inner[1:])

        # Every other stretch covers each word once.
        apart = np.flatnonzero(place % 2 == 0)
        at, paired = np.flatnonzero(numbers), np.flatnonzero(pairs)
        owner = np.searchsorted(start[apart], np.append(at, paired), "right") - 1
        feature = np.append(numbers[at], pairs[paired] + len(self.ids))
        kept = ~near[apart]
        inside = np.append(np.ones(len(at), bool), paired + 2 <= end[apart][owner[len(at):]]) & kept[owner]
        owner, feature = np.divmod(np.sort(owner[inside] * len(self.weights) + feature[inside]), len(self.weights))
        return feature, np.bincount(owner, minlength=len(apart))[kept]

    def odds(self, numbers: np.ndarray) -> np.ndarray:
        """Log-odds of each licence family against other text."""
        logits = self.bias + self.words[numbers].sum(0)
        logits = logits + self.pair_weights[self.pairs[numbers[:-1], numbers[1:]]].sum(0)
        return logits[1:] - logits[0]

    def find(self, text: bytes) -> list[tuple[str, int, float]]:
        """(family, paragraph number, log-odds) of each confirmed notice, in order.

        A paragraph can have several.  Notices of one family are in stretches that do not
        overlap; those of different families can be close, but not in the same words.  A
        notice without a word pair that only one family has is of an unknown licence, unless
        it is part of another notice.
        """
        words = words_of(text)
        numbers = self.numbers(words)
        # An upper bound for every stretch at once; hardly any needs a closer look.
        gain = self.gain_words[numbers]
        gain[1:] += self.gain_pairs[self.pairs[numbers[:-1], numbers[1:]]]
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        ends = np.minimum(np.arange(len(words)) + STRETCH, len(words))
        starts = np.flatnonzero((sums[ends] - sums[:-1] > self.least_gain) & (gain > 0))
        if not len(starts):
            return []
        breaks = np.array([k for k, w in enumerate(words) if w == BREAK] + [len(words)])
        likely, unknown = [], self.families.index(UNKNOWN)
        for start in starts.tolist():
            paragraph = int(np.searchsorted(breaks, start))
            end = min(start + STRETCH, int(breaks[paragraph]))
            stretch = numbers[start:end]
            odds = self.odds(stretch)
            pairs = self.pairs[stretch[:-1], stretch[1:]]
            own = self.own_pairs[pairs]
            for family in (np.flatnonzero(odds > self.threshold) + 1).tolist():
                at = np.flatnonzero(own[:, family])
                named = family if len(at) else unknown
                if (len(at) or family == odds.argmax() + 1) and self.likeness(
                        stretch, named, frozenset(pairs[at].tolist())) > (0.6 if named == unknown else 0.5):
                    core = (start + int(at[0]), start + int(at[-1]) + 2) if len(at) else (start, end)
                    likely.append((named == unknown, -float(odds[family - 1]), start, end, core, named, paragraph))
        found = []
        taken: dict[int, set[int]] = {}  # words of accepted stretches by family; 0: of all cores
        for vague, odds, start, end, core, family, paragraph in sorted(likely):
            rivals = list(taken) if vague else [family]
            if all(taken.setdefault(f, set()).isdisjoint(range(start, end)) for f in rivals) and \
                    taken.setdefault(0, set()).isdisjoint(range(*core)):
                taken.setdefault(family, set()).update(range(start, end))
                taken[0].update(range(*core))
                found.append((core, self.families[family], paragraph, -odds))
        return [tuple(notice) for _, *notice in sorted(found)]


def train_licence_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        start_documents: int = 2000) -> LicenceModel:
    """Fit the classifier to notices and to all text of ``docs``.

    One half of the documents, by a hash of the id, is other text to learn from.  One paragraph
    each of at most ``start_documents`` of them gives the weights their start; then every step
    goes through the whole half.  The threshold comes from all stretches of the other half: at
    most 1 in 10,000 may be above it.
    """
    order = F.xxhash64(F.col(doc_id), F.lit("paragraph"))
    halves = docs.select(order.alias("_order"), (F.pmod(F.xxhash64(F.col(doc_id), F.lit("half")), F.lit(2)) == 0)
                         .alias("learned"), F.col(text).alias("text")).where(F.length("text") > 0)
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(x) > 0)
    sample = halves.where("learned").select("_order", F.substring(F.get(
        lines, F.pmod("_order", F.size(lines)).cast("int")), 1, 400).alias("line"))
    picked = sample.orderBy("_order", "line").limit(start_documents).collect()
    model = LicenceModel([r.line.encode() for r in picked if r.line])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                for half in (False, True):
                    texts = part.filter(part["learned"] if half else pc.invert(part["learned"]))["text"]
                    features, sizes = shared.value.other_stretches(b"\n".join(texts.to_pylist()))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sizes), half)), pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(sizes)).astype(np.int32), features.astype(np.int32))],
                        ["learned", "features"])

    # Stretches with the same features count as often as they occur.
    other = staged(halves.select("learned", text_bytes().alias("text")).mapInArrow(
        stretches, "learned boolean, features array<int>").groupBy("learned", "features").agg(
        F.count(F.lit(1)).alias("n")), "other_text")
    numbers = {r.learned: r.n for r in other.groupBy("learned").agg(F.sum("n").alias("n")).collect()}

    def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["features"].flatten().to_numpy(), batch["features"].value_lengths().to_numpy()

    def more(weights: np.ndarray) -> np.ndarray:
        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(slopes(weights, *flat(batch), 0, batch["n"].to_numpy()) for batch in batches)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                                 ["cell", "value"])

        summed = other.where("learned").select("features", "n").mapInArrow(
            cells, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        slope = np.zeros(weights.size)
        slope[summed["cell"].to_numpy()] = summed["value"].to_numpy()
        return slope.reshape(weights.shape) / numbers[True]

    if numbers.get(True):
        model.learn(more)
    weights = model.weights

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = class_scores(weights, *flat(batch))
            likely = scores[:, 1:].max(1) - scores[:, 0]
            some = likely > 0  # lower ones cannot be the threshold
            yield pa.RecordBatch.from_arrays([pa.array(likely[some]), pa.array(batch["n"].to_numpy()[some])], ["odds", "n"])

    allowed = (numbers.get(False) or 0) // 10_000
    highest = other.where("NOT learned").select("features", "n").mapInArrow(odds, "odds double, n long").orderBy(
        F.desc("odds")).limit(allowed + 1).collect()
    above = np.cumsum([r.n for r in highest]) > allowed
    model.set_threshold(highest[int(above.argmax())].odds if above.any() else 0.0)
    return model


def licence_notices(spark: SparkSession, model: LicenceModel, text: str = "text") -> Column:
    """Column with the licence notices in whole ``text``: an array of structs ``family``,
    ``paragraph`` (number of the line, from 0) and ``score`` (log-odds against other text).
    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<family:string,paragraph:int,score:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("family", "paragraph", "score"), found))
                           for found in shared.value.find(t)] for t in texts], dtype=object)

    return find(text_bytes(text))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families noted in every document, the number of notices, and the best score."""
    docs = read_documents(spark, data_dir)
    found = docs.select("doc_id", licence_notices(spark, train_licence_model(docs)).alias("found"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("found.family")), ",")
                        .alias("licences"), F.size("found").cast("long").alias("n_notices"),
                        F.array_max("found.score").alias("score"))
