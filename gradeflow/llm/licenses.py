"""License scans: MinHash bands over text windows retrieve templates, exact containment confirms them.

A template of m shingles is looked for in windows of about m shingles that
overlap by seven eighths or more, so one of them covers any occurrence up to a
sixteenth.  Its Jaccard similarity with the template is then at least 0.55 when
the text holds four fifths of the template's shingles, and with ``BANDS`` bands
of ``ROWS`` MinHashes it is retrieved with probability 1 - (1 - 0.55^2)^20 >
0.999.  Retrieved templates are confirmed by the share of their shingles that
the text holds around the window.

A MinHash of a template is the hash of one of its shingles, so a window without
any template's shingle agrees with none.  Only stretches around such shingles
are hashed for bands.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gradeflow.llm.shingles import mix, shingle_hashes
from gradeflow.llm.tables import read

WIDTH = 5
BANDS, ROWS = 20, 2
LEAST = 0.8
_TOGETHER = 60_000  # Shingles whose MinHashes are computed at once.
_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_FACTORS = np.random.default_rng(7).integers(1, 2**62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)

# Notices by which texts state their license, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def text_shingles(text: str | None) -> np.ndarray:
    """Hashes of the runs of ``WIDTH`` words, in order; letter case and ASCII punctuation do not count."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACES).split()
    return shingle_hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), WIDTH)


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    return (shingles[None, :] * _FACTORS[:, None] >> np.uint64(32)).astype(np.uint32)


def _window_minima(hashes: np.ndarray, width: int, stride: int) -> np.ndarray:
    """Minima over all windows of ``width`` columns, by doubling."""
    done = 1
    while 2 * done <= width:
        hashes = np.minimum(hashes[:, :-done], hashes[:, done:])
        done *= 2
    if done < width:
        hashes = np.minimum(hashes[:, :hashes.shape[1] - (width - done)], hashes[:, width - done:])
    return hashes[:, ::stride]


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and window."""
    rows = minima.reshape(BANDS, ROWS, -1).astype(np.uint64)
    return rows[:, 0] << np.uint64(32) | rows[:, 1]


class Templates:
    """Band keys of the templates, by window width."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.sets = [np.unique(text_shingles(text)) for _, text in templates]
        self.by_width: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            if len(s):
                # Widths up to 8 are exact, longer ones are rounded to an eighth.
                unit = 1 << max(len(s).bit_length() - 4, 0)
                self.by_width.setdefault(-(-len(s) // unit) * unit, []).append(i)
        self.shingles = np.unique(np.concatenate([*self.sets, np.empty(0, np.uint64)]))
        self.low_bits = np.zeros(2**16, bool)
        self.low_bits[(self.shingles & np.uint64(0xFFFF)).astype(int)] = True
        self.tables = {}
        for width, members in self.by_width.items():
            keys = np.stack([_band_keys(_min_hashes(self.sets[i]).min(1, keepdims=True))[:, 0] for i in members])
            marks = np.zeros((BANDS, 2**16), bool)
            for band in range(BANDS):
                marks[band, (mix(keys[:, band]) & np.uint64(0xFFFF)).astype(int)] = True
            self.tables[width] = keys, marks

    def stretches(self, shingles: np.ndarray) -> np.ndarray:
        """Places within the longest window of a shingle that some template holds, in order."""
        places = np.flatnonzero(self.low_bits[(shingles & np.uint64(0xFFFF)).astype(np.int64)])
        places = places[np.isin(shingles[places], self.shingles)]
        if not len(places):
            return places
        reach = max(self.by_width)
        edges = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(edges, np.maximum(places - reach, 0), 1)
        np.add.at(edges, np.minimum(places + reach + 1, len(shingles)), -1)
        return np.flatnonzero(np.cumsum(edges[:-1]))

    def retrieve(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(window start, window width, template) of every window that shares a band with a template."""
        for width, members in self.by_width.items():
            stride = max(1, width // 8)
            span = min(width, hashes.shape[1])
            minima = _band_keys(_window_minima(hashes, span, stride))
            keys, marks = self.tables[width]
            low = (mix(minima) & np.uint64(0xFFFF)).astype(np.int64)
            band, window = np.nonzero(np.take_along_axis(marks, low, axis=1))
            same = minima[band, window][:, None] == keys[:, band].T
            hit, which = np.nonzero(same)
            for at, t in sorted(set(zip(window[hit].tolist(), which.tolist()))):
                yield at * stride, width, members[t]


def scan(texts: list[str | None], templates: Templates) -> list[tuple[int, int, int, int, float]]:
    """(text, template, first word, last word, containment) of every confirmed notice.

    Where windows that overlap confirm one template, the best one counts.
    """
    found = []
    start = 0
    shingles = [text_shingles(t) for t in texts]
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(shingles[end]) <= _TOGETHER):
            size += len(shingles[end])
            end += 1
        together = np.concatenate(shingles[start:end])
        bounds = np.cumsum([0, *map(len, shingles[start:end])])
        # Long stretches go in parts that overlap by more than the longest window.
        places = templates.stretches(together)
        lap = 2 * max(templates.by_width, default=1)
        for part in range(0, max(len(places) - lap, 1), _TOGETHER):
            near = places[part:part + _TOGETHER + lap]
            if len(near):
                found += [hit for at, width, t in templates.retrieve(_min_hashes(together[near]))
                          for hit in _confirm(together, bounds, int(near[at]), width, t, templates, start)]
        start = end
    best: list[tuple[int, int, int, int, float]] = []
    for hit in sorted(set(found)):
        last = best[-1] if best else None
        if last and last[:2] == hit[:2] and hit[2] <= last[3]:
            best[-1] = max(last, hit, key=lambda h: (h[4], -h[2]))
        else:
            best.append(hit)
    return best


def _confirm(together, bounds, at, width, t, templates, first) -> Iterator[tuple[int, int, int, int, float]]:
    """Exact containment of a template in each text that the window touches."""
    wanted, slack = templates.sets[t], max(1, width // 8)
    low, high = np.searchsorted(bounds, [at, at + width - 1], side="right") - 1
    for text in range(low, min(high, len(bounds) - 2) + 1):
        begin = max(bounds[text], at - slack)
        own = together[begin:min(bounds[text + 1], at + width + slack)]
        places = np.flatnonzero(np.isin(own, wanted))
        share = len(np.unique(own[places])) / len(wanted)
        if share >= LEAST:
            start = int(begin - bounds[text] + places[0])
            yield first + text, t, start, int(start + places[-1] - places[0] + WIDTH - 1), share


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every license notice in the texts of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``license``, ``first_word`` and ``last_word`` (from 0)
    and ``containment``.  NULL, empty and blank texts hold none; rows that
    repeat an id are scanned each on its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Templates(templates)
        for batch in batches:
            hits = scan(batch["text"].to_pylist(), index)
            text, template, first, last, share = zip(*hits) if hits else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text, pa.int64())),
                 pa.array([index.names[t] for t in template], pa.string()),
                 pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(share, pa.float64())],
                ["doc_id", "license", "first_word", "last_word", "containment"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, license string, first_word bigint, last_word bigint, containment double")


def document_licenses(spark, root: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(read(spark, root, "documents"))
