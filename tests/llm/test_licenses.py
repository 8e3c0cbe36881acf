"""Planted license notices are found where they stand, and nothing else is."""

import os
import random

from gradeflow.llm.licenses import TEMPLATES, document_licenses, find_licenses


def test_planted_notices(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice(["river", "stone", "under", "the", "license", "walks", "of"]) for _ in range(n))
    rows, want = [(0, None), (1, ""), (2, " \n"), (3, "MIT"), (4, filler(90_000))], set()
    for name, text in TEMPLATES:
        for before in (0, 3, 700, 61_000):
            words = text.upper().split() if before == 3 else text.split()
            if len(words) > 30:  # One word of a long notice is changed.
                words[12] = "altered"
            rows.append((len(rows), f"{filler(before)} {' '.join(words)} {filler(50)}"))
            want.add((rows[-1][0], name))
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == want
    assert len(found) == len(want)
    first = {r["doc_id"]: r["first_word"] for r in found}
    assert all(first[5 + 4 * t + 2] == 700 for t in range(len(TEMPLATES)))


def test_documents_with_notices(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    want = {(r["doc_id"], name) for r in spark.read.parquet(f"{root}/documents.parquet").collect()
            for line, name in lines.items() if line in r["text"]}
    assert {(r["doc_id"], r["license"]) for r in document_licenses(spark, root).collect()} == want
