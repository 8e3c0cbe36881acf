"""Components and set sizes equal a brute-force comparison of all pairs of small texts."""

import itertools
import random

import pytest

from gradeflow.llm import jaccard_join
from gradeflow.llm.jaccard_join import jaccard_components


def _words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            out += [word] * bool(word)
            word = ""
        else:
            word += c.lower() if c.isascii() else c
    return out


def _brute(rows, width, percent):
    sets = []
    for _, text in rows:
        w = _words(text)
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    comp = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]) and comp[i] != comp[j]:
            comp = [comp[i] if c == comp[j] else c for c in comp]
    low = {c: min(r[0] for r, d in zip(rows, comp) if d == c) for c in comp}
    return sorted((r[0], len(s), low[c]) for r, s, c in zip(rows, sets, comp))


def _texts(seed):
    """Made-up texts: families of edited copies, a passage in many texts, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE\x0btwo", "é É", "a\x1cb c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 20, 60, 150]))
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.4 else ""))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,width,percent,block", [(1, 4, 85, None), (2, 5, 80, None), (3, 4, 85, 300)])
def test_matches_all_pairs(spark, monkeypatch, seed, width, percent, block):
    if block:  # families of several blocks
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
        monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    rows = _texts(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, cls string")
    got = jaccard_components(df, width, percent).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows, width, percent)


def test_empty_table_and_missing_or_repeated_ids(spark):
    schema = "doc_id bigint, text string"
    assert jaccard_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "p q r s t u"), (3, "p q r s t u")]
    got = jaccard_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, None), (7, 2, 7), (7, 2, 3), (3, 2, 3)], key=str)
