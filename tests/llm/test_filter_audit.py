"""Filter effects equal those of running every order over small made-up documents."""

import random
import re
from itertools import permutations

from gradeflow.llm.filter_audit import failure_counts, lattice_edges, order_effects

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, good int"
LABELS = "doc_id bigint, quality int, toxic int"


def _plain(rows, labels):
    fails = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        twin = doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
        fails.append(set(found + "E" * twin))
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    out = []
    for part in {r[2] or "" for r in rows}:
        own = [(marks.get(r[0], (False, False)), f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        shapley, steps = dict.fromkeys("ABCDE", 0), []
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                kept = [x for x in left if letter not in x[1]]
                failing = sum(letter in f for _, f in own)
                shapley[letter] += len(gone)
                steps.append((letter, (part, order, step, len(kept), len(gone), failing - len(gone),
                                       sum(f == {letter} for _, f in own),
                                       sum(m[0] for m, _ in gone), sum(m[1] for m, _ in gone))))
                left = kept
        out += [(*row, shapley[letter]) for letter, row in steps]
    return sorted(out)


def _found(spark, rows, labels):
    counts = failure_counts(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    return sorted(map(tuple, order_effects(counts, "ABCDE", ("good", "toxic")).collect()))


def test_every_order_of_odd_documents(spark):
    rng = random.Random(5)
    texts = [None, "", "  \t", "ABC", "a | b", "  x\x0by", "\U0001F600" * 40 + "A"]
    for _ in range(25):
        different, count = rng.choice([20, 900]), rng.choice([50, 199, 200, 400])
        words = [f"w{rng.randrange(different)}" for _ in range(count)]
        texts.append(" ".join(words + ["LOUD"] * rng.choice([0, 0, 30]) + ["100%"] * rng.choice([0, 0, 1])))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None]), None, None, 7) for i in range(120)]
    rows += [rows[3], rows[3], (None, texts[9], "en", None, None, None), (None, texts[9], "en", None, None, None)]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    assert _found(spark, rows, [*labels, (None, 1, 1)]) == _plain(rows, labels)


def test_no_documents(spark):
    assert _found(spark, [], []) == []


def test_paths_of_a_state_add_up_to_all_orders():
    for size in range(5):
        assert sum(w for s, _, w in lattice_edges(5) if s.bit_count() == size) == 120
