"""Pattern finds equal a scan with Python's re; random tokens are found and words left alone.

All credentials here are made up for the test.
"""

import hashlib
import os
import random
import re
import string
import time

from pyspark.sql import functions as F

from gradeflow.llm.secrets import document_secrets, random_limits, randomness, redacted, with_secrets, written

PATTERNS = [("assign", re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 8, 1),
    ("access", re.compile("AKIA[A-Z0-9]+"), 16, 0), ("hex", re.compile("[0-9a-f]+"), 32, 0)]


def _scan(text):
    found = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern, least, group)
             in enumerate(PATTERNS) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(x[2] for x in sorted(found))


def _texts():
    rng = random.Random(3)
    hexes = "".join(rng.choices("0123456789abcdef", k=40))
    key = "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))
    return [None, "", "é password = 'abcdefgh1' ü", "secret=token: abcdefgh", "token=token=abcdefgh1", "api_key:short",
            f"APIKEY:{hexes} {hexes}{hexes[:3]}", f"x{key} {key[:15]}", f"{key}{hexes}", "Token  =  \"a-b_c.d=e/f+\"",
            "🙂 " + f"passwd={hexes}\n" * 3, "abcdef" * 2000, "tokentoken = " + "=" * 50]


def test_patterns_match_a_plain_scan(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    rows = with_secrets(df, {}).withColumn("spans", written(F.col("secrets"))).withColumn(
        "clean", redacted(F.col("text"), F.col("secrets"))).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == [_scan(t) for t in texts]
    for text, row in zip(texts, rows):
        assert (text is None and row["clean"] is None) or (_scan(text) == "") == (row["clean"] == text)
        assert _scan(row["clean"]) == ""


def test_texts_with_very_many_finds(spark):
    rng = random.Random(8)
    signs = string.ascii_letters + string.digits
    token = lambda: "".join(rng.choices(signs, k=40))
    texts = [" ".join(token() for _ in range(100_000)), " ".join(f"é token={token()}" for _ in range(30_000)),
             " ".join(f"{token()} secret={token()}" for _ in range(1_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    start = time.monotonic()
    rows = with_secrets(df, {5: 0.001}).withColumn("clean", redacted(F.col("text"), F.col("secrets"))
                                                   ).orderBy("doc_id").collect()
    assert time.monotonic() - start < 120
    for text, row in zip(texts, rows):
        base = [s for s in row["secrets"] if s["kind"] < 3]
        assert ",".join(f"assign:{s['start']}:{s['end']}" for s in base) == _scan(text)
        clean, at = [], 0
        for s in row["secrets"]:
            assert s["start"] >= at  # None overlaps another here.
            clean += [text[at:s["start"]], "[secret]"]
            at = s["end"]
        assert row["clean"] == "".join(clean) + text[at:]
    assert len(rows[0]["secrets"]) > 90_000 and len(rows[2]["secrets"]) > 1_900


def test_tokens_inside_pattern_finds_are_not_found_twice(spark):
    rng = random.Random(9)
    token = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    texts = [f"secret={token}", f"{token} secret={token} {token}", f"password={token[:9]}/{token}=x {token}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = with_secrets(df, {5: 0.001}).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["secrets"]] for r in rows] == [[0], [3, 0, 3], [0, 3]]


def test_random_tokens_stand_out_from_words(spark):
    rng = random.Random(4)
    signs = string.ascii_letters + string.digits + "+/"
    words = ["the", "er", "ing", "tion", "and", "re", "at", "on", "st", "or", "ly", "ea", "sh"]
    secret = ["".join(rng.choices(signs, k=rng.randint(36, 60))) for _ in range(60)]
    plain = ["".join(rng.choices(words, k=14)) for _ in range(200)] + ["A" * 40, "ab" * 30, string.ascii_lowercase * 2]
    rows = [(i, f"see {t} here") for i, t in enumerate(secret + plain)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"] for r in with_secrets(df, random_limits(df)).where(F.size("secrets") > 0).collect()}
    assert len(found & set(range(60))) >= 55
    assert len(found - set(range(60))) <= 1


def test_short_secrets_that_are_rare_among_long_tokens(spark):
    rng = random.Random(6)
    signs = string.ascii_letters + string.digits
    words = "the river under stone walks licence water over house market green letters number table".split()
    name = lambda: rng.choice(["_", "-", "/", ""]).join(rng.choices(words, k=6))
    path = lambda: f"blog/{rng.randint(2000, 2030)}/{rng.randint(1, 12)}/{rng.choice(words)}-{rng.choice(words)}-walks"
    camel = lambda: "".join(w.title() for w in rng.choices(words, k=5))
    digest = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    number = lambda: "".join(rng.choices(string.digits, k=30))
    rows = [(i, " ".join(rng.choice([name, path, camel, digest, number])() for _ in range(25))) for i in range(200)]
    secret = ["".join(rng.choices(signs, k=n)) for n in (20, 24, 28, 34, 40)]
    rows += [(1000 + i, f"see {t} here") for i, t in enumerate(secret)]
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(8)
    found = with_secrets(df, random_limits(df)).select("doc_id", F.explode("secrets").alias("s")).where("s.kind = 3")
    ids = [r["doc_id"] for r in found.collect()]
    assert sum(i >= 1000 for i in ids) >= 4
    assert sum(i < 1000 for i in ids) <= 1


def test_uniformity_p_values_are_uniform(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([("".join(rng.choices("0123456789abcdef", k=64)),) for _ in range(2000)], "v string")
    low = df.select(randomness(F.col("v")).alias("r")).where("r.p_random < 0.01").count()
    assert 20 <= low <= 110  # Three tests at 1 % each, roughly.


def test_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in document_secrets(spark, root).collect():
        want = _scan(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert [want.count(f"{k}:") for k in ("assign", "access", "hex")] == [row["n_assign"], row["n_access"], row["n_hex"]]
