"""Ids and decoded texts equal those of the tokenizers library, whatever the lexicon holds."""

import hashlib
import os
import random
import time

import pytest
from tokenizers import Tokenizer

from gradeflow.llm.bpe import (Coder, Lexicon, Vocabulary, _frequent_words, compile_lexicon, decode, document_tokens,
                               encode)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with rare signs, special tokens, mixed white space and recent letters.
ODD = [None, "", " ", "\n\n  x", "I'll say 'tis 12.5% !", "<|endoftext|>", "a<|endoftext|><|endoftext|> b",
       "<|endoftext|", "naïve Ünïcode ﬁ ½ ²", "漢字かな交じり文 🙂👩‍👩‍👧", "tab\tend \r\n", "x" * 5000,
       "՘a౜1 \U0001091f\U00010940 b", "zero\x00byte\x1cunit\x85next line", " 　 wide"]


@pytest.mark.parametrize("keep", [0, 50])
def test_same_ids_as_the_library(spark, keep):
    rng = random.Random(5)
    texts = ODD + ["".join(chr(rng.choice([rng.randrange(32, 127), 32, rng.randrange(0x20, 0x2FFF)]))
                           for _ in range(200)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    coder = Coder(df, PATH, keep)
    rows = decode(encode(df, coder), coder).orderBy("doc_id").collect()
    library = Tokenizer.from_file(PATH)
    for text, row in zip(texts, rows):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_transducer_shares_suffixes_and_finds_only_its_words():
    words = [a + b for a in (b"in", b"out", b"over") for b in (b"", b"side", b"sides", b"doing")]
    entries = {w: tuple(range(i, i + i % 3 + 1)) for i, w in enumerate(words)}
    lexicon = Lexicon(compile_lexicon(entries))
    assert lexicon.find(words) == [entries[w] for w in words]
    assert lexicon.find([b"", b"i", b"insid", b"outsidesx", b"zz"]) == [None] * 5
    assert len(lexicon.keys) < sum(map(len, words)) / 2
    assert Lexicon(compile_lexicon({})).find([b"a", b""]) == [None, None]


def test_merges_take_the_lowest_rank_first():
    with open(PATH, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    library = Tokenizer.from_file(PATH)
    for word in [" transducer", "aaaaaaaaa", "Ġ", "ééé", " 1234567"]:
        assert list(vocabulary.merge(word.encode())) == library.encode(word).ids
    rng = random.Random(6)
    words = [b"", b"a", b"x" * 31, b"y" * 32] + [
        "".join(rng.choices("theringandéß", k=rng.randint(1, 30))).encode() for _ in range(3000)]
    assert vocabulary.merge_all(words) == [vocabulary.merge(w) for w in words]


def test_very_long_words():
    with open(PATH, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    library = Tokenizer.from_file(PATH)
    rng = random.Random(7)
    for letters in ["x", "theringandéß", "ab"]:
        word = "".join(rng.choices(letters, k=20_000))
        assert list(vocabulary.merge(word.encode())) == library.encode(word, add_special_tokens=False).ids
    start = time.monotonic()
    word = "".join(rng.choices("theringand", k=1_000_000)).encode()
    assert b"".join(vocabulary.tokens[i] for i in vocabulary.merge(word)) == word
    assert time.monotonic() - start < 30


def test_lexicon_holds_the_most_frequent_words(spark):
    texts = ["common " * 40 + "usual " * 20, "usual " * 9 + "seldom " * 3 + "once"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [set(_frequent_words(df, n)) for n in (0, 1, 2, 9)] == [
        set(), {"common"}, {"common", "usual"}, {"common", "usual", "seldom"}]


def test_digests_of_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    library = Tokenizer.from_file(PATH)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_tokens(spark, root, PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
