"""Byte-level BPE encoding and decoding with a transducer lexicon.

The corpus's most frequent words are compiled, with their token ids as output,
into a minimal acyclic transducer: words share prefixes and suffixes, and the
numbers on the arcs of a word's path add up to its place in the id table.  The
file is memory-mapped by every Python worker.  Words outside the lexicon are
merged exactly by the tokenizer's merge ranks, so the ids never depend on which
words the lexicon holds.
"""

from __future__ import annotations

import io
import json
import mmap
import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from gradeflow.llm.stages import schema_with, stored
from gradeflow.llm.tables import read
from gradeflow.session import scratch_path

LEXICON_WORDS = 200_000
COUNT_STEPS = 16  # Levels of word counts between a number and its double.
_TOGETHER = 1_000_000  # Characters of text whose new words are looked up at once.
_REMEMBERED = 300_000  # Words whose ids a worker keeps.
_SHORT = 31  # Bytes of a word that is merged along with others.
# Contractions, letters, numbers, other signs and white space, as byte-level BPE splits text.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?{others}+|\s+(?!\S)|\s+"""
PIECES = regex.compile(_SPLIT.format(letters=r"\p{L}", numbers=r"\p{N}", others=r"[^\s\p{L}\p{N}]"))


@lru_cache(1)
def _careful_pieces() -> regex.Pattern:
    """``PIECES`` with the letters and numbers of the Unicode release that tokenizers follow.

    The installed ``regex`` may know later ones, which tokenizers take for signs.
    """
    splitter = ByteLevel(add_prefix_space=False)
    later = "".join(c for c in map(chr, range(sys.maxunicode + 1))
                    if category(c) == "Cn" and regex.match(r"[\p{L}\p{N}]", c)
                    and len(splitter.pre_tokenize_str(f"a{c}1")) == 3
                    and len(splitter.pre_tokenize_str(f"{c}!")) == 1)
    known = f"--[{later}]]" if later else "]"
    return regex.compile("(?V1)" + _SPLIT.format(
        letters=r"[\p{L}" + known, numbers=r"[\p{N}" + known,
        others=rf"[[^\s\p{{L}}\p{{N}}]||[{later}]]" if later else r"[^\s\p{L}\p{N}]"))


def split_pieces(text: str) -> list[str]:
    """Split a text into the pieces within which tokens merge."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        if any(category(c) == "Cn" for c in set(text)):
            return _careful_pieces().findall(text)
    return PIECES.findall(text)


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token ids by bytes, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        signs = _byte_signs()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {bytes(signs[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                    if token not in self.special}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(bytes(signs[c] for c in part) for part in pair): r for r, pair in enumerate(merges)}
        # The same merges as numbers, for merging many words at once.
        self.no_rank = len(self.ranks)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        keys = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], np.fromiter(self.ranks.values(), np.int64)[order]
        self.merged = np.array([self.ids[a + b] for a, b in self.ranks], np.int64)
        self.steps = {(self.ids[a], self.ids[b]): r for (a, b), r in self.ranks.items()}
        self.merged_ids = self.merged.tolist()
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in chain(self.ids.items(), ((t.encode(), i) for t, i in self.special.items())):
            self.tokens[i] = token
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, special tokens whole."""
        if not self.split or not self.split.search(text):
            return split_pieces(text)
        parts = self.split.split(text)
        return [*chain.from_iterable([p] if i % 2 else split_pieces(p) for i, p in enumerate(parts))]

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of one word: the adjacent pair of lowest rank merges first, the leftmost on ties.

        A heap holds the pairs that may merge, so time grows with n log n.  Pairs
        that an earlier merge has broken up stay in it and are passed over.
        """
        n = len(word)
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self._ranks_of(ids[:-1], ids[1:])
        at = np.flatnonzero(ranks < self.no_rank)
        heap = (ranks[at] * n + at).tolist()
        heapify(heap)
        ids, following, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        steps, merged = self.steps, self.merged_ids
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = following[i]
            if j == n or steps.get((ids[i], ids[j])) != rank:
                continue
            after = following[j]
            ids[i], ids[j], following[i] = merged[rank], -1, after
            if after < n:
                before[after] = i
                if (r := steps.get((ids[i], ids[after]))) is not None:
                    heappush(heap, r * n + i)
            if (left := before[i]) >= 0 and (r := steps.get((ids[left], ids[i]))) is not None:
                heappush(heap, r * n + left)
        return tuple([t for t in ids if t >= 0])

    def merge_all(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """``merge`` of many words; short ones of about equal length take each step together."""
        out: list[tuple[int, ...]] = [()] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > _SHORT:
                out[i] = self.merge(word)
            elif word:
                by_length.setdefault(len(word), []).append(i)
        for length, rows in by_length.items():
            for start in range(0, len(rows), 4096):
                self._merge_block(words, rows[start:start + 4096], length, out)
        return out

    def _merge_block(self, words: list[bytes], rows: list[int], length: int, out: list) -> None:
        """Merge words of equal length, one pair of each at a time, into ``out``."""
        rows = np.array(rows)
        tokens = self.byte_ids[np.frombuffer(b"".join(words[i] for i in rows), np.uint8)].reshape(-1, length)
        # A rank for each token and its right neighbour; tokens merged away keep
        # their column, and ``following`` and ``before`` lead past it.
        ranks = np.full(tokens.shape, self.no_rank, np.int32)
        ranks[:, :-1] = self._ranks_of(tokens[:, :-1], tokens[:, 1:])
        following = np.tile(np.arange(1, length + 1), (len(rows), 1))
        before = np.tile(np.arange(-1, length - 1), (len(rows), 1))
        alive = np.arange(len(rows))
        while len(alive):
            at = ranks[alive].argmin(1)
            best = ranks[alive, at]
            some = best < self.no_rank
            alive, at, best = alive[some], at[some], best[some]
            gone = following[alive, at]
            after = following[alive, gone]
            tokens[alive, at] = self.merged[best]
            tokens[alive, gone] = -1
            ranks[alive, gone] = self.no_rank
            following[alive, at] = after
            inner = after < length
            before[alive[inner], after[inner]] = at[inner]
            ranks[alive, at] = np.where(inner, self._ranks_of(
                tokens[alive, at], tokens[alive, np.minimum(after, length - 1)]), self.no_rank)
            left = before[alive, at]
            inner = left >= 0
            a, left, at = alive[inner], left[inner], at[inner]
            ranks[a, left] = self._ranks_of(tokens[a, left], tokens[a, at])
        for i, ids in zip(rows.tolist(), tokens.tolist()):
            out[i] = tuple([t for t in ids if t >= 0])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], self.no_rank)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def _vocabulary(text_name: str) -> Vocabulary:
    with open(SparkFiles.get(text_name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def compile_lexicon(entries: dict[bytes, tuple[int, ...]]) -> bytes:
    """Build the minimal transducer of ``entries`` (word to ids) as one block of bytes.

    States are made for words in sorted order; a finished state that equals an
    earlier one (same arcs, same ending) is replaced by it, which shares
    suffixes.
    """
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []  # per state: ends here, (byte, target) ...
    size: list[int] = []  # words readable from each state

    def finish(state: list) -> int:
        key = tuple(state)
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            size.append(state[0] + sum(size[t] for _, t in state[1:]))
        return known[key]

    words = sorted(entries)
    path: list[list] = [[0]]
    last = b""
    for word in [*words, None]:
        common = len(os.path.commonprefix([word, last])) if word is not None else 0
        while len(path) - 1 > common:
            target = finish(path.pop())
            path[-1].append((last[len(path) - 1], target))
        if word is not None:
            path += [[0] for _ in word[common:]]
            path[-1][0] = 1
            last = word
    root = finish(path[0])
    keys, targets, adds = [], [], []
    for state, (ends, *out) in enumerate(arcs):
        before = ends
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            adds.append(before)
            before += size[target]
    ids = [entries[w] for w in words]
    parts = {"root": [root], "keys": keys, "targets": targets, "adds": adds,
             "ends": [a[0] for a in arcs], "starts": np.cumsum([0, *map(len, ids)]), "ids": [*chain(*ids)]}
    out = io.BytesIO()
    arrays = [np.asarray(v, np.int64) for v in parts.values()]
    out.write(np.array([len(a) for a in arrays], np.int64).tobytes())
    for array in arrays:
        out.write(array.tobytes())
    return out.getvalue()


class Lexicon:
    """A compiled transducer read in place from a buffer, such as a memory-mapped file."""

    def __init__(self, buffer):
        lengths = np.frombuffer(buffer, np.int64, 7)
        places = np.cumsum([7, *lengths])
        self.root, self.keys, self.targets, self.adds, self.ends, self.starts, self.ids = (
            np.frombuffer(buffer, np.int64, n, 8 * p) for n, p in zip(lengths, places))

    def find(self, words: list[bytes]) -> list[tuple[int, ...] | None]:
        """The ids of each word, None for words that are not in the lexicon.

        All words walk the automaton together, one byte a step.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(length) - length
        state = np.full(len(words), self.root[0])
        index = np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.keys) else np.empty(0, np.int64)
        found = np.zeros(len(words), bool)
        step = 0
        while len(alive):
            done = length[alive] == step
            over = alive[done]
            found[over] = self.ends[state[over]] == 1
            alive = alive[~done]
            key = state[alive] << 8 | text[start[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[at] == key
            alive, at = alive[there], at[there]
            state[alive] = self.targets[at]
            index[alive] += self.adds[at]
            step += 1
        begin, end = self.starts[index], self.starts[np.minimum(index + 1, len(self.starts) - 1)]
        return [tuple(self.ids[b:e].tolist()) if f else None
                for f, b, e in zip(found.tolist(), begin.tolist(), end.tolist())]


@lru_cache(1)
def _lexicon(name: str) -> Lexicon:
    with open(SparkFiles.get(name), "rb") as file:
        return Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def _frequent_words(docs: DataFrame, keep: int) -> list[str]:
    """The most frequent words of all texts, ``keep`` at most, split roughly at signs and spaces.

    Words are cut off at a count, found from how many words have about each
    count, so that no task has to sort them.  Words seen once are left out.
    """
    signs = "\t\n\r.,;:!?()[]{}\"*#$%&|"
    plain = F.translate("text", signs, " " * len(signs))
    words = docs.select(F.explode(F.split(plain, " ")).alias("word")).where("word <> ''")
    counted = stored(words.groupBy("word").count().where("count > 1")
                     .withColumn("level", F.floor(F.log2("count") * COUNT_STEPS).cast("int")), "words")
    # Some 60 times COUNT_STEPS levels at most.
    levels = dict(counted.groupBy("level").count().collect())
    heads = list(zip(sorted(levels, reverse=True), accumulate(levels[k] for k in sorted(levels, reverse=True))))
    least = min((level for level, n in heads if n <= keep), default=None)
    if least is None:
        return []
    return [r["word"] for r in counted.where(F.col("level") >= least).select("word").toArrow().to_pylist()]


def _share_file(spark: SparkSession, data: bytes, label: str) -> str:
    """Put bytes into the shared scratch folder and hand them to every executor as a file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, label))
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(data)
    finally:
        stream.close()
    spark.sparkContext.addFile(target.toString())
    return target.getName()


class Coder:
    """A tokenizer's vocabulary and lexicon as files that every executor holds."""

    def __init__(self, docs: DataFrame, vocabulary_path: str, keep: int = LEXICON_WORDS):
        spark = docs.sparkSession
        with open(vocabulary_path, encoding="utf-8") as file:
            text = file.read()
        vocabulary = Vocabulary(text)
        pieces = list({p.encode() for w in _frequent_words(docs, keep) for p in split_pieces(" " + w)})
        self.vocabulary = _share_file(spark, text.encode(), "vocabulary")
        self.lexicon = _share_file(
            spark, compile_lexicon(dict(zip(pieces, vocabulary.merge_all(pieces)))), "lexicon")


# Words whose ids this worker has found, as 4-byte numbers, by lexicon file.
_known: dict[str, dict[str, bytes]] = {}


def _learn(pieces: set[str], known: dict[str, bytes], vocabulary: Vocabulary, lexicon: Lexicon) -> None:
    if len(known) > _REMEMBERED:
        known.clear()
    new = [p for p in pieces if p not in known]
    words = [p.encode() for p in new]
    found = lexicon.find(words)
    unseen = [i for i, ids in enumerate(found) if ids is None]
    for i, ids in zip(unseen, vocabulary.merge_all([words[i] for i in unseen])):
        found[i] = ids
    for piece, ids in zip(new, found):
        if piece in vocabulary.special:
            ids = (vocabulary.special[piece],)
        known[piece] = array("i", ids).tobytes()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``_TOGETHER`` bytes of text each, one row at least."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0)))
    cuts = np.flatnonzero(np.diff(size // _TOGETHER)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(size)]):
        yield batch.slice(start, end - start)


def _encoder(coder: Coder):
    """Adds ``ids`` to batches that have ``text``."""
    vocabulary_name, lexicon_name = coder.vocabulary, coder.lexicon

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = _vocabulary(vocabulary_name), _lexicon(lexicon_name)
        if lexicon_name not in _known:
            _known.clear()
        known = _known.setdefault(lexicon_name, {})
        for part in chain.from_iterable(map(_parts, batches)):
            texts = [vocabulary.pieces(t or "") for t in part["text"].to_pylist()]
            _learn(set(chain.from_iterable(texts)), known, vocabulary, lexicon)
            found = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "ids"])
    return run


def _decoder(coder: Coder):
    """Adds ``decoded`` to batches that have ``ids``."""
    vocabulary_name = coder.vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_name)
        for batch in batches:
            texts = [vocabulary.decode(i.values.to_numpy().tolist() if i.is_valid else ()) for i in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])
    return run


def encode(docs: DataFrame, coder: Coder) -> DataFrame:
    """Add ``ids``, the token ids of ``text``; a NULL or empty text has none.

    A special token's string in a text becomes that token.  Rows and other
    columns stay; a column called ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    return docs.mapInArrow(_encoder(coder), schema_with(docs, "ids array<int>"))


def decode(docs: DataFrame, coder: Coder) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; NULL ids give an empty text."""
    docs = docs.drop("decoded")
    return docs.mapInArrow(_decoder(coder), schema_with(docs, "decoded string"))


def encode_and_decode(docs: DataFrame, coder: Coder) -> DataFrame:
    """``ids`` of each ``text`` and the text ``decoded`` from them, in place of ``text``, in one pass."""
    docs = docs.drop("ids", "decoded")
    encoder, decoder = _encoder(coder), _decoder(coder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoder(batch.drop_columns("text") for batch in encoder(batches))
    return docs.mapInArrow(run, schema_with(docs.drop("text"), "ids array<int>, decoded string"))


def document_tokens(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the text decoded from them.

    The vocabulary is by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, root, "documents").select("doc_id", "text")
    coder = Coder(docs, path)
    coded = encode_and_decode(docs, coder)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
