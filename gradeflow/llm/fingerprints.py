"""Threshold-scaled sketches of texts: every shingle hash below a fixed share of the hash space.

Sketches of two texts merge by union and estimate containment however unequal
the texts are.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.tables import read

WIDTH = 5
KEPT_SHARE = 4  # One hash in so many is kept.
SPACES = " \t\n\x0b\x0c\r"
MOST_RANGES = 65_536
ROWS_A_RANGE = 5_000


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the sorted distinct kept hashes of the ``WIDTH``-word shingles of column ``text``.

    A text of fewer words is one shingle; NULL, empty and blank texts have an
    empty sketch.  The smallest hash is kept in any case, so no text with words
    has an empty one, and a union's smallest hash is still among its parts'.
    """
    trimmed = F.btrim(F.lower(text), F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+"))
    h, s = f"_{name}_words", f"_{name}_shingles"
    df = df.withColumn(h, F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)))
    count = F.size(h) - (WIDTH - 1)
    # The upper 32 bits, as a number from 0.
    at = lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(F.col(h), i + k) for k in range(WIDTH))), 32)
    df = df.withColumn(s, F.when(F.size(h) > 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), at))
                       .otherwise(F.array().cast("array<bigint>")))
    kept = F.filter(s, lambda x: x < 2**32 // KEPT_SHARE)
    least = F.array_compact(F.array(F.array_min(s)))
    return df.withColumn(name, F.array_sort(F.array_union(kept, least))).drop(h, s)


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch found in the other: 1 for two empty sketches, 0 for one."""
    least = F.least(F.size(a), F.size(b))
    return (F.when(least > 0, F.size(F.array_intersect(a, b)) / least)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def written(sketch: Column) -> Column:
    """A sketch as text: eight hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def with_next_row(df: DataFrame, key: str, columns: list[str], prepare) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``key``; the last row gets the first's.

    Rows are dealt to ranges of keys, and each range also gets the first row of
    the next one, so rows move once and no task sees more than a range.
    ``prepare`` adds columns after the move.  NULL keys come first; among
    repeated keys the order is open.
    """
    low, high, n = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    ranges = min(MOST_RANGES, n // ROWS_A_RANGE + 1)
    low, width = low or 0, ((high or 0) - (low or 0)) / ranges + 1
    part = F.coalesce(F.floor((F.col(key) - F.lit(low).cast("double")) / width), F.lit(0))
    # One number for each range: MOST_RANGES at most.
    firsts = sorted(df.where(F.col(key).isNotNull()).groupBy(part.alias("part")).agg(F.min(key)).collect())
    guests = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    starts = F.broadcast(df.sparkSession.createDataFrame(guests, "_first bigint, _before bigint"))
    homes = F.array(F.struct(F.lit(False).alias("guest"), part.alias("part")),
                    F.struct(F.lit(True).alias("guest"), F.col("_before").alias("part")))
    placed = (df.join(starts, F.col(key) == F.col("_first"), "left")
              .withColumn("_home", F.explode(F.filter(homes, lambda h: h["part"].isNotNull())))
              .withColumn("_part", F.col("_home.part")).withColumn("_guest", F.col("_home.guest"))
              .drop("_home", "_first", "_before").repartition("_part"))
    following = Window.partitionBy("_part").orderBy("_guest", key)
    return (prepare(placed).withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
            .where("NOT _guest").drop("_guest", "_part"))


def document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprints of every document and of its text with the latter half replaced.

    The replacement is as many characters from the start of the next document
    (all of it if shorter).
    """
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_row(docs, "doc_id", ["text", "sketch"], lambda df: with_sketch(df, "text", "sketch"))
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                           F.substring("next_text", F.lit(1), half)))
    rows = with_sketch(rows.drop("text", "next_text"), "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"),
        written(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
