"""Secret scans: known patterns plus a battery of randomness tests, in built-in Spark expressions.

Three patterns find assignments to secret-like names, access key ids and long
hexadecimal runs.  Other long tokens are judged by their characters.  The
encoding with the smallest alphabet that fits is inferred, and under the
hypothesis that a token is random in that alphabet a chi-squared uniformity
test, a runs test and a serial-correlation test must all stand.  A fourth
p-value comes from the likelihood ratio of random characters against ordinary
text, in which letters follow each other as in words and letter case, digits and
signs change seldom; such a ratio reaches r by chance with probability 1/r at
most.  Over all documents and for each length class apart, it must pass the
Benjamini-Hochberg rule, which bounds the share of false finds.  Tokens that
overlap a pattern find are not judged and do not count.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.tables import read

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

KINDS = ("assign", "access", "hex", "random")
# Alphabets tried in order; a token has the first that holds all its characters.
ALPHABETS = {
    "[0-9]+": "0123456789",
    "[0-9a-f]+": "0123456789abcdef",
    "[0-9A-F]+": "0123456789ABCDEF",
    "[a-z]+": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z2-7]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "[a-z0-9]+": "abcdefghijklmnopqrstuvwxyz0123456789",
    "[A-Za-z0-9]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "[A-Za-z0-9+/]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ".*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/",
}
LEAST_P = 0.001  # Each randomness test's level.
FALSE_SHARE = 0.01  # Bound on the expected share of ordinary words among the finds.
BLOCK = 1_000  # Characters of a text that are cut out together.
STEPS = 60  # P-values are compared on a grid of powers of two down to 2^-STEPS.
# Characters of tokens: lower and upper case, digits, signs.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "-_+/")
# How often a character of one class is followed by each class in names, paths and words.
MOVES = ((0.86, 0.04, 0.04, 0.06), (0.40, 0.50, 0.04, 0.06), (0.04, 0.04, 0.84, 0.08), (0.50, 0.20, 0.25, 0.05))
# Row a, column b: letter b follows letter a with probability 2^-digit.  Counted over
# program messages in 13 languages written in Latin letters, English five times.
LETTER_PAIRS = """
65449758585343969343668866 37892899369377399457499949
39683992464699299583599986 39961999398686379556588978
56446668575453868234768587 49874489199589289465599979
48971956399574579455499979 39971997377576399674579969
56454559775352469434859796 39951789496565379856578997
38782969494596399544489969 38952778397377379965479768
24882999399646349967599989 38533537496675379843569968
86557567686442649344455997 37663977497487359364499988
88888888888887888776087878 38652757396756389544567956
49583885395687459842589957 39782894398787379454487958
55654659466443649333778887 29991999399886399669699959
29873994298694379569799948 46473687288768528772688667
35564766565434339643786968 27652979387654469776475946
""".split()


def _pair_bits() -> bytes:
    """-8 log2 of the chance in ordinary text of each character of ``CLASSES`` after each other one, row by row."""
    signs = [(c, i) for c, members in enumerate(CLASSES) for i in range(len(members))]

    def bits(a: int, i: int, b: int, j: int) -> int:
        # A capital after a small letter starts a new word.
        within = int(LETTER_PAIRS[i][j]) if a < 2 and b < 2 and (a, b) != (0, 1) else log2(len(CLASSES[b]))
        return round(8 * (within - log2(MOVES[a][b])))
    return bytes(bits(a, i, b, j) for a, i in signs for b, j in signs)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it, such as running totals.

    Every round doubles how many numbers each place covers, so a text with very
    many finds takes n log n steps.
    """
    return _let(numbers, lambda x: F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size(x) + 1)).cast("int")), x,
        lambda sums, k: _let(F.pow(F.lit(2), k).cast("int"), lambda far: F.transform(sums, lambda v, i: F.when(
            i >= far, combine(v, F.get(sums, i - far))).otherwise(v)))))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern as (start, end, kind, value), counted in characters, end exclusive.

    The pieces between matches give the positions.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else found
    spans = _let(found, lambda found: F.zip_with(
        F.zip_with(found, value, lambda f, v: F.struct(F.length(f).alias("length"), v.alias("value"))),
        _running(F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.length(g) + F.length(m)),
                 lambda a, b: a + b),
        lambda p, end: F.struct((end - p["length"]).alias("start"), end.alias("end"),
                                F.lit(KINDS.index(kind)).alias("kind"), p["value"].alias("value"))))
    none = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _apart(tokens: Column, base: Column) -> Column:
    """The ``tokens`` that overlap no span of ``base``.

    Sorted together, tokens by their end and base spans by their start, a token
    overlaps one if any base span before it reaches beyond the token's start.
    """
    placed = F.sort_array(F.concat(
        F.transform(tokens, lambda t: F.struct(t["end"].alias("at"), F.lit(0).alias("reach"), t.alias("token"))),
        F.transform(base, lambda b: F.struct(b["start"].alias("at"), b["end"].alias("reach"), b.alias("token")))))
    free = _let(placed, lambda p: F.filter(
        F.zip_with(p, _running(F.transform(p, lambda x: x["reach"]), F.greatest),
                   lambda x, reach: F.when((x["reach"] == 0) & (reach <= x["token"]["start"]), x["token"])),
        lambda t: t.isNotNull()))
    return F.when((F.size(base) > 0) & (F.size(tokens) > 0), free).otherwise(tokens)


def _normal_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, within 1e-7 (Abramowitz and Stegun 26.2.17)."""
    def tail(z: Column, t: Column) -> Column:
        series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
        upper = F.exp(-z * z / 2) / 2.5066282746310002 * series
        return F.when(z >= 0, upper).otherwise(1 - upper)
    return _let(z, lambda z: _let(1 / (1 + 0.2316419 * F.abs(z)), lambda t: tail(z, t)))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def randomness(value: Column) -> Column:
    """The ``length`` of a token, ``p_random`` (least of the three tests) and ``p_text``."""
    alphabet = lambda t: F.coalesce(*(F.when(t.rlike(f"^(?:{fits})$"), F.lit(a)) for fits, a in ALPHABETS.items()))
    return _let(F.rtrim(value, F.lit("=")), lambda t: _let(alphabet(t), lambda a: _let(
        F.transform(F.split(t, ""), lambda c: F.instr(a, c).cast("double")), lambda x: _let(
            _total(F.transform(F.split(a, ""), lambda c: F.pow(
                F.length(t) - F.length(F.replace(t, c, F.lit(""))), F.lit(2.0)))),
            lambda squares: _let(_total(x) / F.size(x), lambda m: _tests(
                x, F.length(a), squares, m, _text_bits(t)))))))


def _text_bits(token: Column) -> Column:
    """-log2 of the chance of a token in ordinary text, given its first character."""
    signs = "".join(CLASSES)
    table = F.lit(_pair_bits())
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(signs), c) - 1)
    return _let(places, lambda y: _total(F.zip_with(
        F.slice(y, F.lit(1), F.size(y) - 1), F.slice(y, F.lit(2), F.size(y) - 1),
        lambda a, b: F.ascii(F.substring(table, a * len(signs) + b + 1, F.lit(1)).cast("string")) / 8)))


def _tests(x: Column, k: Column, squares: Column, m: Column, text_bits: Column) -> Column:
    """P-values of a token whose characters have places ``x`` in an alphabet of ``k``.

    ``squares`` sums the squared counts of the characters; ``m`` is the mean place;
    ``text_bits`` is -log2 of the token's chance in ordinary text.
    """
    n = F.size(x)
    # Wilson and Hilferty's cube root turns chi-squared into a normal variable.
    free = k - 1
    z_chi = (F.cbrt((k / n * squares - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    # Each character and the next, with the sums that the runs and the serial test need.
    pair = lambda test: _total(F.zip_with(F.slice(x, F.lit(1), n - 1), F.slice(x, F.lit(2), n - 1), test))
    high = _total(F.transform(x, lambda v: (v > k / 2).cast("double")))
    turns = pair(lambda a, b: ((a > k / 2) != (b > k / 2)).cast("double"))
    z_runs = _let(2 * _let(high, lambda h: h * (n - h)), lambda both: F.try_divide(
        turns - both / n, F.sqrt(both * (both - n) / (n * n * (n - 1.0)))))
    z_serial = F.try_divide(pair(lambda a, b: (a - m) * (b - m)),
                            _total(F.transform(x, lambda v: (v - m) * (v - m)))) * F.sqrt(n)
    two_sided = lambda z: F.coalesce(2 * _normal_tail(F.abs(z)), F.lit(0.0))
    # The best of several alphabets was taken, so the ratio is shared among them.
    # Ordinary numbers have random digits too.
    gain = F.when(k > 10, text_bits - (n - 1) * F.log2(k) - log2(len(ALPHABETS))).otherwise(0.0)
    return F.struct(n.alias("length"),
                    F.least(_normal_tail(z_chi), two_sided(z_runs), two_sided(z_serial)).alias("p_random"),
                    F.least(F.pow(F.lit(2.0), -gain), F.lit(1.0)).alias("p_text"))


def _length_class(length: Column) -> Column:
    return F.least(F.floor(F.log2(length)), F.lit(10)).cast("int")


def random_limits(docs: DataFrame) -> dict[int, float]:
    """For each length class the largest ``p_text`` that counts as random.

    Benjamini-Hochberg over the tokens of all texts, on a grid of p-values.
    """
    tokens = (_with_candidates(docs.select("text")).select(F.explode("secrets.tokens.value").alias("value"))
              .select(randomness(F.col("value")).alias("r")))
    # What fails a randomness test is never found, so it counts as ordinary.
    step = F.when(F.col("r.p_random") >= LEAST_P, F.least(F.floor(-F.log2("r.p_text")), F.lit(STEPS))
                  ).otherwise(0).cast("int")
    counts = (tokens.groupBy(_length_class(F.col("r.length")).alias("size"), step.alias("step"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    limits = {}
    for size in {r["size"] for r in counts}:
        own = {r["step"]: r["n"] for r in counts if r["size"] == size}
        total = sum(own.values())
        passed = [2.0**-s for s in range(STEPS + 1)
                  if total * 2.0**-s <= FALSE_SHARE * sum(n for t, n in own.items() if t >= s)]
        if passed:
            limits[size] = max(passed)
    return limits


def _limit(length: Column, limits: dict[int, float]) -> Column:
    own = [F.when(_length_class(length) == size, F.lit(p)) for size, p in limits.items()]
    return F.coalesce(*own, F.lit(-1.0))


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: ``base``, the pattern finds, and ``tokens``, the long tokens apart from them."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, "assign"), lambda s: F.length(s["value"]) >= 8)
    base = F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    return docs.withColumn("secrets", _let(base, lambda base: F.struct(
        base.alias("base"), _let(_spans(text, TOKEN, "random"), lambda t: _apart(t, base)).alias("tokens"))))


def with_secrets(docs: DataFrame, limits: dict[int, float]) -> DataFrame:
    """Add ``secrets``: (``start``, ``end``, ``kind``) of each find by start, then kind as in ``KINDS``.

    Positions count characters of ``text``, end exclusive.  Rows and other
    columns stay, but for one called ``secrets``; a NULL or empty text has no
    finds.  Bare tokens count from 20 characters on, and never if all digits.
    """
    random = lambda tokens: F.filter(tokens, lambda t: _let(randomness(t["value"]), lambda r: (
        r["p_random"] >= LEAST_P) & (r["p_text"] <= _limit(r["length"], limits))))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return _with_candidates(docs).withColumn("secrets", _let(F.col("secrets"), lambda s: F.transform(
        F.array_sort(bare(F.concat(s["base"], random(s["tokens"])))), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))


def redacted(text: Column, secrets: Column, sign: str = "[secret]") -> Column:
    """``text`` with every find replaced by ``sign``; finds that overlap are replaced as one or cut."""
    def cut(blocks: Column, start: Column, end: Column) -> Column:
        # Characters of a long text are found from its start, those of a block at once.
        part = lambda b: F.substring(F.get(blocks, b), F.greatest(start - b * BLOCK, F.lit(0)) + 1,
                                     F.least(end - b * BLOCK, F.lit(BLOCK)) - F.greatest(start - b * BLOCK, F.lit(0)))
        first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
        return F.when(end > start, F.array_join(F.transform(F.sequence(first, last), part), "")).otherwise("")

    def joined(blocks: Column, reach: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(s["end"] > before, F.concat(
                cut(blocks, before, F.greatest(s["start"], before)), F.lit(sign))).otherwise("")
        return F.concat(F.array_join(F.transform(secrets, piece), ""),
                        cut(blocks, F.array_max(reach), F.length(text)))

    return F.when(F.size(secrets) > 0, _let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: _let(
            _running(F.transform(secrets, lambda s: s["end"]), F.greatest),
            lambda reach: joined(blocks, reach)))).otherwise(text)


def written(secrets: Column) -> Column:
    """Finds as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark, root: str) -> DataFrame:
    """Counts of the pattern finds of every document and the spans of all finds."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = with_secrets(docs, random_limits(docs)).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
