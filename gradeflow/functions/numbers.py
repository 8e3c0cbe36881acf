"""Number parsing and rendering that agree with Python's float semantics.

Feedback text shows floats the way Python's ``repr`` does (shortest digits that
read back to the same double), and run logs round with ``format(x, '.2f')``,
which rounds the exact binary value half to even.  Spark's own casts print
``1.0E16`` and round the decimal string half up, so both are rebuilt here from
built-in expressions, keeping the work in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.text import py_strip

# A decimal number or a nan/inf spelling (tested after white space is stripped).
_NUMBER_TEXT = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)$"

# Dekker's splitting constant 2^27 + 1, used for an exact product of two doubles.
_SPLIT = 134217729.0


def parse_number_text(text: Column) -> Column:
    """Read text as Python's ``float()`` reads a decimal number; NULL when it is not one."""
    stripped = F.lower(py_strip(text))
    unsigned = F.regexp_replace(stripped, r"^[+-]", "")
    negative = stripped.startswith("-")
    value = (F.when(unsigned == "nan", F.lit(float("nan")))
              .when(unsigned.isin("inf", "infinity"),
                    F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
              .otherwise(stripped.try_cast("double")))
    return F.when(stripped.rlike(_NUMBER_TEXT), value)


def with_fixed(df: DataFrame, source: str, target: str, digits: int) -> DataFrame:
    """Add ``target``: ``format(x, f'.{digits}f')`` as Python renders the double ``source``.

    Python rounds the exact binary value, ties to even, so 0.8995 (stored just
    below) gives '0.899' at three places.  The product x * 10^digits is formed
    exactly as p + err with Dekker's method, and the rounding direction follows
    from the fraction of p and the sign of err.  Magnitudes from 2^62 / 10^digits
    up fall back to Java's formatting.
    """
    scale = 10.0 ** digits
    b_c = scale * _SPLIT
    b_hi = b_c - (b_c - scale)
    b_lo = scale - b_hi
    x = F.col(source)
    staged = df.withColumns({"_fx_a": F.abs(x), "_fx_neg": x.cast("string").startswith("-")})
    staged = staged.withColumns({"_fx_p": F.col("_fx_a") * F.lit(scale),
                                 "_fx_c": F.col("_fx_a") * F.lit(_SPLIT)})
    staged = staged.withColumn("_fx_hi", F.col("_fx_c") - (F.col("_fx_c") - F.col("_fx_a")))
    staged = staged.withColumn("_fx_lo", F.col("_fx_a") - F.col("_fx_hi"))
    a_hi, a_lo, p = F.col("_fx_hi"), F.col("_fx_lo"), F.col("_fx_p")
    staged = staged.withColumns({
        "_fx_err": ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi))
                   + a_lo * F.lit(b_lo),
        "_fx_whole": F.floor(F.least(p, F.lit(2.0 ** 62))),
    })
    whole, err = F.col("_fx_whole"), F.col("_fx_err")
    staged = staged.withColumn("_fx_t", (p - whole) - F.lit(0.5))
    t = F.col("_fx_t")
    up = (t > 0) | ((t == 0) & ((err > 0) | ((err == 0) & (F.pmod(whole, F.lit(2)) == 1))))
    # Below 2^53 the fraction of p is exact; above it p is an even integer and
    # the exact product is p + err.
    staged = staged.withColumn("_fx_n", F.when(
        p < F.lit(2.0 ** 53), whole.cast("bigint") + F.when(up, 1).otherwise(0)).otherwise(
        p.try_cast("bigint") + F.bround(err, 0).try_cast("bigint")).cast("string"))
    n_text = F.col("_fx_n")
    staged = staged.withColumn("_fx_pad", F.when(F.length(n_text) > digits, n_text)
                               .otherwise(F.lpad(n_text, digits + 1, "0")))
    padded = F.col("_fx_pad")
    cut = F.length(padded) - digits
    text = padded if digits == 0 else F.concat(
        F.substr(padded, F.lit(1), cut), F.lit("."), F.substr(padded, cut + 1))
    signed = F.when(F.col("_fx_neg"), F.concat(F.lit("-"), text)).otherwise(text)
    rendered = (F.when(x.isNull(), F.lit(None).cast("string"))
                 .when(F.isnan(x), F.lit("nan"))
                 .when(x == float("inf"), F.lit("inf"))
                 .when(x == float("-inf"), F.lit("-inf"))
                 .when(p < F.lit(2.0 ** 62), signed)
                 .otherwise(F.format_string(f"%.{digits}f", x)))
    staged = staged.withColumn(target, rendered)
    return staged.drop(*[c for c in staged.columns if c.startswith("_fx_")])


def with_float_repr(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: Python's ``repr`` of the double column ``source``.

    Shortest digits that read back to the same double, fixed notation for
    decimal exponents from -4 up to 15, else ``1e+16`` / ``5e-05`` forms, and
    ``nan``, ``inf``, ``-inf``.  Built in stages so every intermediate is one
    column computed once, which keeps the generated code small.

    Java writes most doubles just so: those of up to 15 digits that need no
    exponent.  For them the stages below work on NULL, which costs next to nothing.
    """
    x = F.col(source)
    staged = df.withColumn("_fr_java", x.cast("string"))
    java = F.col("_fr_java")
    same = ((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7) & (F.length(java) <= 16)
            & (java.endswith(".0") | ~java.endswith("0")))
    staged = staged.withColumn("_fr_s", F.when(~same, java))
    staged = staged.withColumn("_fr_body", F.regexp_replace("_fr_s", "^-", ""))
    staged = staged.withColumns({
        "_fr_int": F.regexp_extract("_fr_body", r"^([0-9]+)\.", 1),
        "_fr_frac": F.regexp_extract("_fr_body", r"^[0-9]+\.([0-9]+)", 1),
        "_fr_exp": F.coalesce(F.regexp_extract("_fr_body", r"E(-?[0-9]+)$", 1).try_cast("int"),
                              F.lit(0)),
    })
    staged = staged.withColumn("_fr_raw", F.concat("_fr_int", "_fr_frac"))
    staged = staged.withColumn("_fr_nolead", F.regexp_replace("_fr_raw", "^0+", ""))
    staged = staged.withColumns({
        "_fr_digits": F.regexp_replace("_fr_nolead", "0+$", ""),
        # value = 0.<digits> * 10^point
        "_fr_point": F.length("_fr_int") + F.col("_fr_exp")
                     - (F.length("_fr_raw") - F.length("_fr_nolead")),
    })
    staged = staged.withColumn("_fr_short", _shortest_digits(
        F.abs(x), F.col("_fr_digits"), F.col("_fr_point")))
    staged = staged.withColumns({"_fr_d": F.col("_fr_short.d"), "_fr_e": F.col("_fr_short.e")})
    sd, sp = F.col("_fr_d"), F.col("_fr_e")
    n = F.length(sd)
    fixed = (F.when(sp <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -sp), sd))
              .when(sp >= n, F.concat(sd, F.repeat(F.lit("0"), sp - n), F.lit(".0")))
              .otherwise(F.concat(F.substr(sd, F.lit(1), sp), F.lit("."), F.substr(sd, sp + 1))))
    e = sp - 1
    mantissa = F.when(n > 1, F.concat(F.substring(sd, 1, 1), F.lit("."), F.substr(sd, F.lit(2))))
    mantissa = mantissa.otherwise(sd)
    expo = F.concat(mantissa, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
                    F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string")))
                     .otherwise(F.abs(e).cast("string")))
    magnitude = F.when((sp <= -4) | (sp > 16), expo).otherwise(fixed)
    sign = F.when(F.col("_fr_s").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    rendered = (F.when(F.col("_fr_s").isNull(), java)
                 .when(F.isnan(x), F.lit("nan"))
                 .when(x == float("inf"), F.lit("inf"))
                 .when(x == float("-inf"), F.lit("-inf"))
                 .when(x == 0, F.concat(sign, F.lit("0.0")))
                 .otherwise(F.concat(sign, magnitude)))
    staged = staged.withColumn(target, rendered)
    return staged.drop(*[c for c in staged.columns if c.startswith("_fr_")])


def _shortest_digits(absx: Column, digits: Column, point: Column) -> Column:
    """Shortest digit string that reads back as ``absx``: struct(d, e), value = 0.d * 10^e.

    Java 17's ``Double.toString`` is shortest for up to 15 significant digits
    but may print 16 to 19 where fewer suffice.  A double always has a
    round-trip form of at most 17 digits, so for long outputs the roundings to
    15, 16 and 17 digits are tried in that order.
    """
    length = F.length(digits)

    def rounded(p: Column) -> Column:
        head = F.substr(digits, F.lit(1), p).cast("bigint")
        bump = F.when(F.substr(digits, p + 1, F.lit(1)) >= F.lit("5"), 1).otherwise(0)
        text = (head + bump).cast("string")
        back = F.concat(text, F.lit("E"), (point - p).cast("string")).try_cast("double")
        return F.when(back == absx, F.struct(F.regexp_replace(text, "0+$", "").alias("d"),
                                             (point - p + F.length(text)).alias("e")))

    plain = F.struct(digits.alias("d"), point.alias("e"))
    # A lambda keeps the generated code small enough for Java to compile it.
    tried = F.filter(F.transform(F.array(F.lit(15), F.lit(16), F.lit(17)), rounded), lambda r: r.isNotNull())
    return F.when(digits.isNull() | (length <= 15), plain).otherwise(F.coalesce(F.get(tried, F.lit(0)), plain))
