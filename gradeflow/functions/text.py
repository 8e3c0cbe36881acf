"""Text expressions: white-space stripping, reply cleanup and error classification.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace): tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F, space, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Code-fence openers removed from the front of a reply, tested in this order,
# each on the text left by the previous one; then one closing fence is removed.
FENCE_OPENERS = ["```sql", "```SQL", "```"]
FENCE_CLOSER = "```"

# Lower-cased substrings that mark an execution error as a syntax error.  The
# last one also matches binder messages such as "expected 2 arguments".
SYNTAX_ERROR_MARKERS = ["syntax error", "parser error", "unexpected token", "expected"]

# Query submitted when the model call failed and no reply exists.
FALLBACK_QUERY = "SELECT 1"


def py_strip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, like Python's ``str.strip()``."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_query(reply: Column) -> Column:
    """Extract the SQL from a raw model reply by removing code fences.

    NULL (failed model call) becomes ``SELECT 1``; a blank reply becomes ''.
    """
    q = py_strip(reply)
    for opener in FENCE_OPENERS:
        q = F.regexp_replace(q, "^" + _quote(opener), "")
    q = F.regexp_replace(q, _quote(FENCE_CLOSER) + r"\z", "")
    q = py_strip(q)
    return F.when(reply.isNull(), F.lit(FALLBACK_QUERY)).otherwise(q)


def _quote(literal: str) -> str:
    return r"\Q" + literal + r"\E"


def syntax_valid(query: Column, exec_error: Column) -> Column:
    """True when the query is not blank and its error text names no syntax problem."""
    lowered = F.lower(exec_error)
    flagged = F.lit(False)
    for marker in SYNTAX_ERROR_MARKERS:
        flagged = flagged | lowered.contains(marker)
    error_ok = exec_error.isNull() | (exec_error == "") | ~flagged
    not_blank = F.length(py_strip(query)) > 0
    return F.coalesce(not_blank & error_ok, F.lit(False))


def first_line(text: Column) -> Column:
    """Text before the first newline, stripped of surrounding white space."""
    return py_strip(F.regexp_extract(text, r"^([^\n]*)", 1))
