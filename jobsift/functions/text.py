"""Column expressions for cleaning posting text.

Everything here is a JVM expression except HTML entity decoding: Spark has
no HTML unescape function, so decoding runs as a Python UDF that only
receives values containing ``&`` (all others pass through as null and are
coalesced back on the JVM side).  One task can need several Python workers at
once, one for each step that cleans text.  So the UDFs take plain rows: such a
worker loads neither pandas nor Arrow and holds few rows at a time.
"""

from __future__ import annotations

import html

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One Unicode whitespace character, as Python's str.isspace() defines it
# (29 characters).  Java's \s alone covers only 6 of them.
WS = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"
WS_RUN = WS + "+"
# A tag: '<', then one or more characters other than '>', then '>'.
TAG = r"<[^>]+>"
# Line boundaries of str.splitlines(); CRLF counts as one boundary.
LINE_BREAK = r"\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x85  ]"
# Sentence boundary: a whitespace run that follows '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?])" + WS_RUN
# First dollar amount or range, with an optional pay period.
SALARY_PATTERN = (
    r"(?i)\$[\p{Nd},.]+(?:" + WS + r"*-" + WS + r"*\$[\p{Nd},.]+)?"
    r"(?:" + WS + r"*/" + WS + r"*(?:year|yr|hour|month))?"
)


def _unescape_value(value):
    if value is None or "&" not in value:
        return value
    return html.unescape(value)


@F.udf(T.StringType(), useArrow=False)
def _unescape(value):
    return _unescape_value(value)


@F.udf(T.ArrayType(T.StringType()), useArrow=False)
def _unescape_items(items):
    return None if items is None else [_unescape_value(x) for x in items]


def strip(col) -> Column:
    """The column without white space at either end, as ``str.strip`` sees it."""
    return F.regexp_replace(_col(col), f"^{WS_RUN}|{WS_RUN}$", "")


def text(col) -> Column:
    """The column as text with null as ''."""
    return F.coalesce(_col(col), F.lit(""))


def _col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The common entities, decoded JVM-side in one level: '&amp;' goes last so that
# '&amp;lt;' becomes '&lt;', not '<'.
COMMON_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&amp;", "&"),
]
# An '&' that does not start one of the common entities needs the full decoder.
_OTHER_AMP = "&(?!(?:" + "|".join(e[1:-1] for e, _ in COMMON_ENTITIES) + ");)"


def _replace_common(c: Column) -> Column:
    for entity, char in COMMON_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def decode_entities(col) -> Column:
    """Decode HTML entities once, exactly as an HTML5 decoder does.

    Values without '&' pass through; values whose entities are all common
    ones are decoded by a JVM replace chain; only the rest take the exact
    Python decoder (named, legacy, numeric and invalid references).
    """
    c = _col(col)
    rare = c.rlike(_OTHER_AMP)
    return (
        F.when(~c.contains("&"), c)
        .when(~rare, _replace_common(c))
        .otherwise(F.coalesce(_unescape(F.when(rare, c)), c))
    )


def decode_entities_items(col) -> Column:
    """decode_entities applied to every item of an array<string> column."""
    c = _col(col)
    rare = F.exists(c, lambda x: x.rlike(_OTHER_AMP))
    return F.when(rare, F.coalesce(_unescape_items(F.when(rare, c)), c)).otherwise(
        F.transform(c, lambda x: F.when(x.contains("&"), _replace_common(x)).otherwise(x))
    )


def strip_tags_and_space(col) -> Column:
    """Replace tags by a space, collapse whitespace runs, trim."""
    c = F.regexp_replace(_col(col), TAG, " ")
    return squeeze(c)


def squeeze(col) -> Column:
    """Collapse every whitespace run to one space and trim."""
    return F.trim(F.regexp_replace(_col(col), WS_RUN, " "))


def clean(col) -> Column:
    """Decode entities once, strip tags, collapse whitespace, trim; null as ''."""
    return strip_tags_and_space(decode_entities(text(col)))


def clean_items(col) -> Column:
    """clean() applied to every item of an array<string> column."""
    return F.transform(decode_entities_items(col), strip_tags_and_space)


def contains_any(col, terms) -> Column:
    c = _col(col)
    out = F.lit(False)
    for term in terms:
        out = out | c.contains(term)
    return out


def title_case(col) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(_col(col), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
            ).otherwise(r),
        ),
        "",
    )


def salary_in(col) -> Column:
    """First dollar amount or range in the text, whitespace collapsed; '' if none."""
    return squeeze(F.regexp_extract(text(col), SALARY_PATTERN, 0))


def split_lines(col) -> Column:
    return F.split(text(col), LINE_BREAK)


def words(col) -> Column:
    """The runs of letters and digits in the cleaned, lower-cased text."""
    return F.regexp_extract_all(F.lower(clean(col)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def nonempty(col) -> Column:
    c = _col(col)
    return F.when(c != "", c)


def fence(col) -> Column:
    """The column unchanged, but evaluated once above any filter that reads it.

    Catalyst pushes a filter below the projection that computes its column
    and substitutes the expression, and filters get no common-subexpression
    elimination: a verdict built from 80 keyword tests over cleaned text
    would be re-derived term by term inside the filter.  Wrapping the value
    in a (trivially true) test of the partition id makes the projection
    non-deterministic, which keeps filters above it.
    """
    return F.when(F.spark_partition_id() >= 0, _col(col))


def first_nonempty(*cols) -> Column:
    """First of the columns that is neither null nor ''; '' if none."""
    return F.coalesce(*[nonempty(c) for c in cols], F.lit(""))
