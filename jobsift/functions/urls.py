"""URL column expressions: authority, path, search-redirect unwrapping, company hints.

All JVM-side.  ``parse_url`` is not used because it rejects paths with
spaces and drops user and port from the host; the authority is the text
between '//' and the next '/', '?' or '#'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import text as tx

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
# A percent sign that does not start an escape is kept literally by decoders
# of the web; Spark's decoder would fail on it, so it is escaped first.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def authority(col) -> Column:
    """The URL's authority (user and port included), '' when it has no '//' part."""
    return F.regexp_extract(tx.text(_c(col)), _AUTHORITY, 1)


def domain(col) -> Column:
    return F.lower(authority(col))


def path(col) -> Column:
    """The URL's path: scheme and authority removed, query and fragment cut."""
    rest = F.regexp_replace(tx.text(_c(col)), _SCHEME, "")
    rest = F.regexp_replace(rest, r"^//[^/?#]*", "")
    return F.regexp_extract(rest, r"^([^?#]*)", 1)


def query_string(col) -> Column:
    return F.regexp_extract(tx.text(_c(col)), r"^[^?#]*\?([^#]*)", 1)


def form_decode(col) -> Column:
    """Decode a form value: '+' is a space, %XX escapes are bytes of UTF-8."""
    c = F.regexp_replace(F.replace(_c(col), F.lit("+"), F.lit(" ")), _STRAY_PERCENT, "%25")
    return F.coalesce(F.try_url_decode(c), c)


def percent_decode(col) -> Column:
    """Decode %XX escapes only ('+' stays '+')."""
    c = F.replace(F.regexp_replace(_c(col), _STRAY_PERCENT, "%25"), F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(c), c)


def query_value(col, name: str) -> Column:
    """First non-empty raw value of a query parameter, or null."""
    pairs = F.split(query_string(col), "&")
    values = F.transform(
        F.filter(pairs, lambda p: p.startswith(name + "=") & (F.length(p) > len(name) + 1)),
        lambda p: F.substring(p, len(name) + 2, 1 << 30),
    )
    return F.get(values, 0)


def target_url(col, redirect_host: str | None = None) -> Column:
    """Unwrap a search redirect link to its target; other links stay as given.

    A link whose authority contains the redirect host and whose path starts
    with '/l/' points at its first non-empty ``uddg`` value, form-decoded and
    then percent-decoded once more (targets are encoded twice).
    """
    host = config.SEARCH_REDIRECT_HOST if redirect_host is None else redirect_host
    c = tx.text(_c(col))
    raw = query_value(c, "uddg")
    is_redirect = authority(c).contains(host) & path(c).startswith("/l/") & raw.isNotNull()
    return F.when(is_redirect, percent_decode(form_decode(raw))).otherwise(c)


def canonical_source(domain_col) -> Column:
    """Board host of a domain: anything under the greenhouse suffix is the greenhouse board."""
    d = _c(domain_col)
    return F.when(d.endswith(config.GREENHOUSE_SUFFIX), F.lit(config.GREENHOUSE_SOURCE)).otherwise(d)


def company_hint(col) -> Column:
    """First non-empty path segment, '-' and '_' as spaces, title-cased and cleaned."""
    segments = F.filter(F.split(path(col), "/"), lambda s: s != "")
    first = F.coalesce(F.get(segments, 0), F.lit(""))
    spaced = F.translate(first, "-_", "  ")
    return tx.clean(tx.title_case(spaced))
