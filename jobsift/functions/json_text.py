"""JSON read one level at a time, so that values keep the text they were written with."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_SPACE = re.compile(r"[ \t\n\r]*")


def _reject(name: str):
    raise ValueError(f"{name} is not JSON")


_decoder = json.JSONDecoder(parse_constant=_reject)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def parts(text: str) -> Iterator[tuple[str | None, str]]:
    """Members (name, value text) of an object or items (None, value text) of an array, in order.

    Raises ValueError unless the text, but for white space around it, is exactly
    one object or array, and RecursionError if it is nested deeper than Python reads.
    """
    at = _skip(text, 0)
    value, end = _decoder.raw_decode(text, at)
    if _skip(text, end) != len(text) or not isinstance(value, (dict, list)):
        raise ValueError("not one JSON object or array")
    at = _skip(text, at + 1)
    while at < end - 1:
        name = None
        if isinstance(value, dict):
            name, at = _decoder.raw_decode(text, at)
            at = _skip(text, _skip(text, at) + 1)
        _, after = _decoder.raw_decode(text, at)
        yield name, text[at:after]
        at = _skip(text, _skip(text, after) + 1)


def members(text: str | None) -> dict[str, str]:
    """Value texts of an object by name, the last of repeated names; empty for any other value."""
    return {name: value for name, value in parts(text)} if text and text.startswith("{") else {}


def written(value: str | None) -> str:
    """A value as text: a string's characters, '' for null or none, anything else as written."""
    if value is None or value == "null":
        return ""
    return json.loads(value) if value.startswith('"') else value
