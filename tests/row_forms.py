"""Comparable forms of collected rows."""

from __future__ import annotations


def normalize(value):
    """Comparable form of a collected value: lists to tuples, floats rounded."""
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, float):
        return round(value, 9)
    return value
