"""Deterministic row ids: SHA-256 over the pipe-joined field text.

The id of a page row is the lowercase hex SHA-256 of the UTF-8 text
``project|symbol|views|size``, integers in plain decimal and a missing value
written ``nan``.  The hour-scoped variant prefixes ``source_file_name|`` so that
equal counts in different hours keep separate ids.  The separator is not
escaped, so ids stay compatible with ids already stored in the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "nan"


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(MISSING_TEXT))


def content_id(project="project", symbol="symbol", views="views", size="size") -> Column:
    """SHA-256 of ``project|symbol|views|size`` (``nan`` for nulls)."""
    return F.sha2(F.concat_ws("|", _text(project), _text(symbol), _text(views), _text(size)), 256)


def hour_scoped_id(source_file_name="source_file_name", project="project", symbol="symbol",
                   views="views", size="size") -> Column:
    """SHA-256 of ``source_file_name|project|symbol|views|size``."""
    return F.sha2(F.concat_ws("|", _text(source_file_name), _text(project), _text(symbol),
                              _text(views), _text(size)), 256)


def row_id(key_scope: str = "content") -> Column:
    """The id expression for a key scope: ``content`` or ``hour``."""
    if key_scope == "content":
        return content_id()
    if key_scope == "hour":
        return hour_scoped_id()
    raise ValueError(f"unknown key scope {key_scope!r}; use 'content' or 'hour'")
