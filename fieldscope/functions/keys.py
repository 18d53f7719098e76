"""Path and key expressions.

An image is identified across label files, image files and error maps by its
key: the file name without its last extension, case kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def image_key(path: Column | str) -> Column:
    """File name without its last extension (``a/b.v2.png`` gives ``b.v2``)."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def strip_suffix(path: Column | str, suffix: str) -> Column:
    """File name without a given literal suffix, such as ``.txt``."""
    name = file_name(path)
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in suffix)
    return F.regexp_replace(name, escaped + "$", "")


def extension(path: Column | str) -> Column:
    """Last extension of the file name in lower case, without the dot; '' if none."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
