"""Integer ids from text: the file-name video id and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else, not even a line break at the end.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Prefix a storage console adds to copied files; one occurrence is removed.
COPY_PREFIX = "Copy of "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(text: Column | str) -> Column:
    """``text`` as a signed 64-bit integer when it is a sign and ASCII digits in range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_long(text: Column | str, what: str = "id") -> Column:
    """``text`` as a signed 64-bit integer; any other non-NULL value fails the query."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("bigint")).when(
        t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(), t.try_cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a 64-bit integer: "), t)).cast("bigint"))


def file_name(path: Column | str) -> Column:
    """The part of an object path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """The file name without its last '.' and what follows it."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def video_id_from_path(path: Column | str) -> Column:
    """Numeric video id of a stored object, as the scoring job keys its results.

    The stem of the file name loses one leading ``Copy of `` (exact case), and the rest must be an
    optional sign and ASCII digits within 64 bits; otherwise the id is NULL. The extension plays no
    part.
    """
    stem = F.regexp_replace(file_stem(path), "^" + COPY_PREFIX, "")
    return lenient_long(stem)


def is_video_name(path: Column | str) -> Column:
    """Whether the object name, lower-cased, ends in ``.mp4``."""
    return F.lower(_col(path)).endswith(".mp4")
