"""String helpers for paths, log fields and report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped from both ends of a report line: the ASCII
# controls tab to carriage return, the file/group/record/unit separators, space,
# next-line, no-break space and the Unicode space separators, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_WS_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Path up to, not including, its last '/'; '' for a bare name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def last_folder(path: Column) -> Column:
    """The path segment just before the file name."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def is_txt_name(name: Column) -> Column:
    """A '*.txt' name (case-sensitive) that Hadoop does not treat as hidden:
    names starting with '.' or '_' are skipped, as Spark's file sources do."""
    return name.endswith(".txt") & ~name.startswith(".") & ~name.startswith("_")


def first_word(route: Column) -> Column:
    """Text up to the first space character; the whole text when it has none."""
    return F.substring_index(route, " ", 1)


def strip_white_space(text: Column) -> Column:
    """Removes leading and trailing Unicode white space (``trim`` only removes
    spaces)."""
    return F.regexp_replace(text, rf"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def folded_title(title: Column) -> Column:
    """What is left of a title if letter case and the amount of white space, Unicode
    spaces included, do not count.  Accents and signs do."""
    return F.lower(F.regexp_replace(strip_white_space(title), rf"{_WS_CLASS}+", " "))


def split_pipes(text: Column) -> Column:
    """Every '|'-separated piece, empty pieces included."""
    return F.split(text, r"\|", -1)


def piece(pieces: Column, index: int) -> Column:
    """The 0-based piece, NULL when missing (never an error under ANSI)."""
    return F.get(pieces, index)


def none_if_null(text: Column) -> Column:
    """Python's print of a missing value: NULL becomes the text 'None'."""
    return F.coalesce(text, F.lit("None"))
