"""Folder path expressions. Paths are backslash-separated, and ``/`` in a folder name is escaped as ``%2F``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from mailtally.functions.text import substring_after_last, contains_any
from mailtally.settings import Settings

SEPARATOR = "\\"
_ESCAPED_SLASH = "%2F"


def format_display_path(folder_path: Column) -> Column:
    """Format a path for the message table, replacing each escaped slash with ``|``."""
    return replace(folder_path, lit(_ESCAPED_SLASH), lit("|"))


def extract_area(full_path: Column) -> Column:
    """Extract the area that handled a message: the last folder name in its path, regardless of parent folders."""
    return substring_after_last(full_path, SEPARATOR)


def is_spam(path: Column, settings: Settings) -> Column:
    """Return whether the path contains a spam marker. Spam is excluded from all statistics."""
    return contains_any(path, settings.spam_markers)


def split_path(path: Column) -> Column:
    """Split a path on backslashes, keeping empty segments."""
    return split(path, r"\\")


def is_descendant(path: Column, root: str) -> Column:
    """Return whether the path is under ``root`` at any depth. ``Archive old`` is not under ``Archive``."""
    return path.startswith(root + SEPARATOR)


def is_within(path: Column, root: str) -> Column:
    """Return whether the path is ``root`` or one of its descendants."""
    return (path == root) | is_descendant(path, root)


def relative_folder_names(path: Column, root_length: int) -> Column:
    """Return the unescaped folder names of a path relative to its root, or an empty array for the root itself."""
    segments = split_path(
        replace(substr(path, lit(root_length + 1)), lit(_ESCAPED_SLASH), lit("/"))
    )
    return F.slice(segments, 2, size(segments))


def parent(path: Column) -> Column:
    """Return the parent path: everything before the last backslash."""
    return left(path, length(path) - length(substring_after_last(path, SEPARATOR)) - 1)


def self_and_ancestors(path: Column) -> Column:
    """Return an array of the path and all its ancestors."""
    depths = sequence(lit(1), size(split_path(path)))
    return transform(
        depths,
        lambda depth: call_function("substring_index", path, lit(SEPARATOR), depth),
    )


def extract_archive_year(path: Column, settings: Settings) -> Column:
    """Extract the year from a path at or under an archive root, or return null for any other path."""
    suffix = substr(path, lit(len(settings.archive_stem) + 1))
    year = regexp_extract(suffix, r"\A(\d{4})(?:\\|\z)", 1)
    return when(path.startswith(settings.archive_stem), year.try_cast("int"))
