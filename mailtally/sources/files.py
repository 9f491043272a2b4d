"""File system operations that Spark's readers and writers do not provide."""

import copy
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

FILE_NAME_PREFIX = "#file_name="


class Location:
    """A file or directory on any file system the session can access. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = path.rstrip("/")
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._parse(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        child._path = self._parse(child._text)
        return child

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def total_bytes(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._system.create(self._path).close()

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}.")

    def mounted_path(self) -> str | None:
        """Return the local OS path if this location is on a mounted file system, otherwise None."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a unique staging subdirectory that readers ignore, and delete it on exit.

        Staged data is the only data the library deletes.
        """
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)

    @contextmanager
    def staging_by_wave(self) -> Iterator[tuple["Location", Callable[[int], bool]]]:
        """Yield a staging path for rows partitioned by ``wave``, and a callback to delete a partition early."""
        with self.staging() as staging_dir:
            rows_dir = staging_dir / "rows"
            yield rows_dir, lambda wave: self._system.delete(
                (rows_dir / f"wave={wave:d}")._path, True
            )


def source_file_name(df: DataFrame) -> Column:
    """Return the source file name for each row of a file scan."""
    return try_url_decode(
        replace(df.metadataColumn("_metadata").file_name, lit("+"), lit("%2B"))
    )


def format_file_name_label(terminator: str) -> Column:
    """Encode the ``file_name`` column as a label to prepend to text. ``terminator`` is a tab or a line feed."""
    return concat(lit(FILE_NAME_PREFIX), url_encode("file_name"), lit(terminator))


def parse_file_name_label(text: Column, default: Column) -> Column:
    """Extract the file name from the text's leading label, or return ``default`` if there is no label."""
    name = try_url_decode(
        regexp_extract(
            substring_index(text, "\n", 1), rf"\A{FILE_NAME_PREFIX}([^\t]*)", 1
        )
    )
    return when(text.startswith(FILE_NAME_PREFIX), name).otherwise(default)
