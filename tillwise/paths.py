"""File system utilities for any location that Spark can read and write."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Append ``parts`` to ``base_dir``, which may be a path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory`` non-recursively, or return [] if it does not exist."""
    file_system, path = _resolve(spark, directory)
    statuses = file_system.listStatus(path) if file_system.exists(path) else ()
    return [status.getPath().getName() for status in statuses]


def require_input(spark: SparkSession, location: str) -> str:
    """Return ``location`` (a path or glob), raising ``FileNotFoundError`` if nothing matches."""
    file_system, path = _resolve(spark, location)
    if not file_system.globStatus(path):
        raise FileNotFoundError(f"input not found: {location}")
    return location


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fails if another writer has already created it."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


class OwnedFolders:
    """Track the directories created by this run and restrict deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, location: str) -> str:
        """Return ``location`` for writing, registering it as owned if it does not exist yet."""
        if not exists(self._spark, location):
            self._made.add(location)
        return location

    def remove(self, locations: Iterable[str]) -> list[str]:
        """Delete the ``locations`` owned by this run and return the rest."""
        locations = set(locations)
        unowned = sorted(locations - self._made)
        for location in locations & self._made:
            file_system, path = _resolve(self._spark, location)
            file_system.delete(path, True)
            self._made.remove(location)
        return unowned


def reserve_output_path(spark: SparkSession, location: str) -> str:
    """Reserve ``location`` for output that reruns will overwrite, and return it.

    A hidden sidecar marker records that this library owns the path. An existing path without a
    marker raises ``FileExistsError`` to avoid overwriting unrelated data.
    """
    parent, separator, name = str(location).rstrip("/").rpartition("/")
    marker = f"{parent}{separator}.tillwise/{name}"
    if not exists(spark, marker):
        if exists(spark, location):
            raise FileExistsError(f"{location} is not the output of an earlier run")
        touch(spark, marker)
    return location
