"""Column expressions that extract metadata from file paths.

Log files are named ``<region> <stage>.csv`` or ``<region> <stage> <part>.csv``. Name components
may be empty and cannot contain dots or spaces. A log's environment is ``<region> <stage>``, which
groups the numbered parts of one source. Names are case-sensitive and are not URL-decoded, so ``+``
and ``%20`` are literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_NAME = r"\A([^. ]* [^. ]*)(?: [^. ]*)?\.csv\z"


def base_name(path: Column | str) -> Column:
    """Return the file name after the last slash."""
    return F.substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string for a file in the root."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def site(path: Column | str) -> Column:
    """Return the top-level directory, or an empty string for a file in the root."""
    return F.regexp_extract(path, r"\A([^/]*+)/", 1)


def is_log(path: Column | str) -> Column:
    """Return whether the file name matches the log pattern. Output and temp files never do."""
    return base_name(path).rlike(LOG_NAME)


def classify_name(path: Column | str) -> Column:
    """Return ``ok`` for a valid log name, otherwise the first naming rule it violates."""
    name = base_name(path)
    return (
        F.when(F.regexp_count(name, F.lit(r"\.")) != 1, "dots")
        .when(~name.endswith(".csv"), "extension")
        .when(~is_log(path), "pieces")
        .otherwise("ok")
    )


def _stem(path: Column | str) -> Column:
    return F.substring_index(base_name(path), ".", 1)


def environment(path: Column | str) -> Column:
    """Extract the environment from a path that satisfies :func:`is_log`."""
    return F.substring_index(_stem(path), " ", 2)


def environment_if_log(path: Column | str) -> Column:
    """Return a log's environment as a single-element array, or an empty array for other files."""
    return F.regexp_extract_all(base_name(path), F.lit(LOG_NAME), 1)


def part_id(path: Column | str) -> Column:
    """Return the third component of a log name, or null if it has only two."""
    return F.get(F.split(_stem(path), " "), 2)


def region(environment_name: Column | str) -> Column:
    """Return the region, the first component of an environment name."""
    return F.substring_index(environment_name, " ", 1)


def stage(environment_name: Column | str) -> Column:
    """Return the stage, the second component of an environment name."""
    return F.substring_index(environment_name, " ", -1)


def unchecked_environment(path: Column | str) -> Column:
    """Return the first two components before ``.csv`` in any name, or null if it has only one."""
    stem = F.substring_index(base_name(path), ".csv", 1)
    return F.when(stem.contains(" "), F.substring_index(stem, " ", 2))
