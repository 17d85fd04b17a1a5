"""File system helpers that work on both the driver and executors.

Spark's built-in file sources skip names that start with a dot or an underscore, and cannot write
output to a fixed file name. These helpers support both through Arrow's file systems, so a location
may be a mounted path or an ``hdfs://``, ``s3a://``, ``gs://`` or ``abfs://`` URI. As in Spark, a
path without a scheme resolves against the running application's default file system.
"""

import json
import logging
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile, fs
from pyspark import SparkContext

# Callback that a job invokes with the location of each obsolete output from an earlier run.
Remover = Callable[[str], None]

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_REMOTE_URI_PATTERN = re.compile(r"(?!file:)([a-z][a-z0-9]*)://([^/]*)(.*)", re.DOTALL)


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and path. As in Spark, ``%`` is treated literally."""
    location = qualify(location)
    remote_match = _REMOTE_URI_PATTERN.fullmatch(location)
    if remote_match is None:
        return fs.LocalFileSystem(), location.removeprefix("file:")
    scheme, authority, path = remote_match.groups()
    system, base = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return system, base.rstrip("/") + path


def qualify(location: str) -> str:
    """Return a fully qualified location that resolves identically in Spark and in every task."""
    if _REMOTE_URI_PATTERN.fullmatch(location):
        return location.rstrip("/")
    sc = SparkContext._active_spark_context
    if sc is not None and not location.startswith("file:"):
        default_fs = _REMOTE_URI_PATTERN.fullmatch(
            sc._jsc.hadoopConfiguration().get("fs.defaultFS")
        )
        if default_fs is not None:
            path = posixpath.normpath(posixpath.join("/user", sc.sparkUser(), location))
            return f"{default_fs[1]}://{default_fs[2]}{path}"
    return "file:" + os.path.abspath(re.sub(r"\Afile:(//)?", "", location))


def is_mounted(system: fs.FileSystem) -> bool:
    """Return whether files are accessed through the operating system, as on NFS or a local disk."""
    return isinstance(system, fs.LocalFileSystem)


def supports_offset_writes(location: str) -> bool:
    """Return whether multiple writers can write separate ranges of one file at the location."""
    return is_mounted(resolve_location(location)[0])


def supports_concat(location: str) -> bool:
    """Return whether the file system supports native concat, as HDFS does without copying data."""
    system, path = _resolve_hadoop_path(location)
    return system.hasPathCapability(path, "fs.capability.paths.concat")


def concatenate(sources: Sequence[str], target: str) -> None:
    """Natively concatenate non-empty files into a new file in the same folder.

    The source files may be deleted in the process.
    """
    system, path = _resolve_hadoop_path(target)
    gateway = SparkContext._gateway
    source_paths = gateway.new_array(
        gateway.jvm.org.apache.hadoop.fs.Path, len(sources)
    )
    source_paths[:] = [_resolve_hadoop_path(source)[1] for source in sources]
    system.create(path).close()
    system.concat(path, source_paths)


def _resolve_hadoop_path(location: str) -> tuple[JavaObject, JavaObject]:
    sc = SparkContext._active_spark_context
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def parent(location: str) -> str:
    """Return the parent folder of a location."""
    return qualify(location).rpartition("/")[0]


def get_path_info(location: str) -> fs.FileInfo:
    """Return metadata, such as type and size, for a location."""
    system, path = resolve_location(location)
    return system.get_file_info(path)


def get_file_info(location: str) -> fs.FileInfo:
    """Like :func:`get_path_info`, but raise FileNotFoundError if the location is not a file."""
    info = get_path_info(location)
    if not info.is_file:
        raise FileNotFoundError(location)
    return info


def exists(location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    return get_path_info(location).type != fs.FileType.NotFound


def is_folder(location: str) -> bool:
    """Return whether the location is a folder."""
    return get_path_info(location).type == fs.FileType.Directory


def make_folder(location: str) -> str:
    """Create a folder, including missing parents, and return its location."""
    system, path = resolve_location(location)
    system.create_dir(path)
    return location


def children(folder: str) -> list[fs.FileInfo]:
    """List a folder's direct children, sorted by name; empty if the folder does not exist."""
    system, path = resolve_location(folder)
    entries = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


def rename(source: str, target: str) -> None:
    """Move a completed file or folder to its final name in a single operation."""
    system, path = resolve_location(source)
    system.move(path, resolve_location(target)[1])


def write_atomic(system: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file atomically, so readers see the old or new content but never a partial write."""
    with writing_whole(system, path) as stream:
        stream.write(content)


@contextmanager
def writing_whole(system: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield a stream to a temporary file that atomically replaces ``path`` on success."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def write_json(location: str, document: dict) -> None:
    """Write a small JSON document atomically."""
    write_atomic(*resolve_location(location), json.dumps(document).encode())


def read_json(location: str) -> dict | None:
    """Read a document written by :func:`write_json`, or return None if it does not exist."""
    system, path = resolve_location(location)
    try:
        with system.open_input_stream(path, compression=None) as stream:
            return json.loads(stream.read())
    except FileNotFoundError:
        return None


def report_obsolete(location: str) -> None:
    """Log a warning about an obsolete output without deleting it (the default :data:`Remover`)."""
    logging.getLogger(__name__).warning(
        "%s is obsolete and should be removed", location
    )


class ScratchFolder:
    """A uniquely named temporary folder that only allows deleting paths within itself."""

    def __init__(self, inside: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = make_folder(join(qualify(inside), self.name))

    def path(self, *names: str) -> str:
        """Return a location inside this folder."""
        return join(self.location, *names)

    def subfolder(self, name: str) -> str:
        """Create a subfolder and return its location."""
        return make_folder(self.path(name))

    def remove(self, location: str) -> None:
        """Delete this folder or a file or folder inside it."""
        system, path = resolve_location(location)
        scratch_root = resolve_location(self.location)[1]
        if not f"{os.path.normpath(path)}/".startswith(f"{scratch_root}/"):
            raise ValueError(f"{location} lies outside {self.location}")
        file_type = system.get_file_info(path).type
        if file_type == fs.FileType.Directory:
            system.delete_dir(path)
        elif file_type == fs.FileType.File:
            system.delete_file(path)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self.remove(self.location)


class SparkFolder:
    """A temporary location accessed only through Spark, so any Spark-supported storage works."""

    def __init__(self, inside: str, prefix: str) -> None:
        self.location = join(inside, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._path = _resolve_hadoop_path(self.location)

    def discard(self) -> None:
        """Delete the folder recursively. Repeated calls have no effect."""
        if self._path is not None:
            self._system.delete(self._path, True)
            self._system = self._path = None


@contextmanager
def staging(inside: str) -> Iterator[ScratchFolder]:
    """Yield a hidden staging folder next to the output and delete it on exit, even on failure."""
    folder = ScratchFolder(inside, ".staging")
    try:
        yield folder
    finally:
        folder.discard()
