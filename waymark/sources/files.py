"""File operations for publishing output on any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        hadoop_path = self._hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @cached_property
    def _raw_fs(self):
        """The raw file system, which bypasses the checksum files that Hadoop writes alongside local files."""
        is_checksum_fs = is_instance_of(
            self._spark.sparkContext._gateway,
            self._fs,
            self._hadoop.fs.ChecksumFileSystem,
        )
        return self._fs.getRawFileSystem() if is_checksum_fs else self._fs

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """List the names of this folder's entries."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in this folder, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path)
        }

    def mounted_path(self) -> str | None:
        """Return the OS path if this is on a local or mounted file system, otherwise ``None``."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
        with closing(self._raw_fs.open(self._path)) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def read_ends(self, limit: int) -> tuple[bytes, bytes]:
        """Read the first and last ``limit`` bytes of the file."""
        with closing(self._raw_fs.open(self._path)) as stream:
            stream.seek(max(0, self._fs.getFileStatus(self._path).getLen() - limit))
            return self.read_bytes(limit), bytes(stream.readNBytes(limit))

    def publish_bytes(self, content: bytes) -> None:
        """Atomically replace the contents of this small file."""
        with self.staging() as staging_dir:
            temp_file = staging_dir / "draft"
            with closing(self._raw_fs.create(temp_file._path)) as stream:
                stream.write(content)
            self._take_over(temp_file)

    def joins_in_place(self) -> bool:
        """Return whether the file system can concatenate files by relinking their blocks, as HDFS does."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def publish_parts(self, staging_dir: "SharedPath", part_names: list[str]) -> None:
        """Atomically replace this file with the named part files from ``staging_dir``, concatenated in order.

        No data is copied, so multiple non-empty parts require native concat support (see :meth:`joins_in_place`).
        """
        parts = [part._path for part in (staging_dir / name for name in part_names)]
        parts, merged = [
            part for part in parts if self._fs.getFileStatus(part).getLen() > 0
        ], staging_dir / "whole"
        if len(parts) != 1:
            self._raw_fs.create(merged._path).close()
        elif not self._raw_fs.rename(parts[0], merged._path):
            raise OSError(f"could not publish {self}")
        if len(parts) > 1:
            self._fs.concat(merged._path, self._java_array(self._hadoop.fs.Path, parts))
        self._take_over(merged)

    @contextmanager
    def staging(self) -> Iterator["SharedPath"]:
        """Yield a hidden :meth:`temporary_sibling` for staging this file. File system errors raise ``OSError``."""
        try:
            with self.temporary_sibling(".staging") as staging_dir:
                yield staging_dir
        except Py4JJavaError as error:
            raise OSError(f"could not publish {self}") from error

    @contextmanager
    def temporary_sibling(self, prefix: str) -> Iterator["SharedPath"]:
        """Yield a new temporary folder next to this path and delete it on exit."""
        temp_dir = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/{prefix}-{uuid4().hex}"
        )
        temp_dir._create()
        try:
            yield temp_dir
        finally:
            temp_dir.remove_own()

    def application_folder(self, prefix: str) -> "SharedPath":
        """Create a subfolder that is deleted when the application exits."""
        app_dir = self / f"{prefix}-{uuid4().hex}"
        app_dir._create()
        self._fs.deleteOnExit(app_dir._path)
        return app_dir

    def remove_own(self) -> None:
        """Recursively delete a uniquely named folder created by this run. Never use on a caller-supplied path."""
        self._fs.delete(self._path, True)

    def _create(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def _take_over(self, temp_file: "SharedPath") -> None:
        if self._fs.isDirectory(self._path):
            raise IsADirectoryError(f"could not publish {self}: it is a folder")
        if not self._fs.rename(temp_file._path, self._path):
            # A plain HDFS rename fails if the target exists; FileContext.rename overwrites it atomically or raises.
            option = self._hadoop.fs.Options.Rename
            context = self._hadoop.fs.FileContext.getFileContext(
                self._path.toUri(), self._fs.getConf()
            )
            context.rename(
                temp_file._path,
                self._path,
                self._java_array(option, [option.OVERWRITE]),
            )

    def _java_array(self, element_class, values: list):
        array = self._spark.sparkContext._gateway.new_array(element_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array
