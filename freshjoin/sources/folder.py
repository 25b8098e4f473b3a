"""Path operations on any Spark-supported file system, using the session's Hadoop client."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshjoin.errors import AlreadyExistsError, ConfigurationError

ATOMIC_SCHEMES_SETTING = "spark.freshjoin.atomicRenameSchemes"
DEFAULT_ATOMIC_SCHEMES = "file,hdfs,viewfs,webhdfs,swebhdfs"
# Spark's default codec barely compresses random text such as UUIDs; zstd halves its size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Folder:
    """A path such as ``/data/view``, ``hdfs://...`` or ``s3a://...``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        if "file_system" in vars(self):
            child.file_system = self.file_system
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self.qualified.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, for comparing locations."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @cached_property
    def hadoop_path(self):
        """The location as a Hadoop ``Path``."""
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def renames_atomically(self) -> bool:
        """Whether the file system is known to support atomic directory renames."""
        schemes = self.spark.conf.get(
            ATOMIC_SCHEMES_SETTING, DEFAULT_ATOMIC_SCHEMES
        ).split(",")
        uri = self.path if re.match(r"[A-Za-z][\w+.-]*:", self.path) else self.qualified
        return uri.partition(":")[0] in schemes

    def require_atomic_renames(self) -> None:
        """Raise unless renames are atomic, since an interruption could expose a partial version."""
        if not self.renames_atomically:
            raise ConfigurationError(
                f"{self} may not rename folders atomically, which sources and views need; "
                f"if it does, add its scheme to {ATOMIC_SCHEMES_SETTING}"
            )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self.file_system.isFile(self.hadoop_path)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding dot-prefixed entries."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Serialize as {path,path} in the JVM, so that a long listing takes a single Py4J call.
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{listing[1:-1]}".split(f",{self.qualified}/")[1:]
        return sorted(name for name in names if not name.startswith("."))

    def partitions(self, column: str) -> set[int]:
        """Return the values of an integer partition column, parsed from subdirectory names."""
        name_parts = (name.partition("=") for name in self.names())
        return {int(value) for name, _, value in name_parts if name == column}

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        if not self.exists():
            return 0
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the path as Parquet. Passing a schema avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.pattern)

    def stream(
        self, schema: StructType, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the path as a Parquet stream that processes each file once."""
        # By default Spark skips files a week older than the newest, which would drop late data.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not self.is_file():
            return reader.option("basePath", self.path).parquet(self.pattern)
        # The file stream source requires a directory or glob, so wrap a single file in a glob.
        parent, separator, name = self.pattern.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this directory."""
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file at this path, overwriting any existing file."""
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file in this directory, raising if it already exists."""
        temp_file = self / unique_name(f".{name}")
        temp_file.write_text(text)
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise AlreadyExistsError(f"{target} was written by another job")

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)


def unique_name(prefix: str) -> str:
    """Generate a unique directory or table name with the given prefix."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"
