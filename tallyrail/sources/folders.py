"""Hadoop file system utilities and a directory-based commit log."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A directory's state as two numbers: the latest file modification time and a digest of its file listing.
FileWatermark = list[int]


class Location:
    """A file or directory path, with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        # Use the fully qualified name to avoid a failed class lookup at each package level.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def time_and_size(self) -> list[int]:
        status = self._fs.getFileStatus(self._path)
        return [1000 * status.getModificationTime(), status.getLen()]

    def rename_to(self, target: Location) -> bool:
        return self._fs.rename(self._path, target._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def read_json(self) -> dict:
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, document: dict) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(json.dumps(document, indent=1).encode())


class CommitLog:
    """A log of directories ``commit=0``, ``commit=1``, ..., each with JSON metadata and optional data.

    A commit is written to a hidden directory and then renamed, so readers never see a partial
    commit and only one writer can claim each version. This requires atomic renames, as
    Structured Streaming checkpoints do.
    """

    _DOCUMENT = "_commit.json"

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root
        self._known = -1

    def folder(self, version: int) -> str:
        return f"{self.root}/commit={version}"

    def hidden_folder(self) -> str:
        """Return a unique path, ignored by Spark's readers, for writing data before :meth:`commit`."""
        return f"{self.root}/_pending-{uuid.uuid4().hex}"

    def last(self) -> int:
        """Return the latest version, or -1 if there is none; uses exponential search to avoid a directory listing."""
        version, step = self._known, 1
        while step:
            if Location(self._spark, self.folder(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def read(self, version: int) -> dict:
        return Location(
            self._spark, f"{self.folder(version)}/{self._DOCUMENT}"
        ).read_json()

    def commit(
        self, version: int, metadata: dict, pending_dir: str | None = None
    ) -> bool:
        """Atomically commit a pending directory as ``version``; return False if another writer committed it first."""
        pending_dir = pending_dir or self.hidden_folder()
        Location(self._spark, f"{pending_dir}/{self._DOCUMENT}").write_json(
            {**metadata, "written_as": pending_dir}
        )
        source = Location(self._spark, pending_dir)
        target = Location(self._spark, self.folder(version))
        if not target.exists():
            source.rename_to(target)
        if self.read(version)["written_as"] == pending_dir:
            return True
        if not source.exists():
            # A rename that loses a race reports success but nests the source inside the existing commit directory.
            Location(
                self._spark, f"{self.folder(version)}/{pending_dir.rpartition('/')[2]}"
            ).rename_to(source)
        return False


def check_file_watermark(
    spark: SparkSession, path: str, prev_watermark: FileWatermark | None
) -> tuple[FileWatermark, bool]:
    """Return a directory's current watermark and whether the files covered by ``prev_watermark`` are unchanged.

    If so, all other files are :func:`newer_than` that watermark. The digest detects files that were
    modified, deleted or added with an old timestamp. Only file metadata is read. A single-file
    table can only change as a whole.
    """
    if (location := Location(spark, path)).is_file():
        return location.time_and_size(), location.time_and_size() == prev_watermark
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    files_df = files_df.selectExpr(
        "unix_micros(modificationTime) AS written",
        "xxhash64(path, length, written) AS digest",
    )
    prev_mtime, prev_digest = prev_watermark or (0, None)
    *watermark, recomputed_digest = files_df.selectExpr(
        "coalesce(max(written), 0)",
        "coalesce(bit_xor(digest), 0)",
        f"coalesce(bit_xor(digest) FILTER (WHERE written <= {prev_mtime}), 0)",
    ).first()
    return watermark, recomputed_digest == prev_digest


def newer_than(watermark: FileWatermark) -> Column:
    """Return a predicate for rows in files modified after the watermark; Spark prunes other files without opening them."""
    return F.unix_micros("_metadata.file_modification_time") > watermark[0]


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes: int, recursive: bool = False
) -> DataFrame:
    """Stream a Parquet file or growing directory from the beginning, in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, recursiveFileLookup=recursive
    )
    # By default, the file source silently skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so match the file with a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return reader.parquet(path)
