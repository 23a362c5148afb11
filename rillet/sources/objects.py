"""Writing one JSON object per key to shared storage.

Tasks write their objects to a staging folder beside the final ones, on whatever storage the root's address
names (local or mounted folders, HDFS, S3, GCS).  Only when all tasks have succeeded do the objects move to
their final names, and never over one that exists.  A failed task or job leaves nothing behind.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

MOVES_AT_ONCE = 16


def safe_file_key(key: str) -> str:
    """A file name for a landing key that stays inside the root and is never hidden."""
    quoted = urllib.parse.quote(key, safe="")
    if quoted.startswith((".", "_")):
        quoted = "%" + format(ord(quoted[0]), "02X") + quoted[1:]
    return quoted


def open_storage(address: str) -> tuple[FileSystem, str]:
    """The file system an address names, and the path on it; ``file:/x`` counts like ``/x``."""
    return FileSystem.from_uri(address.removeprefix("file:") if address.startswith("file:/") else address)


@dataclass
class Staged(WriterCommitMessage):
    """The folder one task wrote its objects to."""

    folder: str


class ObjectWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator) -> Staged:
        storage, root = open_storage(self.root)
        folder = f"{root}/{self.staging}/{TaskContext.get().taskAttemptId()}"
        storage.create_dir(folder, recursive=True)
        for row in iterator:
            with storage.open_output_stream(f"{folder}/{safe_file_key(row['key'])}.json") as out:
                out.write(row["record"].encode() + b"\n")
        return Staged(folder)

    def commit(self, messages: list) -> None:
        storage, root = open_storage(self.root)

        def publish(file) -> None:
            final = f"{root}/{file.base_name}"
            if storage.get_file_info(final).type == FileType.NotFound:
                storage.move(file.path, final)

        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            # One folder after the other, so that a key staged twice is moved once.
            for message in filter(None, messages):
                list(pool.map(publish, storage.get_file_info(FileSelector(message.folder))))
        self.abort(messages)

    def abort(self, messages: list) -> None:
        """Remove this run's staging folder."""
        storage, root = open_storage(self.root)
        if storage.get_file_info(f"{root}/{self.staging}").type == FileType.Directory:
            storage.delete_dir(f"{root}/{self.staging}")


class KeyedObjects(DataSource):
    """``df.write.format("keyed_objects").mode("append").save(root)`` for rows of ``key`` and ``record``."""

    @classmethod
    def name(cls) -> str:
        return "keyed_objects"

    def writer(self, schema, overwrite: bool) -> ObjectWriter:
        if overwrite:
            raise ValueError("stored objects are never overwritten; use mode('append')")
        return ObjectWriter(self.options["path"])


def write_objects(records: DataFrame, root: str) -> None:
    """Write each ``(key, record)`` as its own ``<key>.json`` under ``root``.

    An existing object is never overwritten.  Keys are percent-encoded so that no name escapes the root or
    starts hidden.  Meant for modest key counts, since every object is moved once by the driver: the table
    layout is the scalable default.
    """
    records.sparkSession.dataSource.register(KeyedObjects)
    records.select("key", "record").write.format("keyed_objects").mode("append").save(root)
