"""A Spark data sink that writes each row as one whole file under a name of its own.

    spark.dataSource.register(NamedFiles)
    rows.select("name", "body").write.format("named_files").mode("append").save(folder)

Spark's own writers choose their file names and add line ends. Here ``name`` is a
path below the target folder and ``body`` (string or binary) becomes exactly the
file's content; strings are written as UTF-8.

Tasks write into a staging folder whose name starts with an underscore, which
Spark's readers skip. When all tasks are done, the commit step moves the files to
their names. So no file is ever there half written, and a job that fails leaves
none. A file that already has the name is replaced. The commit is quickest where each
new folder is written by one task: then it moves folders, not files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

MOVES_AT_ONCE = 32
# File systems that rename a folder in one step, as object stores don't.
MOVES_FOLDERS = ("local", "hdfs")


def open_folder(folder: str):
    """The file system of ``folder`` (a path or URI) and the folder's path on it."""
    from pyarrow.fs import FileSystem

    if folder.startswith("file:"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    return FileSystem.from_uri(folder)


@dataclass
class Staged(WriterCommitMessage):
    folder: str


class NamedFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.staging = f"{self.folder}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator) -> Staged:
        own = f"{self.staging}/{uuid.uuid4().hex}"
        files, root = open_folder(own)
        files.create_dir(root, recursive=True)
        made = {""}
        for batch in iterator:
            for name, body in zip(batch.column("name"), batch.column("body")):
                name, body = name.as_py(), body.as_py()
                if not name or body is None or any(part in ("", ".", "..") for part in name.split("/")):
                    raise ValueError(f"a file needs a body and a plain relative name, not {name!r}")
                parent = name.rpartition("/")[0]
                if parent not in made:
                    files.create_dir(f"{root}/{parent}", recursive=True)
                    made.add(parent)
                with files.open_output_stream(f"{root}/{name}") as out:
                    out.write(body.encode() if isinstance(body, str) else body)
        return Staged(own)

    def commit(self, messages: list[Staged | None]) -> None:
        files, target = open_folder(self.folder)
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            for message in filter(None, messages):
                self._settle(files, pool, open_folder(message.folder)[1], target)
        self._clear(files)

    def _settle(self, files, pool: ThreadPoolExecutor, staged: str, target: str) -> None:
        """Move what is in ``staged`` into ``target``, one folder at a time.

        A folder that ``target`` lacks moves whole where the file system can do that.
        """
        from pyarrow.fs import FileSelector, FileType

        moves = []
        for entry in files.get_file_info(FileSelector(staged)):
            goal = f"{target}/{entry.base_name}"
            if entry.type == FileType.Directory:
                if files.type_name not in MOVES_FOLDERS or files.get_file_info(goal).type != FileType.NotFound:
                    files.create_dir(goal, recursive=True)
                    self._settle(files, pool, entry.path, goal)
                    continue
            moves.append((entry.path, goal))
        list(pool.map(lambda move: files.move(*move), moves))

    def abort(self, messages: list[Staged | None]) -> None:
        self._clear(open_folder(self.folder)[0])

    def _clear(self, files) -> None:
        from pyarrow.fs import FileType

        _, staging = open_folder(self.staging)
        if files.get_file_info(staging).type != FileType.NotFound:
            files.delete_dir(staging)


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def schema(self) -> str:
        return "name string, body binary"

    def writer(self, schema, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options["path"])


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write the rows of ``files`` (name, body) as files below ``folder``."""
    import fuelstar.sources.named_files as module

    # The writer travels by value, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(module)
    files.sparkSession.dataSource.register(module.NamedFiles)
    rows = files.select("name", files["body"].cast("binary").alias("body"))
    rows.write.format("named_files").mode("append").save(folder)
