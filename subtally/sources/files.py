"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystemClient:
    """List folders and manage small metadata files through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._api = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def modified_at(self, path: str) -> int:
        """Return when a file or a folder's listing was last modified, in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def without_scheme(self, path: str) -> str:
        return self._api.Path(path).toUri().getPath()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a hidden temporary file and rename it, so readers never see a partial write.

        Raises ``FileExistsError`` if the file already exists.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._api.Path(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path.toString(), path)

    def move(self, src: str, dst: str, *, replace: bool = False) -> None:
        """Rename a file atomically. Unless ``replace`` is set, ``dst`` must not exist."""
        fs, hadoop_path = self._locate(dst)
        rename_enum = self._api.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._api.FileContext.getFileContext(fs.getUri(), self._settings)
        try:
            context.rename(self._api.Path(src), hadoop_path, options)
        except Py4JJavaError as error:
            if not replace and fs.exists(hadoop_path):
                raise FileExistsError(dst) from error
            raise

    def remove_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._api.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
