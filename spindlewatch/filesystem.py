"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any file system Spark can read.
Tasks have no session and use :class:`TaskFolder` instead.
"""

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

import pyarrow.fs
from pyspark.sql import SparkSession

# Hadoop configuration prefixes for each URI scheme.
_CONFIG_PREFIXES = {
    "s3": ["fs.s3a."],
    "s3a": ["fs.s3a."],
    "gs": ["fs.gs."],
    "abfs": ["fs.azure."],
    "abfss": ["fs.azure."],
    "hdfs": ["dfs."],
    "viewfs": ["dfs.", "fs.viewfs."],
}

# Maps Hadoop S3 configuration keys to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified (absolute, with its scheme), as Spark reports it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_mounted(uri: str) -> bool:
    """Check whether a URI from :func:`qualify_path` is on a local or shared mounted file system."""
    return uri.startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def move_directory(spark: SparkSession, folder: str, to: str) -> None:
    """Move a directory within the same file system. The destination must not exist."""
    fs, source = get_fs_and_path(spark, folder)
    _, target = get_fs_and_path(spark, to)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {folder} to {to}")


def glob_sizes(spark: SparkSession, glob: str, names: str = "*") -> dict[str, int]:
    """Return sizes, keyed by path, of the entries matching ``glob`` whose name matches ``names``.

    Intended for small listings, such as a metadata directory or a few unusual files in a data tree.
    """
    fs, hadoop_path = get_fs_and_path(spark, glob)
    statuses = fs.globStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(names)
    )
    return {status.getPath().toString(): status.getLen() for status in statuses or []}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has published {path}")


@dataclass(frozen=True)
class TaskFolder:
    """A directory URI and the session's settings for its file system, for use inside tasks."""

    uri: str
    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create an instance for ``path`` from the session's Hadoop configuration."""
        uri = qualify_path(spark, path)
        hadoop_conf = _get_hadoop_conf(spark)
        settings = {
            prefix + key: value
            for prefix in _CONFIG_PREFIXES.get(uri.partition(":")[0], ())
            for key, value in hadoop_conf.getPropsWithPrefix(prefix).items()
        }
        return cls(uri, settings)

    def open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return an Arrow file system and the directory's path in it, without a trailing slash."""
        scheme, host, path = re.fullmatch(
            "(?s)([^:]+):(?://([^/]*))?(.*?)/?", self.uri
        ).groups("")
        match scheme:
            case "file":
                return pyarrow.fs.LocalFileSystem(), path
            case "s3" | "s3a":
                return pyarrow.fs.S3FileSystem(**self._s3_options(host)), host + path
            case "gs":
                project = self.settings.get("fs.gs.project.id")
                return pyarrow.fs.GcsFileSystem(project_id=project), host + path
            case "abfs" | "abfss":
                container, _, endpoint = host.partition("@")
                key = self.settings.get(f"fs.azure.account.key.{endpoint}")
                account = endpoint.partition(".")[0]
                return (
                    pyarrow.fs.AzureFileSystem(account, account_key=key),
                    container + path,
                )
        return (
            pyarrow.fs.HadoopFileSystem(
                f"{scheme}://{host}", 0, extra_conf=self.settings
            ),
            path,
        )

    def _s3_options(self, bucket: str) -> dict[str, str]:
        return {
            option: value
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
            for key, option in _S3_OPTIONS.items()
            if (value := self.settings.get(prefix + key))
        }


def _get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers, including session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()
