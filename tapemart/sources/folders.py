"""Write-once folders, the unit of storage for all job output.

Plain Parquet has no transactions, so nothing is modified in place. Each write attempt goes to its own
folder, which is committed only once it contains Spark's ``_SUCCESS`` marker. An interrupted job
therefore exposes no partial output to readers, and a rerun can tell exactly which writes completed.
Folders are never renamed or deleted.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapemart.session import make_unique_name

SUCCESS_MARKER = "_SUCCESS"

# Each refresh writes a new version alongside the previous one, so use a high-ratio codec.
COMPRESSION = "zstd"

_REVISION_SEPARATOR = "-revision-"
_GLOB_CHARACTERS = "*?[]{}\\"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by the catalog."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, on any file system that Spark can read."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options. Double columns skip dictionary encoding due to their high cardinality."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return {
        "compression": COMPRESSION,
        "parquet.size.statistics.enabled": "false",
        **encoding_options,
    }


def write_parquet(df: DataFrame, folder: str, partition_by: Iterable[str] = ()) -> None:
    """Write ``df`` to a folder, followed by a ``_SUCCESS`` marker even if the cluster disables markers."""
    writer = df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**get_parquet_options(df)).partitionBy(*partition_by).parquet(folder)


def read_parquet(spark: SparkSession, folders: Iterable[str], schema: str) -> DataFrame:
    """Read Parquet folders with an explicit schema, returning an empty DataFrame if none are given."""
    folders = list(folders)
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _parse_commit_label(folder: str) -> str:
    return basename(folder).rpartition("_")[0]


def revision(folder: str) -> int:
    """Return the revision number of ``folder``: how many commits with the same label it supersedes."""
    number, separator, _ = (
        basename(folder).rpartition("_")[2].partition(_REVISION_SEPARATOR)
    )
    return int(number) if separator else 0


@dataclass(frozen=True)
class CommitLog:
    """Tracks the committed writes under a path. Each has a label and is stored in ``<label>_<attempt>``."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if any(character in self.path for character in _GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {self.path} as a pattern; avoid the characters {_GLOB_CHARACTERS}"
            )

    def folders(self) -> dict[str, str]:
        """Map each committed label to the folder of its latest revision."""
        committed = [
            marker.removesuffix(f"/{SUCCESS_MARKER}")
            for marker in list_paths(self.spark, f"{self.path}/*/{SUCCESS_MARKER}")
        ]
        return {
            _parse_commit_label(folder): folder
            for folder in sorted(committed, key=revision)
        }

    def attempts(self) -> list[tuple[str, str]]:
        """Return the label and folder of every write attempt, committed or not."""
        return [
            (_parse_commit_label(folder), folder)
            for folder in list_paths(self.spark, f"{self.path}/*_*")
        ]

    def steps(self, through: int | None = None) -> dict[int, str]:
        """Map numeric labels to their folders in ascending order, up to and including ``through``."""
        sorted_steps = sorted(
            (int(label), folder) for label, folder in self.folders().items()
        )
        return {
            step: folder
            for step, folder in sorted_steps
            if through is None or step <= through
        }

    def new_folder(self, label: str | int) -> str:
        """Return a unique path for a new attempt to write ``label``."""
        return f"{self.path}/{make_unique_name(str(label))}"

    def revised_folder(self, folder: str) -> str:
        """Return a unique path for the next revision of the committed write in ``folder``."""
        prefix, _, attempt_id = self.new_folder(_parse_commit_label(folder)).rpartition(
            "_"
        )
        return f"{prefix}_{revision(folder) + 1}{_REVISION_SEPARATOR}{attempt_id}"

    def commit(self, folder: str) -> None:
        """Commit a folder populated by multiple writes by creating its ``_SUCCESS`` marker."""
        file_system, marker_path = _get_fs_and_path(
            self.spark, f"{folder}/{SUCCESS_MARKER}"
        )
        file_system.create(marker_path).close()
