"""List and read files on the executors, regardless of file name or size.

Spark's file index skips empty files and names that start with `_` or `.`, and holds the whole
listing on the driver. Using Arrow file systems inside tasks avoids both limitations.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import quote

import pyarrow
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from callhouse import schemas
from callhouse.operators.frames import union_by_name
from callhouse.storage.folders import Folder
from callhouse.storage.scratch import checkpointed

FILES_PER_TASK = 20_000
# Object store latency dominates small-file reads, so each task issues concurrent requests.
MAX_CONCURRENT_REQUESTS = 16

_LISTING_SCHEMA = schemas.struct(
    object_key=schemas.STRING,
    modified_at=schemas.TIMESTAMP_NTZ,
    size_bytes=schemas.LONG,
    is_file=schemas.BOOLEAN,
)


def list_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """List the key, mtime and size of files whose path relative to `root` starts with `prefix`.

    Listing is eager and breadth-first. A missing folder yields no rows.
    """
    uri = _arrow_uri(Folder(spark, root).uri)
    parallelism = spark.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(_LISTING_SCHEMA)

    def list_folders(
        batches: Iterable[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        for folder in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            path = f"{root_path}/{folder}".rstrip("/")
            if fs.get_file_info(path).type != FileType.Directory:
                continue
            entries = (
                (key, (entry.mtime_ns or 0) // 1000, entry.size, entry.is_file)
                for entry in fs.get_file_info(FileSelector(path))
                if (key := posixpath.join(folder, entry.base_name)).startswith(prefix)
                or (not entry.is_file and prefix.startswith(f"{key}/"))
            )
            for chunk in batched(entries, FILES_PER_TASK):
                yield pyarrow.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # Start the traversal at the root so that a prefix cannot escape it.
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("object_key"))
    levels, num_folders = [], 1
    while num_folders:
        levels.append(checkpointed(folders.mapInArrow(list_folders, _LISTING_SCHEMA)))
        folders = levels[-1].where("NOT is_file")
        if (num_folders := folders.count()) > 1:
            folders = folders.repartition(min(num_folders, parallelism), "object_key")
    return union_by_name(*levels).where("is_file").drop("is_file")


def with_payloads(files: DataFrame, root: str) -> DataFrame:
    """Add each file's bytes as `payload`. Files are opened only if needed, after key filters."""
    spark = files.sparkSession
    num_files = files.count()
    uri = _arrow_uri(Folder(spark, root).uri)

    def fetch(keys: pyarrow.Array) -> pyarrow.Array:
        fs, root_path = FileSystem.from_uri(uri)

        def read_file(key: str) -> bytes:
            with fs.open_input_stream(f"{root_path}/{key}", compression=None) as file:
                return file.read()

        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            return pyarrow.array(
                pool.map(read_file, keys.to_pylist()), pyarrow.binary()
            )

    num_partitions = max(
        min(num_files, spark.sparkContext.defaultParallelism),
        num_files // FILES_PER_TASK,
        1,
    )
    payload = F.arrow_udf(fetch, schemas.BINARY)("object_key")
    return files.repartition(num_partitions, "object_key").withColumn(
        "payload", payload
    )


def _arrow_uri(hadoop_uri: str) -> str:
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", hadoop_uri
    ).groups("")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
