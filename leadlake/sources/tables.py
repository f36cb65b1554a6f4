"""Read the raw tables with their declared schemas.

A table ``name`` lives at ``<data_dir>/<name>.parquet``. Reads declare their schema, so a changed file fails loudly.

A job may replace a table: later versions are batches of a folder table beside it, numbered in order, and the latest
complete one is current. Spark marks it complete after its last task, so readers see the old version until then, and a
lost job leaves that in use. Streams read what was delivered, not versions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.schemas import TABLES
from leadlake.sources.store import FolderTable

BATCH_BYTES = 16 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _later_versions(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> FolderTable:
    return FolderTable(spark, f"{data_dir.rstrip('/')}/_versions/{name}", schema)


def version_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Where the versions of a table lie, the current one last."""
    later = _later_versions(spark, data_dir, name)
    return [table_path(data_dir, name), *(later.batch_path(batch) for batch in later.committed_batches())]


def read_table(spark: SparkSession, data_dir: str, name: str, as_stored: bool = False) -> DataFrame:
    """The current version of a table, in its declared columns, or ``as_stored`` in those of its files."""
    reader = spark.read if as_stored else spark.read.schema(TABLES[name])
    return reader.parquet(version_paths(spark, data_dir, name)[-1])


def replace_table(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the current version of a table and read it from there. They may come from the version they replace.

    Versions before it stay, for readers that still have them open, until the caller deletes them.
    """
    later = _later_versions(spark, data_dir, name, rows.schema)
    number = int((later.committed_batches() or ["0"])[-1]) + 1
    later.write_batch(rows, f"{number:09d}")
    return read_table(spark, data_dir, name, as_stored=True)


def read_stream(spark: SparkSession, source_dir: str | Sequence[str], name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``source_dir``, or in several folders as one stream.

    ``<name>.parquet`` and ``<name>-*.parquet`` (later deliveries), files or folders of part files, are picked up as
    they appear; each micro-batch takes at most ``max_files_per_trigger`` new files of a folder, or else
    new files of about ``BATCH_BYTES``, so that a full history does not come as one batch.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    folders = [source_dir] if isinstance(source_dir, str) else source_dir
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true").option(*limit)
    return reduce(DataFrame.unionByName, [reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet") for folder in folders])


def file_paths(rows: DataFrame) -> DataFrame:
    """The files of a table that have rows, a row each with ``file_path``. No column of the table is read.

    A stream that needs few columns for its state gives them along, so that its micro-batch reads the rest from the files.
    """
    return rows.where("_metadata.row_index = 0").select(F.col("_metadata.file_path").alias("file_path"))


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """The rows of table ``name`` in the files of ``file_paths``."""
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(path)) for path in paths]
    return spark.read.schema(TABLES[name]).option("recursiveFileLookup", "true").parquet(*literal)
