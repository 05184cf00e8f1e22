"""Table outputs: every run writes new folders, and readers find the current ones at a fixed path.

Batch outputs: a run writes its tables into folders of their own and then
publishes them together by replacing one small file,
``<root>/current/<name>.json``, which maps each table to its folder.  The
file changes in one step, so readers see the earlier set or the whole new one,
and a run that fails changes nothing.  Earlier folders are left to the
storage's retention rules.

Streamed outputs: each micro-batch appends tables and notes them in a commit
log, an append-only Parquet table of (table, version, path, format); a version
counts only once its row is in the log, which is written after the data.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"
_LOG_SCHEMA = "table string, version string, path string, format string, committed_at timestamp"


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_version(
    df: DataFrame, root: str, table: str, fmt: str = "parquet", version: str | None = None, **options: str
) -> str:
    """Write ``df`` into a new folder of ``table`` under ``root``; return its path."""
    path = f"{root.rstrip('/')}/{table}/version-{version or new_version()}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def publish(spark: SparkSession, root: str, name: str, paths: dict[str, str]) -> None:
    """Make these folders the current ones of ``name``, all in one step."""
    target = _pointer(root, name)
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    fs = jvm.org.apache.hadoop.fs
    written = fs.Path(f"{target}.{uuid.uuid4().hex}")
    out = written.getFileSystem(conf).create(written)
    out.write(json.dumps(paths, indent=1, ensure_ascii=False).encode())
    out.close()
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(written.toUri(), conf).rename(written, fs.Path(target), replace)


def published(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The current folder of each table of ``name``; empty if nothing was published yet."""
    try:
        return json.loads(spark.read.text(_pointer(root, name), wholetext=True).first()[0])
    except AnalysisException:
        return {}


def _pointer(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/current/{name}.json"


def replace_table(df: DataFrame, root: str, table: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as the current content of ``table``; return its folder."""
    path = write_version(df, root, table, fmt, **options)
    publish(df.sparkSession, root, table, {table: path})
    return path


def commit_table(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as a new version of ``table`` and note it in the commit log; return its path."""
    version = new_version()
    path = write_version(df, root, table, version=version)
    spark = df.sparkSession
    row = [(table, version, path, "parquet", datetime.now(timezone.utc).replace(tzinfo=None))]
    # Each commit record is its own folder, so concurrent writers never share
    # a staging directory.
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/{COMMIT_LOG}/{version}-{uuid.uuid4().hex[:8]}"
    )
    return path


def _read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMIT_LOG}/*")


def committed_tables(spark: SparkSession, root: str, prefix: str) -> list[tuple[str, str]]:
    """(table, latest path) for every committed table whose name starts with ``prefix``.

    This reads only the commit log, one row per table; it is metadata, not data.
    """
    try:
        log = _read_log(spark, root)
    except AnalysisException:
        return []
    latest = (
        log.where(F.col("table").startswith(prefix))
        .groupBy("table")
        .agg(F.max_by("path", "version").alias("path"))
        .orderBy("table")
        .collect()
    )
    return [(r["table"], r["path"]) for r in latest]
