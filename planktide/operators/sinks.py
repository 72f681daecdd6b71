"""Writing results: tables published in versions, and lineage cuts in the shared folder.

Results go under a table root taken from the session (see ``table_root``). Every write of a
table gets a folder of its own, ``<root>/<table>/<version>``, and is then noted under
``_current`` as the latest, so a rerun replaces the table without touching files that earlier
results still read. Versions other than the current one can be deleted once no job reads them;
the library never deletes any.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_CONF = "planktide.tables.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def table_root(spark: SparkSession) -> str:
    """Folder results are written to: ``planktide.tables.dir``, else a folder in
    ``spark.checkpoint.dir``, else one in the session's warehouse."""
    root = spark.conf.get(TABLES_CONF, None)
    if root:
        return root.rstrip("/")
    shared = _checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/planktide-tables"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever table was there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name``, make it the current one and return it.

    Versions have folders of their own, so frames returned earlier still read theirs, and a
    write cut short leaves the current version as it was.
    """
    path = f"{table_root(spark)}/{name}/{uuid.uuid4().hex}"
    write_table(df, path, partition_by)
    _switch(spark, name, path)
    written = spark.read.parquet(path)
    # Partition columns come last when read back.
    return written.select(*df.columns) if partition_by else written


def _switch(spark: SparkSession, name: str, path: str) -> None:
    """Note ``path`` as the latest version of table ``name``; notes are only ever added."""
    note = spark.createDataFrame([(path,)], "path string").withColumn("written", F.current_timestamp())
    note.coalesce(1).write.mode("append").parquet(f"{table_root(spark)}/_current/{name}")


def current_path(spark: SparkSession, name: str) -> str:
    """Folder of the current version of a published table."""
    notes = spark.read.parquet(f"{table_root(spark)}/_current/{name}")
    return notes.agg(F.max_by("path", "written")).first()[0]


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table."""
    return spark.read.parquet(current_path(spark, name))


def published(spark: SparkSession, name: str) -> bool:
    """Has table ``name`` been published?"""
    try:
        return not spark.read.parquet(f"{table_root(spark)}/_current/{name}").isEmpty()
    except AnalysisException:
        return False


def cut_lineage(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used for intermediates that several later steps read (each step then reads the
    written table instead of recomputing it) and by iterative plans to keep their
    lineage short. The table survives the loss of the executors that computed it.
    Each call writes a folder of its own under ``<checkpoint dir>/planktide-stages``.
    Without a checkpoint folder on the session, the plan is returned as it is. ``partition_by`` names
    columns by whose values later steps read only a part of the table.
    """
    ck = _checkpoint_dir(df.sparkSession)
    if not ck:
        return df
    path = f"{ck.rstrip('/')}/planktide-stages/{uuid.uuid4().hex}"
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths``: their names, sizes and modification times.

    Computed by Spark over the file listing (file contents are not read), so a table
    of many files costs one small aggregation.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return hashlib.sha1(f"{row['n']}:{row['h']}:{sorted(paths)}".encode()).hexdigest()[:16]


def derived_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """A published table that other jobs read too, built once per application and input version.

    The first call in a Spark application writes ``build()`` as a new version of table ``name``;
    later calls with unchanged inputs (by the fingerprint of their files) read that version
    instead of recomputing or copying it. Changed inputs are built afresh.
    """
    root = table_root(spark)
    tag = hashlib.sha1(f"{spark.sparkContext.applicationId}:{input_fingerprint(spark, inputs)}".encode()).hexdigest()[:16]
    done = f"{root}/_built/{name}-{tag}"
    try:
        # The marker names a finished build; it is written only after that build's table,
        # so a build cut short is never read, and concurrent builds never share a folder.
        found = spark.read.parquet(done).first()
        if found is not None:
            return spark.read.parquet(found["path"])
    except AnalysisException:
        pass
    df = build()
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    write_table(df, path)
    _switch(spark, name, path)
    write_table(spark.createDataFrame([(path,)], "path string"), done)
    return spark.read.parquet(path).select(*df.columns)
