"""Tables that cut long plans, written to the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows of a few numbers that may be sent to every executor: under 100 MB.
MOST_BROADCAST_ROWS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or by the context's checkpoint setting.

    A local session without either gets a temporary folder; on a cluster that would be
    one machine's own disk, so there the setting is required.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-stages-"))
        named = spark.sparkContext.getCheckpointDir()
    return named.rstrip("/")


def staged(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once as a new Parquet table in the shared folder and read it back.

    Later steps read the files instead of recomputing the plan, also after executors are lost.
    ``batch_rows`` sets how many rows go to a Python worker at once while this table is written,
    for rows so long that the session's usual number of them takes much memory.
    """
    return _written(df, f"{shared_folder(df.sparkSession)}/llm-stages/{uuid.uuid4().hex}", batch_rows)


def _written(df: DataFrame, path: str, batch_rows: int | None) -> DataFrame:
    conf = df.sparkSession.conf
    usual = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, str(batch_rows or usual))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one computation in the shared folder, removed once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/llm-stages/{uuid.uuid4().hex}"
        self._tables: list[str] = []

    def write(self, df: DataFrame, batch_rows: int | None = None) -> DataFrame:
        """As ``staged``, for a table that ``drop`` may remove later."""
        path = f"{self._folder}/{len(self._tables)}-{uuid.uuid4().hex}"
        self._tables.append(path)
        return _written(df, path, batch_rows)

    def drop(self, keep: int = 0) -> None:
        """Remove the tables written so far, apart from the last ``keep``."""
        done, self._tables = self._tables[:len(self._tables) - keep], self._tables[len(self._tables) - keep:]
        for path in done:
            place = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(place, True)


def small_side(df: DataFrame, most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """``df`` for a join with far wider rows: sent to every executor if counted small enough.

    Beyond ``most`` rows it is left as it is, and the join shuffles both sides. ``df`` should be a
    written table, as it is counted first, and hold only a few numbers a row.
    """
    return F.broadcast(df) if df.count() <= most else df
