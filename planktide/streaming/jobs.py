"""Streaming versions of two jobs, restartable without loss or double counting.

Both read Parquet files as they arrive in a source folder and keep their progress in
a checkpoint beside their output table, under the session's table root (see
``planktide.operators.sinks``). Neither uses a watermark,
so no row is ever dropped as late.

* Tow phytoplankton running totals: a stateful aggregation per sample and name in
  update mode. Each micro-batch writes only the totals it changed, into its own
  ``batch_id`` partition (a replayed batch overwrites its own partition, so writes are
  idempotent); the current table is the latest version of each key. Now and then all finished
  batches are merged into one table, so a read goes through that and the batches since.
* Zooplankton flat records: the stateless cleaning of ``zoo_other`` appended through
  the file sink, whose commit log makes the output exactly-once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from planktide.functions import text
from planktide.operators.sinks import table_root
from planktide.plans import flat
from planktide.sources import tables as tb


def _locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Output table and checkpoint of a stream, side by side under the session's table root.

    Keeping both under one root means a checkpoint never outlives or predates the
    table it describes. The source path is part of the name, so streams over
    different sources never share progress.
    """
    root = table_root(spark)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{root}/{name}-{tag}", f"{root}/_streams/{name}-{tag}"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_TOTALS_SCHEMA = "sample string, taxon_name string, total double, n_rows long"
_MERGES = "through long, path string"
# Batches after which the totals changed so far are merged into one table.
MERGE_EVERY = 50


def source_glob(root: str, table: str) -> str:
    """Path pattern matching exactly one table, stored as one file or as a folder of files.

    A stream takes a single file only as the match of a pattern, so the last letter is written as one.
    """
    path = tb.table_path(root, table)
    return f"{path[:-1]}[{path[-1]}]"


def tow_phyto_running_totals(stream: DataFrame) -> DataFrame:
    """Streaming totals per sample and trimmed name: sum (0 when all null) and row count."""
    return stream.groupBy(F.col("sample"), text.clean_text("taxon_name").alias("taxon_name")).agg(
        F.coalesce(F.sum("phyto_abundance_m3"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n_rows"))


def start_tow_phyto_totals(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                           merge_every: int = MERGE_EVERY, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the running totals of the count files in ``source``, written to ``table``.

    Every ``merge_every`` batches the totals are merged, see ``merge_totals``. ``files_per_batch`` limits
    how many new files a batch takes; without it a batch takes all that have arrived.
    """
    reader = spark.readStream.schema(tb.SCHEMAS["tow_phyto_counts"])
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if batch_id and batch_id % merge_every == 0:
            merge_totals(batch.sparkSession, table, batch_id - 1)

    w = (tow_phyto_running_totals(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(write_changes))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    # Totals are kept for every key ever seen, so their state belongs on disk. A query takes
    # the setting when it starts; the session gets its own back for other streams.
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK_STORE)
    try:
        return w.start()
    finally:
        spark.conf.set(STATE_STORE, usual)


def merge_totals(spark: SparkSession, table: str, through: int) -> None:
    """Merge the totals changed up to batch ``through`` into one table, which later reads start from.

    The merged table gets a folder of its own and counts only once it is noted as finished, so reads
    and the stream go on meanwhile. Batches up to ``through`` must be finished: a stream runs only its
    latest batch again after a stop. Their folders are not read any more and can be deleted.
    """
    path = f"{table}-merged/{uuid.uuid4().hex}"
    _latest_totals(spark, table, through).write.parquet(path)
    spark.createDataFrame([(through, path)], _MERGES).coalesce(1).write.mode("append").parquet(f"{table}-merges")


def _latest_totals(spark: SparkSession, table: str, through: int | None = None) -> DataFrame:
    """The latest version of every total, from the last merged table and the batches after it."""
    changes = spark.read.parquet(table)
    if through is not None:
        changes = changes.filter(F.col("batch_id") <= through)
    changes = changes.select("sample", "taxon_name", "total", "n_rows", F.col("batch_id").cast("long").alias("batch_id"))
    try:
        last = spark.read.schema(_MERGES).parquet(f"{table}-merges").orderBy(F.desc("through")).first()
    except AnalysisException:
        last = None
    if last:
        merged = spark.read.schema(_TOTALS_SCHEMA).parquet(last["path"])
        changes = changes.filter(F.col("batch_id") > last["through"]).unionByName(merged.withColumn("batch_id", F.lit(last["through"])))
    latest = changes.groupBy("sample", "taxon_name").agg(F.max_by(F.struct("total", "n_rows"), "batch_id").alias("_t"))
    return latest.select("sample", "taxon_name", F.col("_t.total").alias("total"), F.col("_t.n_rows").alias("n_rows"))


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every (sample, name) total written by the streaming job."""
    try:
        return _latest_totals(spark, table)
    except AnalysisException:
        return spark.createDataFrame([], _TOTALS_SCHEMA)


def start_zoo_flat_records(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    stream = spark.readStream.schema(tb.SCHEMAS["zoo_flat"]).parquet(source)
    w = (flat.zoo_other(stream).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(table)


def stream_tow_phyto_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the running-totals stream over the tow phytoplankton counts; return the totals table."""
    source = source_glob(root, "tow_phyto_counts")
    table, ck = _locations(spark, "tow_phyto_totals", source)
    start_tow_phyto_totals(spark, source, table, ck).awaitTermination()
    return current_totals(spark, table)


def stream_zoo_flat_records(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning stream over the zooplankton flat records; return the appended table."""
    source = source_glob(root, "zoo_flat")
    table, ck = _locations(spark, "zoo_flat_records", source)
    start_zoo_flat_records(spark, source, table, ck).awaitTermination()
    columns = flat.zoo_other(tb.read_table(spark, root, "zoo_flat")).columns
    try:
        return spark.read.parquet(table).select(*columns)
    except AnalysisException:
        return flat.zoo_other(spark.createDataFrame([], tb.SCHEMAS["zoo_flat"]))
