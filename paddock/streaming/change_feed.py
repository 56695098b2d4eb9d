"""Change streams of warehouse tables.

Loads only append, each into its own ``_load_id`` partition, so a table's
change feed is the stream of its new files: every stored row once, tagged
with the load that added it, all of them inserts.  The file source records
the files it has emitted in its checkpoint, so a restarted stream resumes
where it stopped and never emits a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.entities import GOLD, entity
from paddock.plans.warehouse import LOAD_ID, Warehouse
from paddock.sources.files import write_snapshot

CHANGE_TYPE = "change_type"


def change_feed(wh: Warehouse, layer: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the table's changes: its declared columns,
    ``load_id`` and ``change_type`` (always ``insert``).

    ``max_files_per_trigger`` bounds a micro-batch, so a first run over a
    large table proceeds in several batches instead of one."""
    wh.ensure_table(layer, name)
    ent = entity(name)
    reader = wh.spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.table(wh.table(layer, ent))
    return stream.select(*ent.columns, F.col(LOAD_ID).alias("load_id"),
                         F.lit("insert").alias(CHANGE_TYPE))


def run_change_feed(wh: Warehouse, layer: str, name: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every change not yet emitted into the Parquet folder
    ``sink`` and stops (available-now trigger).  Reruns with the same
    checkpoint continue from the last processed file.  Returns the sink's
    contents, read through its commit log."""
    query = (change_feed(wh, layer, name, max_files_per_trigger).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return wh.spark.read.parquet(sink)


def keep_gold_current(wh: Warehouse, name: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends the silver table's new changes to its gold table and then
    overwrites the gold snapshot.

    Every micro-batch writes its own rows, under a key made of the stream and the batch
    (see :meth:`Warehouse.append_changes`).  So gold equals silver whether rows arrived by
    stream or by promotion, and a batch replayed after a failure adds nothing.  Returns
    the gold table.
    """
    ent = entity(name)
    wh.ensure_table(GOLD, ent)
    wh.ensure_table("silver", ent)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            wh.append_changes(name, batch, stream, batch_id)

    changes = change_feed(wh, "silver", name, max_files_per_trigger)
    query = (changes.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    write_snapshot(wh.read(GOLD, ent), wh.snapshot_path(GOLD, ent))
    return wh.read(GOLD, ent)
