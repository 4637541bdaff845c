"""Ledger ingest as files land: each file parsed exactly once, rejects quarantined.

A file seen again under the same name is dropped by a dedupe on file_name
(state holds one short key per file). Each micro-batch writes its sales and
its rejected records into its own batch partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.ledger import parse_ledger
from tessera.session import folder_key, job_folder
from tessera.streaming.common import read_batches, read_table_stream, run_available

SALES_SCHEMA = ("file_name string, record_no int, customer string, price decimal(18,2), "
                "colours array<string>, sale_date date")


def _sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sales, rejects = parse_ledger(batch)
        sales.write.mode("overwrite").parquet(f"{target}/sales/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{target}/rejects/batch_id={batch_id}")
        batch.unpersist()
    return write


def stream_ledger_ingest(spark: SparkSession, tables_dir: str, target: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the ledger stream over the available files; return all parsed sales."""
    files = read_table_stream(spark, tables_dir, "ledger_files", files_per_batch)
    once = files.dropDuplicates(["file_name"])
    run_available(once.writeStream.foreachBatch(_sink(target)), f"{target}/checkpoint")
    return read_batches(spark, f"{target}/sales", SALES_SCHEMA).drop("batch_id")


def stream_ledger_ingest_job(spark, tables_dir):
    target = job_folder(spark, "stream_ledger_ingest", folder_key(tables_dir))
    return stream_ledger_ingest(spark, tables_dir, target)
