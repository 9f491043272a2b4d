"""Replay a stored table through a streaming job, to backfill a live table or to test the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mailtally.functions.clock import seconds_since_reference
from mailtally.sources.files import Location
from mailtally.sources.tables import stream_table
from mailtally.streaming.live import LiveTable


def replay(
    df: DataFrame,
    table_name: str,
    sink: LiveTable,
    batches: int = 3,
    order_by: str | None = None,
) -> DataFrame:
    """Stream rows of ``table_name`` into a new live table as batches of files, and return the result.

    With ``order_by``, batches are consecutive ranges of that timestamp column; otherwise rows are assigned by hash.
    ``df`` needs only the columns that the job reads. More files can be added to ``<path>/arrivals`` later.
    """
    spark = df.sparkSession
    table_dir = Location(spark, sink.path)
    input_dir = table_dir / "arrivals"
    with table_dir.staging() as staging_dir:
        batched_df = df.withColumn(
            "delivery", _assign_batch_number(df, batches, order_by)
        )
        batched_df.write.partitionBy("delivery").parquet(str(staging_dir))
        batch_numbers = [
            number
            for number in range(batches)
            if (staging_dir / f"delivery={number}").exists()
        ]
        if batch_numbers:
            input_dir.make_folder()
        else:
            df.write.parquet(str(input_dir))

        query = sink.start(stream_table(spark, str(input_dir), table_name))
        try:
            for number in batch_numbers:
                (staging_dir / f"delivery={number}").move_to(
                    input_dir / f"replay-{number}"
                )
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    return sink.read()


def _assign_batch_number(df: DataFrame, batches: int, order_by: str | None) -> Column:
    if order_by is None:
        return pmod(xxhash64(df.columns[0]), lit(batches))
    seconds = seconds_since_reference(col(order_by))
    bounds = df.select(seconds.alias("time")).approxQuantile(
        "time", [n / batches for n in range(1, batches)], 0.01
    )
    return sum(((seconds > bound).cast("int") for bound in bounds), lit(0))
