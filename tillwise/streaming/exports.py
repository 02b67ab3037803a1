"""Streaming ingestion of till exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.numeric import sum_or_zero
from tillwise.plans.ingestion import LineStore
from tillwise.schema import INVOICE_FILES_SCHEMA
from tillwise.streaming.job import StreamJob


class ExportLoad(StreamJob):
    """Ingests a stream of files into a ``LineStore``, whose file registry makes replays idempotent."""

    input_schema = INVOICE_FILES_SCHEMA
    id_column = "file_id"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = LineStore(spark, root)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.load(batch_df)
        )

    def compact(self) -> None:
        self.store.compact()

    def expire(self) -> list[str]:
        return self.store.expire()

    def result(self) -> DataFrame:
        """Return the line count, net units and date range for each file with loaded lines."""
        lines_by_file = self.store.lines().groupBy("file_id")
        return lines_by_file.agg(
            F.count("*").alias("line_count"),
            sum_or_zero("quantity").alias("units"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
