"""Typed landing tables and raw landing lines of a folder as one landing input."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis
from sensorlake.operators.columns import normalise_customer_instants, union_batches
from sensorlake.sources import raw_lines
from sensorlake.sources.tables import Landing


class AllDeliveries(Landing):
    """Every row of the landing tables and every good landing line, repeats kept.

    Instants are in milliseconds.  They are converted here, once, since typed
    lines have converted instants and table rows don't.
    """

    converted: ClassVar[bool] = True

    @property
    def customers(self) -> DataFrame:
        table = normalise_customer_instants(self.table("customer_landing"))
        return union_batches([table, raw_lines.customer_lines_typed(self.spark, self.lines).drop("line_id")])

    @property
    def accelerometer(self) -> DataFrame:
        table = self.table("accelerometer_landing").withColumn("timestamp", epoch_millis(F.col("timestamp")))
        return union_batches([table, raw_lines.accelerometer_lines_typed(self.spark, self.lines).drop("line_id")])

    @property
    def steps(self) -> DataFrame:
        table = self.table("step_trainer_landing").withColumn(
            "sensorReadingTime", epoch_millis(F.col("sensorReadingTime")))
        return union_batches([table, raw_lines.step_lines_typed(self.spark, self.lines).drop("line_id")])
