"""Tables that an operator writes once and reads more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cumulus.session import shared_root


def stored(frame: DataFrame) -> DataFrame:
    """The rows, written to a new folder below the shared checkpoint folder and read from there.

    A lost executor then costs no more than the tasks that read the table.
    """
    spark = frame.sparkSession
    folder = f"{shared_root(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
