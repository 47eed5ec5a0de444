"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spreadledger import workspace


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under the shared checkpoint folder and read
    back: computed once, readable by every executor, and with known sizes, so
    that Spark can choose join strategies from them."""
    spark = frame.sparkSession
    folder = workspace.run_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
