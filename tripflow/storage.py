"""Tables kept between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripflow.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and work that
    several of them share is done once. The files stay until the checkpoint
    folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
