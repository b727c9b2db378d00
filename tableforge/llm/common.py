"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.session import work_root

# The characters that separate words everywhere in this package: space and the five ASCII controls 9 to 13.
WHITESPACE = " \t\n\v\f\r"
# Rows per Arrow batch. Texts can be long, so batches are small enough for a Python worker's memory.
TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of whole texts small for the session's Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def per_text(text: Column, schema: str, rows: Callable[[list[str]], list[tuple]]) -> Column:
    """A struct column computed from whole texts; ``rows`` maps a batch of texts to one tuple each. NULL counts as empty."""

    @F.pandas_udf(schema)
    def computed(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in schema.split(", ")]
        return pd.DataFrame(rows([t if isinstance(t, str) else "" for t in texts]), columns=names)

    return computed(text)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, which cuts its lineage."""
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
