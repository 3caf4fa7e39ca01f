"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridepulse.llm.texts import Block, blocks
from ridepulse.session import new_run_folder


#: Bytes of rows handed to Python at a time.  Spark's own limit suits short rows: with
#: whole texts, each task would hold several copies of up to 64 MB.
BATCH_BYTES = "4m"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; the session hands its texts to Python in small batches from then on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own unfinished tasks.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark frees the shuffle files of each query as soon as that has ended.

    This suits queries whose results are stored or collected and that don't run again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def with_plain_names(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns ``c0``, ``c1``, ..., which clash with no others, and the new form of ``names``."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), [f"c{docs.columns.index(name)}" for name in names]


def map_texts(
    docs: DataFrame, text: str, keep: list[str], made: str, work: Callable[[Block], list[np.ndarray]]
) -> DataFrame:
    """The columns ``keep`` of every row, and what ``work`` makes of its text.

    ``work`` gets blocks of neighbouring texts and returns one array for each
    column of the schema ``made``, with a value for each text.
    """
    kept = docs.select(*keep)
    schema = StructType(kept.schema.fields + StructType.fromDDL(made).fields)
    count = len(keep)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = list(zip(*(work(block) for block in blocks(batch.column(count))), strict=True))
            columns = [*batch.columns[:count], *(pa.array(np.concatenate(part)) for part in parts)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)
