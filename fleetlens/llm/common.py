"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Words are runs of anything but blanks, tabs, line ends and form feeds.
WORD = r"[^\x20\x09-\x0D]+"


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting the session's Arrow batches to 8 MB: texts are long and workers share little memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; the folder may be any path Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


ARROW = {
    "bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "double": pa.float64(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64()),
}


def map_texts(docs: DataFrame, keep: list[str], fields: dict[str, str], compute: Callable[[list[str | None]], list[Sequence]],
              text: str = "text") -> DataFrame:
    """Columns ``row`` (a struct of the columns ``keep``) and ``fields`` computed from the texts.

    ``compute`` gets the whole texts of an Arrow batch and returns a column of
    values per field. Kept columns pass through untouched, inside a struct, so
    none of their names can clash with a computed one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    inputs = docs.select(row, F.col(f"`{text}`").alias("text"))
    schema = ", ".join([f"row {inputs.schema['row'].dataType.simpleString()}"] + [f"`{k}` {v}" for k, v in fields.items()])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch.column(1).to_pylist())
            arrays = [batch.column(0), *[pa.array(c, ARROW[t]) for c, t in zip(columns, fields.values(), strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", *fields])

    return small_batches(inputs).mapInArrow(step, schema)
