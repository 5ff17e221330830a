"""Running Python over text columns in Arrow batches, and text basics the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

#: Lower-cases A-Z in UTF-8 bytes and leaves every other byte alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Texts handled together are cut off at about this many bytes, to bound memory.
SLICE_BYTES = 4_000_000

#: Rows that Spark hands to Python at once; texts are long, and each batch is held on both sides.
BATCH_ROWS = 1000


def map_columns(df: DataFrame, columns: list[str], work: Callable[[Iterator[list[list]]], Iterator[dict]], out: pa.Schema) -> DataFrame:
    """Apply ``work`` to the named columns of each partition.

    ``work`` gets an iterator of slices, each a list with one Python list per
    column (strings as UTF-8 bytes), and yields dicts of output columns.
    Partitions are independent, so a lost executor costs only its own.  The
    session's Arrow batches are limited to ``BATCH_ROWS`` rows from then on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in work(_slices(batches)):
            yield pa.RecordBatch.from_pydict(made, schema=out)

    settings = df.sparkSession.conf
    if not 0 < int(settings.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        settings.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.select(*columns).mapInArrow(run, from_arrow_schema(out))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        rows = max(1, min(n, n * SLICE_BYTES // max(1, batch.nbytes)))
        for at in range(0, n, rows):
            part = batch.slice(at, rows)
            yield [(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in part.columns]


def judge_texts(text: Column, make: Callable[[], Callable[[bytes | None], object]], out: pa.DataType) -> Column:
    """A column that holds what a function says of each text (UTF-8 bytes, or None).

    ``make`` builds the function once per task.  Used in a filter, this keeps
    all columns of a row without a join.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = make()
        for texts in batches:
            rows = max(1, len(texts) * SLICE_BYTES // max(1, texts.nbytes))
            parts = [texts.slice(at, rows).cast(pa.binary()).to_pylist() for at in range(0, len(texts), rows)]
            yield pa.array([judge(t) for part in parts for t in part], out)

    return F.arrow_udf(run, from_arrow_type(out))(text)
