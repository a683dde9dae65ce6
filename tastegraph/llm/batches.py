"""Run a Python function over a DataFrame in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

ROWS = 500


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict | None]], schema: pa.Schema) -> DataFrame:
    """Apply a function to slices of at most ROWS rows, without a shuffle.

    ``make`` runs once per task and returns the function, so what is costly to
    build (automata, vocabularies, caches) lives as long as the task.  The
    function gets a RecordBatch and returns columns by name, or None for no rows.
    """

    def run(batches):
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                columns = function(batch.slice(start, ROWS))
                if columns is not None:
                    yield pa.RecordBatch.from_pydict(columns, schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Texts as strings; null becomes an empty text."""
    return [value or "" for value in column.to_pylist()]
