"""Add columns that Python computes from a text column, whole Arrow batches at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starweave.llm.words import slices

Compute = Callable[[pa.Array], list[pa.Array]]


def with_text_columns(docs: DataFrame, source: str, fields: str, begin: Callable[[], Compute]) -> DataFrame:
    """Add the columns named in the DDL string ``fields``, computed from column ``source``.

    ``begin`` runs once per task and returns the function that turns a slice
    of the column into the new columns. Columns of ``docs`` that share a name
    with a new one are replaced; all others pass through.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = begin()
        for batch in batches:
            for part in slices(batch, source):
                made = compute(part.column(source))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *made], [*names, *new.names])

    return docs.mapInArrow(run, T.StructType([*kept, *new]))
