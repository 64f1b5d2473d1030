"""Add computed columns to a table in one pass over its Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from alpenglow.llm.bitmaps import sliced


def add_columns(rows: DataFrame, shared: object,
                made: list[tuple[str, str, str, Callable[[object, pa.Array], pa.Array]]]) -> DataFrame:
    """Add columns ``(source, target, type, function)``, each possibly built from the one before.

    ``shared`` (of bounded size, such as a vocabulary) is sent to every executor once; a function
    gets it and the source column of up to a thousand rows.  A target replaces a column of its name.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    for _, target, kind, _ in made:
        kinds.pop(target, None)
        kinds[target] = kind
    names = list(kinds)
    sent = rows.sparkSession.sparkContext.broadcast(shared)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            for source, target, _, function in made:
                columns[target] = function(sent.value, columns[source])
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return rows.mapInArrow(convert, ", ".join(f"`{n}` {kind}" for n, kind in kinds.items()))
