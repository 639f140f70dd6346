"""Columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


#: Rows that are worked on at once, whatever the session's batches hold.
ROWS = 500


def per_batch(make: Callable[[], Callable[..., pa.Array]], returns: str, *columns: Column) -> Column:
    """A column computed batch by batch by the function that `make()` builds.

    `make` runs once per task, so models and caches are built there and not
    per batch. Only the named columns travel to Python; the others wait in
    the JVM."""
    if len(columns) == 1:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            process = make()
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    yield process(batch.slice(at, ROWS))
    else:
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            process = make()
            for batch in batches:
                for at in range(0, len(batch[0]), ROWS):
                    yield process(*(column.slice(at, ROWS) for column in batch))
    # Names of types are looked up when the function is registered, so they
    # must be real objects, not the strings that this module's future import makes.
    one = pa.Array if len(columns) == 1 else tuple[tuple(pa.Array for _ in columns)]
    run.__annotations__ = {"batches": Iterator[one], "return": Iterator[pa.Array]}
    # Spark may repeat a deterministic function for each use of its column.
    return arrow_udf(run, returns).asNondeterministic()(*columns)


def texts_of(batch: pa.Array) -> Iterator[str]:
    """The texts of a batch one at a time; null is the empty text."""
    for value in batch:
        yield value.as_py() or ""


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that `df` doesn't have yet, upper and lower case alike."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
