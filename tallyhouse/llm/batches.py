"""Apply vectorized functions to a column in chunks that fit in worker memory."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.columns import columns_except

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 18
CHUNK_ROWS = 1 << 12
# Texts larger than this are processed in windows, and the partial results are merged.
WINDOW_BYTES = 1 << 20

_WORD_EDGE = re.compile(rb"(?<=[\t-\r ])|\Z")
_CHARACTER_EDGE = re.compile(rb"(?=[^\x80-\xbf])|\Z")


def iter_chunk_slices(
    values: pa.Array, size: int = CHUNK_SIZE, rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``rows`` rows and ``size`` bytes (strings) or elements (lists).

    Values are never split: a value larger than ``size`` gets its own chunk.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def is_long_text(texts: pa.Array) -> bool:
    """Return whether the chunk is a single text long enough to require ``windows``."""
    return len(texts) == 1 and (pc.binary_length(texts)[0].as_py() or 0) > WINDOW_BYTES


def windows(texts: pa.Array, whole_words: bool = False) -> Iterator[bytes]:
    """Split a single-text chunk into consecutive windows, breaking after ASCII whitespace.

    A word that fills an entire window is split at a character boundary unless ``whole_words``
    is set.
    """
    data, start = memoryview(texts[0].as_buffer()), 0
    while start < len(data):
        target_stop = min(start + WINDOW_BYTES, len(data))
        search_limit = len(data) if whole_words else target_stop + WINDOW_BYTES
        stop = _WORD_EDGE.search(data, target_stop, search_limit).start()
        if not whole_words:
            stop = _CHARACTER_EDGE.search(data, stop, stop + 3).start()
        yield bytes(data[start:stop])
        start = stop


def single_text_array(text: bytes) -> pa.Array:
    return pa.array([text], pa.large_binary())


def add_computed_columns(
    rows: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each chunk of ``source``.

    Only ``source`` is serialized to Python. Existing columns with the same names are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, size):
                outputs = zip(compute_fn(batch[chunk]), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # The generator blocks pushdown of downstream filters, which would evaluate the UDF again.
    return rows.select(
        *columns_except(rows, output_schema.names), inline(array(compute_udf(source)))
    )
