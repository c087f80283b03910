"""Split JSON bodies into independently parseable chunks by processing byte ranges in parallel.

A range's starting parser state (inside a string or not, and nesting depth) depends on earlier
ranges. Each range is therefore first summarized by its effect on that state, for both string
states. A prefix scan over the summaries gives each range's actual starting state (Stehle and
Jacobsen, "ParPaRaw", 2020), so it can be split at top-level containers and between their entries.
A "run" is a sequence of consecutive entries, and an "outline" is the body with the contents of
those containers removed. A body is well formed if and only if its outline and all its runs are.

A ranges DataFrame has the columns ``response`` (a body identifier of any type), ``start`` and
``data``. No range starts right after a backslash, so no escaped character is separated from it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.session import register_pickle_by_value
from tallyhouse.workspace import materialize

register_pickle_by_value(__name__)

RANGE_BYTES = 1 << 22

_RANGES_PER_TASK = 8
_LOOKAHEAD_BYTES = 256
_BRACKET_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}
_DEPTH_DELTA_BY_BYTE = np.array(
    [_BRACKET_DEPTH_DELTAS.get(chr(byte), 0) for byte in range(256)], np.int8
)
# Nesting depth of the entries in an array or object directly under the root object.
_ENTRY_DEPTH = 2


def split_bodies_into_ranges(
    bodies: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split (``response``, ``body``) rows into materialized ranges. Null bodies count as empty."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            reader = pa.BufferReader(row["body"][0].as_buffer())
            for offset in range(0, max(reader.size(), 1), range_bytes):
                yield _read_range(row, reader, offset, range_bytes)

    df = bodies.select(
        "response", coalesce("body", lit("")).cast("binary").alias("body")
    )
    ranges = df.mapInArrow(
        split_batches, _schema_with_response(df, "start long, data binary")
    )
    return materialize(_repartition_by_keys(ranges, "response", "start"))


def read_ranges(
    spark: SparkSession, pattern: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read files of any size as byte ranges, using the file path as ``response``.

    Executors read the files through PyArrow, so they must be on a file system that it supports.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            fs, path = FileSystem.from_uri(row["uri"][0].as_py())
            with fs.open_input_file(path) as file:
                yield _read_range(row, file, row["offset"][0].as_py(), range_bytes)

    files = spark.read.format("binaryFile").load(pattern)
    offsets = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    splits = files.select(
        col("path").alias("response"),
        col("_metadata.file_path").alias("uri"),
        offsets.alias("offset"),
    )
    partitioned = _repartition_by_keys(
        splits, "uri", "offset", at_least=splits.count() // _RANGES_PER_TASK
    )
    return partitioned.mapInArrow(
        read_batches, _schema_with_response(splits, "start long, data binary")
    )


def split_bodies(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``outline`` of each ``response`` and the runs of entries extracted from it.

    In an outline, each top-level array contains only its byte offset, and each top-level object
    stores its offset in the field ``at``. A run references that offset in ``container``, and
    ``bracket`` is the container's opening bracket. ``text`` holds complete entries starting at
    index ``position``. ``opens`` and ``closes`` flag a container's first and last run; adjacent
    runs are separated by a comma.
    """
    fragments = materialize(
        ranges.join(
            _compute_range_start_states(ranges), ["response", "start"]
        ).mapInArrow(
            _make_range_mapper(_split_range),
            _schema_with_response(
                ranges, "start long, mark string, commas long, data binary"
            ),
        )
    )
    # Both windows process only a little metadata per range, never the JSON text.
    window = Window.partitionBy("response").orderBy("start")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    delimiter = col("mark")
    metadata = fragments.select(
        "response",
        "start",
        "mark",
        F.max(when(delimiter.isNotNull(), col("start")))
        .over(running_window)
        .alias("segment"),
        (F.sum("commas").over(running_window) - col("commas")).alias("commas"),
    )
    metadata = materialize(metadata)
    is_opening = delimiter.isin("[", "{")
    container = F.max(when(is_opening, struct("start", "mark", "commas"))).over(
        running_window
    )
    runs = metadata.filter(delimiter.isNotNull()).select(
        "response",
        "segment",
        delimiter.isin("[", "{", ",").alias("is_run"),
        container["start"].alias("container"),
        container["mark"].alias("bracket"),
        (col("commas") - container["commas"] + (~is_opening).cast("int")).alias(
            "position"
        ),
        is_opening.alias("opens"),
        (~lead("mark").over(window).eqNullSafe(",")).alias("closes"),
    )
    runs = materialize(runs.filter("is_run"))

    fragment_segments = metadata.join(runs, ["response", "segment"], "left").select(
        "response", "start", when(col("is_run"), col("segment")).alias("segment")
    )
    prefix = when(delimiter == "{", '{"at":').otherwise(delimiter)
    placeholder = when(is_opening, concat(prefix, "start")).when(
        delimiter != ",", delimiter
    )
    brackets = metadata.select(
        "response", "start", placeholder.cast("binary").alias("data")
    ).dropna()
    segment_texts = materialize(
        fragments.join(materialize(fragment_segments), ["response", "start"])
        .select("response", "segment", "start", lit(1).alias("turn"), "data")
        .unionByName(brackets, allowMissingColumns=True)
        .groupBy("response", "segment")
        .agg(sort_array(collect_list(struct("start", "turn", "data"))).alias("pieces"))
        .select(
            "response",
            "segment",
            array_join(col("pieces.data").cast("array<string>"), "").alias("text"),
        )
    )
    outlines = segment_texts.filter("segment IS NULL").selectExpr(
        "response", "text AS outline"
    )
    return outlines, segment_texts.join(runs, ["response", "segment"]).drop(
        "segment", "is_run"
    )


def _compute_range_start_states(ranges: DataFrame) -> DataFrame:
    """Compute the parser state (``in_string`` and ``depth``) at the start of each range."""
    schema = _schema_with_response(
        ranges, "start long, quotes long, outside long, inside long"
    )
    preceding = Window.partitionBy("response").orderBy("start")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    depth_delta = when(col("in_string"), col("inside")).otherwise(col("outside"))
    return materialize(
        ranges.mapInArrow(_make_range_mapper(_summarize_range), schema)
        .withColumn("in_string", (F.sum("quotes").over(preceding) % 2).eqNullSafe(1))
        .withColumn("depth", coalesce(F.sum(depth_delta).over(preceding), lit(0)))
        .select("response", "start", "in_string", "depth")
    )


def _find_structural_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Locate the brackets and commas in ``data``.

    Return their offsets, a mask of those preceded by an odd number of unescaped quotes, and the
    total number of unescaped quotes.
    """
    backslashes = np.flatnonzero(data == ord("\\"))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    is_quote = np.append(data == ord('"'), False)
    is_quote[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    quotes = np.flatnonzero(is_quote)
    offsets = np.flatnonzero(
        (_DEPTH_DELTA_BY_BYTE.take(data) != 0) | (data == ord(","))
    )
    return offsets, np.searchsorted(quotes, offsets) % 2 == 1, len(quotes)


def _summarize_range(data: np.ndarray, start: int) -> dict:
    """Return a range's quote count and net depth change if it starts outside or inside a string."""
    offsets, odd_parity, quote_count = _find_structural_chars(data)
    deltas = _DEPTH_DELTA_BY_BYTE[data[offsets]]
    net_deltas = {
        "outside": [int(deltas[~odd_parity].sum())],
        "inside": [int(deltas[odd_parity].sum())],
    }
    return {"start": [start], "quotes": [quote_count], **net_deltas}


def _split_range(data: np.ndarray, start: int, in_string: bool, depth: int) -> dict:
    """Split a range at top-level container brackets and at its first comma between entries.

    Each fragment has its leading delimiter in ``mark`` (null if the range starts without one) and
    the bytes that follow in ``data``.
    """
    offsets, odd_parity, _ = _find_structural_chars(data)
    offsets = offsets[odd_parity == in_string]
    deltas = _DEPTH_DELTA_BY_BYTE[data[offsets]]
    at_entry_depth = depth + np.cumsum(deltas) + (deltas < 0) == _ENTRY_DEPTH
    commas = offsets[at_entry_depth & (deltas == 0)]
    split_points = np.union1d(
        offsets[at_entry_depth & (deltas != 0)], commas[:1]
    ).tolist()
    boundaries = [-1, *split_points, len(data)]
    fragments = {
        "start": start + np.maximum(boundaries[:-1], 0),
        "mark": pa.array([None, *map(chr, data[split_points])], pa.string()),
        "commas": np.diff(np.searchsorted(commas, boundaries)),
        "data": [
            data[low + 1 : high].tobytes()
            for low, high in zip(boundaries, boundaries[1:])
        ],
    }
    return {
        name: values[split_points[:1] == [0] :] for name, values in fragments.items()
    }


def _make_range_mapper(process_range: Callable[..., dict]) -> Callable:
    """Wrap ``process_range`` for ``mapInArrow``, adding ``response`` to each output row."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            data = np.frombuffer(row["data"][0].as_buffer(), np.uint8)
            (state,) = row.drop_columns(["response", "data"]).to_pylist()
            yield _with_response(row, process_range(data, **state))

    return map_batches


def _read_range(
    row: pa.RecordBatch, file: pa.NativeFile, offset: int, size: int
) -> pa.RecordBatch:
    """Read about ``size`` bytes from ``offset``, advancing any boundary that follows a backslash.

    An empty range produces no row unless ``offset`` is 0.
    """

    def align_boundary(position: int) -> int:
        while 0 < position < file.size():
            lookahead = file.read_at(_LOOKAHEAD_BYTES, position - 1)
            if not lookahead.startswith(b"\\"):
                break
            position += len(lookahead) - len(lookahead.lstrip(b"\\"))
        return min(position, file.size())

    start = align_boundary(offset)
    end = align_boundary(offset + size)
    batch = _with_response(
        row, {"start": [start], "data": [file.read_at(end - start, start)]}
    )
    return batch if start < end or not offset else batch.slice(0, 0)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _with_response(row: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    indices = np.zeros(len(columns["start"]), np.int32)
    return pa.record_batch({"response": row["response"].take(indices), **columns})


def _schema_with_response(df: DataFrame, columns_ddl: str) -> str:
    return f"response {df.schema['response'].dataType.simpleString()}, {columns_ddl}"


def _repartition_by_keys(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *keys)
