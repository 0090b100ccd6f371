"""Pack rows into compressed Arrow blocks, so that multi-pass training converts each row only once."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK_ROWS = 50_000


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Serialize each partition into binary ``block`` values of about ``_BLOCK_ROWS`` rows each."""
    return rows.mapInArrow(_pack_batches, "block binary")


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "block"
) -> Iterator[pa.Table]:
    """Deserialize each block in a partition of a packed table into an Arrow table."""
    for batch in batches:
        for block in batch[column]:
            yield pa.ipc.open_stream(
                block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_all()


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(as_block, coalesce_to_blocks(batches))


def coalesce_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's record batches into Arrow tables of about ``_BLOCK_ROWS`` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + batch.num_rows) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def as_block(rows: pa.Table) -> pa.RecordBatch:
    """Serialize an Arrow table into a single row of a packed table."""
    table = rows.combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})
