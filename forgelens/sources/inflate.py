"""Gzip decompression inside Spark tasks, since Spark has no built-in column function for it."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import pyarrow as pa

BLOCK_BYTES = 4 << 20

# zlib copies any unconsumed input, so feed it small chunks.
_READ_BYTES = 256 << 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLOCK_SCHEMA = pa.schema(
    [
        ("download_id", pa.int64()),
        ("file_name", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
        ("problem", pa.string()),
    ]
)


def _inflate(body: bytes) -> Iterator[bytes]:
    """Decompress all gzip members in ``body``, yielding chunks of bounded size."""
    source = io.BytesIO(body)
    compressed = source.read(_READ_BYTES)
    while compressed:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            chunk = decompressor.decompress(compressed, BLOCK_BYTES)
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            compressed = unconsumed or source.read(_READ_BYTES)
            if not (chunk or compressed or decompressor.eof):
                raise EOFError
            yield chunk


def _find_gzip_error(body: bytes | None) -> str | None:
    if not body:
        return "not_fetched" if body is None else "empty_body"
    try:
        for _ in _inflate(body):
            pass
    except EOFError:
        return "cut_short"
    except zlib.error:
        return "damaged" if body.startswith(b"\x1f\x8b") else "not_gzip"
    return None


def _iter_line_blocks(body: bytes) -> Iterator[tuple[int, str]]:
    """Yield (first line number, text) per block of complete lines, without the trailing newline."""
    line_no, remainder = 1, b""
    for chunk in _inflate(body):
        block, newline, remainder = (remainder + chunk).rpartition(b"\n")
        if newline:
            yield line_no, block.decode(errors="replace")
            line_no += block.count(b"\n") + 1
    if remainder:
        yield line_no, remainder.decode(errors="replace")


def inflate_downloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each download into blocks of lines, or emit a single error row for it.

    The gzip checksum follows the data, so each body is decompressed twice (to validate, then to
    emit) to avoid buffering its decompressed contents in memory.
    """
    rows, buffered_size = [], 0
    for batch in batches:
        for download_id, file_name, compressed in zip(*batch.columns):
            metadata = {
                "download_id": download_id.as_py(),
                "file_name": file_name.as_py(),
            }
            body = compressed.as_py()
            if error := _find_gzip_error(body):
                rows.append({**metadata, "problem": error})
                continue
            for line_no, text in _iter_line_blocks(body):
                rows.append({**metadata, "first_line_no": line_no, "text": text})
                buffered_size += len(text)
                if buffered_size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
                    rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
