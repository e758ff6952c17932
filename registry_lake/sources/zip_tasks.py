"""Executor-side ZIP processing. Spark has no ZIP codec, so this is the only step that runs in Python.

Members are streamed and split into records chunk by chunk, so memory use depends only on the longest record. This
module imports nothing from the rest of the library because it is shipped to the executors with the tasks.
"""

import hashlib
import io
import lzma
import re
import shutil
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 1 << 18

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    RuntimeError,
)
# ZIP local file header, which ends with the lengths of the file name and extra field that follow it.
_LOCAL_HEADER_FORMAT = "<26xHH"
# Size of the end-of-central-directory record plus the preceding ZIP64 locator.
_END_RECORDS_BYTES = 22 + 20
_MEMBER_FIELDS = ("compress_type", "compress_size", "file_size", "CRC")
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|[^";\n]*+)'
_VALID_RECORD_PATTERN = re.compile(
    rb"(?:%b;)*+%b\r?(?:\n|\Z)" % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_UNCLOSED_QUOTE_PATTERN = re.compile(rb'(?:%b;)*+"(?:[^"]++|"")*+\Z' % _FIELD_PATTERN)


class _CorruptArchiveError(Exception):
    """Raised when an archive's content cannot be read."""


@contextmanager
def _wrap_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise _CorruptArchiveError from error
    except OSError as error:
        # bzip2 reports corruption with this message. Storage errors must fail the task so that Spark retries it.
        if str(error) == "Invalid data stream":
            raise _CorruptArchiveError from error
        raise


def for_each_row(
    task: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``task`` to each archive, member or file in a partition. Output rows inherit the input row's columns."""
    for input_row in (row for batch in batches for row in batch.to_pylist()):
        for output_row in task(input_row):
            values = map({**input_row, **output_row}.get, schema.names)
            columns = [
                value if isinstance(value, pa.Array) else [value] for value in values
            ]
            yield pa.record_batch(columns, schema=schema)


def list_members(
    suffixes: dict[str, str] | None, with_digest: bool, archive: dict
) -> Iterator[dict]:
    """Yield an archive summary row, then one row per data member with everything needed to read it independently.

    Data members are files with the suffix for the archive's kind. If ``suffixes`` is None, every file is included.
    """
    source, fault = _open_archive(archive)
    if fault:
        yield {"fault": fault, "data_members": 0}
        return
    with source:
        digest = hashlib.file_digest(source, "sha256").digest() if with_digest else None
        try:
            with _wrap_corruption_errors():
                zip_file = zipfile.ZipFile(source)
                suffix = "" if suffixes is None else suffixes.get(archive["kind"])
                files = [
                    info
                    for info in zip_file.infolist()
                    if not info.filename.endswith("/")
                ]
                data_members = [
                    info
                    for info in files
                    if suffix is not None and info.filename.endswith(suffix)
                ]
                offsets = [
                    _data_offset(zip_file, source, info) for info in data_members
                ]
        except _CorruptArchiveError:
            yield {"fault": "damaged", "data_members": 0, "digest": digest}
            return
        yield {
            "fault": None if data_members else "missing_member",
            "data_members": len(data_members),
            "digest": digest,
        }
        for index, (info, offset) in enumerate(zip(data_members, offsets)):
            compressed = (
                None
                if archive["zip_path"]
                else archive["zip_bytes"][offset : offset + info.compress_size]
            )
            fields = {name: getattr(info, name) for name in _MEMBER_FIELDS}
            yield {
                "member_path": info.filename,
                "number": index,
                "data_start": offset,
                "packed": compressed,
                **fields,
            }


def _data_offset(
    zip_file: zipfile.ZipFile, source: BinaryIO, info: zipfile.ZipInfo
) -> int:
    """Return the byte offset of a member's compressed data, opening the member first to validate its header."""
    zip_file.open(info).close()
    source.seek(info.header_offset)
    header = source.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    return (
        info.header_offset
        + len(header)
        + sum(struct.unpack(_LOCAL_HEADER_FORMAT, header))
    )


@contextmanager
def _open_member(member: dict) -> Iterator[BinaryIO]:
    info = zipfile.ZipInfo(member["member_path"])
    for name in _MEMBER_FIELDS:
        setattr(info, name, member[name])
    with (
        _open_path(member["zip_path"])
        if member["zip_path"]
        else io.BytesIO(member["packed"])
    ) as source:
        source.seek(member["data_start"] if member["zip_path"] else 0)
        yield zipfile.ZipExtFile(source, "r", info)


def read_member(member: dict) -> Iterator[dict]:
    """Yield a member's records in numbered blocks, and a fault if it is corrupt. Archive summary rows pass through."""
    if member["member_path"] is None:
        yield {}
        return
    try:
        with _wrap_corruption_errors(), _open_member(member) as content, _open_member(
            member
        ) as lookahead:
            yield from _number_blocks(iter_record_blocks(content, lookahead))
    except _CorruptArchiveError:
        yield {"fault": "damaged"}


def read_unpacked(file: dict) -> Iterator[dict]:
    """Yield the records of an already extracted member in numbered blocks."""
    with _open_path(file["source_file"]) as content, _open_path(
        file["source_file"]
    ) as lookahead:
        yield from _number_blocks(iter_record_blocks(content, lookahead))


def _number_blocks(blocks: Iterable[pa.Array]) -> Iterator[dict]:
    first_pos = 1
    for records in filter(len, blocks):
        yield {
            "first_pos": first_pos,
            "records": pa.ListArray.from_arrays([0, len(records)], records),
        }
        first_pos += len(records)


def iter_record_blocks(content: BinaryIO, lookahead: BinaryIO) -> Iterator[pa.Array]:
    """Yield blocks of non-empty records without line endings. Where quoting is malformed, each line is one record.

    ``lookahead`` is a second handle on the same bytes, used to check whether a quote left open at the end of a chunk
    ever closes. This allows fields of any length without an unmatched quote pulling the whole stream into memory.
    """
    while chunk := _read_line_aligned_chunk(content):
        ends, unclosed_start = _find_record_ends(chunk)
        if unclosed_start is not None and (
            remaining_bytes := _remaining_record_bytes(lookahead, content.tell())
        ):
            chunk += content.read(remaining_bytes)
            ends = np.append(ends[ends <= unclosed_start], len(chunk))
        yield _split_records(chunk, ends)


def _read_line_aligned_chunk(stream: BinaryIO) -> bytes:
    return stream.read(CHUNK_BYTES) + stream.readline()


def _find_record_ends(chunk: bytes) -> tuple[np.ndarray, int | None]:
    """Return the record end offsets, and the start offset of a trailing record with an unclosed quote, if any.

    Only lines with an odd number of quotes are checked, since no other line can start a multiline record.
    """
    data = np.frombuffer(chunk, np.uint8)
    bounds = np.concatenate(
        [[0], np.flatnonzero(data[:-1] == ord("\n")) + 1, [len(data)]]
    )
    starts, ends = bounds[:-1], bounds[1:]
    is_record_end = np.ones(len(ends), bool)
    parsed_offset = 0
    for line_index in np.flatnonzero(np.bitwise_xor.reduceat(data == ord('"'), starts)):
        if starts[line_index] < parsed_offset:
            continue
        if record_match := _VALID_RECORD_PATTERN.match(chunk, starts[line_index]):
            parsed_offset = record_match.end()
            is_record_end[line_index : np.searchsorted(ends, parsed_offset)] = False
        elif _UNCLOSED_QUOTE_PATTERN.match(chunk, starts[line_index]):
            return ends[is_record_end], starts[line_index]
    return ends[is_record_end], None


def _remaining_record_bytes(lookahead: BinaryIO, position: int) -> int:
    """Return the number of bytes left in a record with an open quote at ``position``, or 0 if it is malformed."""
    # Advance by reading: seek() on an uncompressed member loses its position in some Python versions.
    while lookahead.read(min(position - lookahead.tell(), CHUNK_BYTES)):
        pass
    length = 0
    while chunk := _read_line_aligned_chunk(lookahead):
        if record_match := _VALID_RECORD_PATTERN.match(b'"' + chunk):
            return length + record_match.end() - 1
        if not _UNCLOSED_QUOTE_PATTERN.match(b'"' + chunk):
            break
        length += len(chunk)
    return 0


def _split_records(chunk: bytes, ends: np.ndarray) -> pa.Array:
    data = np.frombuffer(chunk, np.uint8)
    starts = np.append(0, ends[:-1])
    for eol_byte in b"\n\r":
        ends = ends - ((ends > starts) & (data[ends - 1] == eol_byte))
    offsets = np.column_stack([starts, ends]).ravel().astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chunk)]
    records_and_line_endings = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    )
    return records_and_line_endings.take(2 * np.flatnonzero(ends > starts))


def verify_member(member: dict) -> Iterator[dict]:
    """Yield the member's row, with a fault if decompression or the CRC check fails. Archive summary rows pass through."""
    try:
        if member["member_path"] is not None:
            with _wrap_corruption_errors(), _open_member(member) as content:
                while content.read(CHUNK_BYTES):
                    pass
        yield {}
    except _CorruptArchiveError:
        yield {"fault": "damaged"}


def extract_member(landing: str, member: dict) -> Iterator[dict]:
    """Extract a member to its archive's directory under ``landing`` and yield the file's path, size and checksum."""
    # Member names are untrusted. Flattening and numbering them prevents path traversal and name collisions.
    safe_name = re.sub(r"[^A-Za-z0-9._-]", "_", member["member_path"])[-150:]
    path = f"{landing}/{member['archive_id']}/{member['number']:05d}-{member['CRC']:08x}-{safe_name}"
    with _open_member(member) as content:
        write_if_absent(content, path)
    with _open_path(path) as extracted_file:
        digest = hashlib.file_digest(extracted_file, "sha256").hexdigest()
        yield {
            "landed_path": path,
            "byte_count": extracted_file.tell(),
            "sha256": digest,
        }


def write_if_absent(content: BinaryIO, uri: str) -> None:
    """Write a file if it does not exist, via a temporary file and rename so a failed task leaves no partial target."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.get_file_info(path).is_file:
        return
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as target:
        shutil.copyfileobj(content, target, CHUNK_BYTES)
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _open_path(uri: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 4 * CHUNK_BYTES)


def _open_archive(archive: dict) -> tuple[BinaryIO | None, str | None]:
    """Open an archive and return ``(stream, None)``, or ``(None, fault)`` if it is missing or has no content."""
    if not archive["zip_path"]:
        return (
            (None, "no_content")
            if archive["zip_bytes"] is None
            else (io.BytesIO(archive["zip_bytes"]), None)
        )
    filesystem, path = _resolve_filesystem(archive["zip_path"])
    if not (file_info := filesystem.get_file_info(path)).is_file:
        return None, "absent"
    if file_info.size >= _END_RECORDS_BYTES:
        return _open_path(archive["zip_path"]), None
    # Buffer very short files: zipfile seeks before their start to find the end records, which Arrow files reject.
    with _open_path(archive["zip_path"]) as short_file:
        return (
            (io.BytesIO(short_file.read()), None)
            if file_info.size
            else (None, "no_content")
        )
