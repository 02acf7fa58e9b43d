"""Read and write ``.warc.zst`` frames ("Zstandard Compression for WARC Files 1.0", IIPC).

A leading skippable frame stores the dictionary, and each record is compressed as a separate frame.
This allows random access to individual records while still exploiting redundancy across them.
"""

import struct
from collections.abc import Iterable, Iterator

import zstandard

from gatecast.llm.stored_bytes import StoredBytes
from gatecast.llm.warc_records import WarcRecord, build_warcinfo_record, parse_record

# A skippable frame header is one of sixteen magic numbers followed by the frame's data size.
_SKIPPABLE_HEAD, _SKIPPABLE_HEAD_BYTES = "<II", 8
_FIRST_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_READ_CHUNK_BYTES = 1 << 14
_CORRUPTION_ERRORS = ValueError, struct.error, zstandard.ZstdError

ArchiveContent = memoryview | StoredBytes
# (offset, length, record)
LocatedRecord = tuple[int, int, WarcRecord]

# An empty skippable frame, ignored by all readers. It contains only ASCII bytes.
EMPTY_FRAME = struct.pack(_SKIPPABLE_HEAD, _FIRST_SKIPPABLE_MAGIC, 0)


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of up to ``max_bytes``, repeating records if there are too few samples."""
    samples = records * -(-100 // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=1024, d=8, level=level
    ).as_bytes()


def write_archives(
    records: Iterable[bytes],
    dictionary: bytes,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[bytes]:
    """Yield complete archives, rolling over once a record brings the size to ``archive_bytes``."""
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEAD, _DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True).compress
    archive = bytearray()
    for record in records:
        if not archive:
            archive += dictionary_frame + compress(build_warcinfo_record(date))
        archive += compress(record)
        if len(archive) >= archive_bytes:
            yield bytes(archive)
            archive = bytearray()
    if archive:
        yield bytes(archive)


def read_archive(name: str, content: ArchiveContent) -> Iterator[LocatedRecord]:
    """Yield every record in an archive. Raises ``ValueError`` if the archive is corrupt."""
    return _read_records_from_offset(name, content, 0, zstandard.ZstdDecompressor())


def read_at(
    name: str, content: ArchiveContent, offsets: Iterable[int]
) -> Iterator[LocatedRecord]:
    """Yield the records starting at ``offsets``, reading only their frames and the dictionary."""
    decompressor = zstandard.ZstdDecompressor()
    try:
        magic, size = struct.unpack(_SKIPPABLE_HEAD, content[:_SKIPPABLE_HEAD_BYTES])
        if magic == _DICTIONARY_MAGIC:
            end = _SKIPPABLE_HEAD_BYTES + size
            decompressor = _create_decompressor(content[_SKIPPABLE_HEAD_BYTES:end])
    except _CORRUPTION_ERRORS as error:
        raise ValueError(f"{name} is damaged at byte 0: {error}") from error
    for offset in offsets:
        located_record = next(
            _read_records_from_offset(name, content, max(offset, 0), decompressor), None
        )
        if not located_record or located_record[0] != offset:
            raise ValueError(f"{name} has no record at byte {offset}")
        yield located_record


def _read_records_from_offset(
    name: str, content: ArchiveContent, offset: int, decompressor
) -> Iterator[LocatedRecord]:
    record_start, pending = offset, b""
    try:
        while offset < len(content):
            magic, size = struct.unpack(
                _SKIPPABLE_HEAD, content[offset : offset + _SKIPPABLE_HEAD_BYTES]
            )
            if magic >> 4 == _FIRST_SKIPPABLE_MAGIC >> 4:
                offset += _SKIPPABLE_HEAD_BYTES + size
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content[offset - size : offset])
            else:
                data, offset = _read_frame(decompressor, content, offset)
                if record := parse_record(pending := pending + data):
                    yield record_start, offset - record_start, record
                    pending = b""
            record_start = record_start if pending else offset
        if pending or offset > len(content):
            raise ValueError("the file ends too early")
    except _CORRUPTION_ERRORS as error:
        raise ValueError(
            f"{name} is damaged at byte {record_start}: {error}"
        ) from error


def _create_decompressor(dictionary: memoryview) -> zstandard.ZstdDecompressor:
    if bytes(dictionary[:4]) == zstandard.FRAME_HEADER:
        dictionary, _ = _read_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _read_frame(
    decompressor, content: ArchiveContent, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its data and end offset."""
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        if not (chunk := content[offset : offset + _READ_CHUNK_BYTES]):
            raise ValueError("the file ends too early")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)
