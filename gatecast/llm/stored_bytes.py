"""Read byte ranges of a file inside a task, which Spark's ``binaryFile`` source does not support."""

from urllib.parse import quote

from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3"}


class StoredBytes:
    """A random-access file that supports bytes-like slicing and caches only the last block read.

    ``path`` must be a fully qualified Hadoop path on a file system that Arrow supports.
    """

    def __init__(self, path: str, block_bytes: int) -> None:
        scheme, _, location = path.partition(":")
        filesystem, file_path = FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(location, '/:@')}"
        )
        self._file = filesystem.open_input_file(file_path)
        self._block_bytes = block_bytes
        self._size = self._file.size()
        self._start = 0
        self._block = memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, end, _ = byte_range.indices(self._size)
        if start < self._start or end > self._start + len(self._block):
            read_size = min(max(end - start, self._block_bytes), self._size - start)
            self._start, self._block = start, memoryview(
                self._file.read_at(read_size, start)
            )
        return self._block[start - self._start : end - self._start]

    def __enter__(self) -> "StoredBytes":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()
