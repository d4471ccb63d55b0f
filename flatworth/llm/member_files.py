"""Multi-member gzip files, which executors write in a single pass and read by byte range."""

import hashlib
import uuid
import zlib
from collections import OrderedDict
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_OPEN_FILES = 16


class MemberWriter:
    """Writes gzip members to a hidden temporary file, which ``finish`` renames to its content hash.

    A failed attempt therefore leaves no visible file, and retries are idempotent.
    """

    def __init__(self, folder: str, suffix: str, level: int) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._suffix = suffix
        self._level = level
        self._checksum = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as one gzip member, and return its byte offset and compressed length."""
        compressor = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
        member = compressor.compress(content) + compressor.flush()
        self._stream.write(member)
        self._checksum.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close and commit the file, and return its final name."""
        self._stream.close()
        filename = self._checksum.hexdigest()[:32] + self._suffix
        self._system.move(self._draft, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Reads individual gzip members from the files in a directory, with an LRU cache of open file handles."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._files: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the member in the given byte range. Raises an error if the member is corrupt."""
        if name not in self._files:
            if len(self._files) == _MAX_OPEN_FILES:
                self._files.popitem(last=False)[1].close()
            self._files[name] = self._system.open_input_file(f"{self._folder}/{name}")
        self._files.move_to_end(name)
        return zlib.decompress(self._files[name].read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        """Close the open files."""
        while self._files:
            self._files.popitem()[1].close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for ``folder``, a fully qualified Hadoop path (not percent-encoded like a URI)."""
    return fs.FileSystem.from_uri(
        quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
    )
