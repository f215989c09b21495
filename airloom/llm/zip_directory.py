"""List the members of a ZIP file from its central directory, without reading their content."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Record(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"damaged ZIP file: expected the record {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, offset)


# Signatures and layouts from the ZIP specification; unused fields are skipped.
_END = _Record(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _Record(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _Record(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _Record(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Record(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_LENGTH = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 0x0001
_ENCRYPTED_FLAG = 0x0001
_UTF8_FLAG = 0x0800


class Member(NamedTuple):
    """A ZIP archive member, occupying `stored_size` bytes starting at `data_offset`."""

    name: str
    method: int
    data_offset: int
    stored_size: int
    size: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in directory order. Raise ValueError for corrupt or encrypted files."""
    directory = file.read_at(*_directory_range(file))
    offset = 0
    while offset < len(directory):
        (
            flags,
            method,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _DIRECTORY_ENTRY.parse(directory, offset)
        name_offset = offset + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_size
        offset = extra_offset + extra_size + comment_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + extra_size]
        size, stored_size, header_offset = _apply_zip64_extra(
            (size, stored_size, header_offset), extra
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        local_sizes = _LOCAL_HEADER.parse(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_sizes),
            stored_size,
            size,
        )


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    end_offset = len(tail)
    while (end_offset := tail.rfind(_END.signature, 0, end_offset)) >= 0:
        # The signature may also occur in the comment; the real record's comment ends at EOF.
        comment_size = len(tail) - end_offset - _END.size
        if comment_size >= 0 and _END.parse(tail, end_offset)[-1] == comment_size:
            break
    else:
        raise ValueError("not a ZIP file, or one that is cut off")
    locator_offset = end_offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        return _ZIP64_END.parse(
            file.read_at(_ZIP64_END.size, *_ZIP64_LOCATOR.parse(tail, locator_offset))
        )
    return _END.parse(tail, end_offset)[:2]


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    n_overflowed = values.count(_ZIP64_SENTINEL)
    if not n_overflowed:
        return values
    while len(extra) >= 4 + 8 * n_overflowed:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, 4))
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + size :]
    raise ValueError("damaged ZIP file: a member lacks its ZIP64 sizes")
