"""Byte-level statement and archive files assembled by hand for the tests.

The layouts follow the published DBF conventions: a 32-byte header (record
count at 4, header length at 8, record length at 10), 32-byte field
descriptors ended by 0x0D, then fixed-width records; all values are made up.
"""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile

FIELDS = [("ACCNT", "C", 11), ("RZD", "C", 1), ("PRD", "C", 3), ("KOD", "C", 8), ("SUMA", "N", 17), ("DOCN", "C", 7), ("PRIM", "C", 8)]


def descriptor(name: str, kind: str, width: int) -> bytes:
    return name.encode("ascii").ljust(11, b"\0") + kind.encode("ascii") + b"\0" * 4 + bytes([width]) + b"\0" * 15


def record(section: str, code: str, amount: str, deleted: bool = False, filler: bytes = b"0" * 11, tail: bytes = b" " * 15) -> bytes:
    """A 56-byte record: flag, 11 unused bytes, section, 3 unused, 8-digit code, 17-byte amount, 15 unused."""
    flag = b"*" if deleted else b" "
    return flag + filler + section.encode() + b"   " + code.encode() + amount.rjust(17).encode() + tail


def dbf(records: list[bytes], count: int | None = None, record_length: int = 56, eof: bool = True, fields=FIELDS) -> bytes:
    header_length = 32 + 32 * len(fields) + 1
    head = bytearray(32)
    head[0] = 3
    struct.pack_into("<I", head, 4, len(records) if count is None else count)
    struct.pack_into("<HH", head, 8, header_length, record_length)
    body = b"".join(descriptor(*f) for f in fields) + b"\r"
    return bytes(head) + body + b"".join(records) + (b"\x1a" if eof else b"")


def member(amounts: list[str], record_length: int = 96, count: int | None = None, cut: int = 0) -> bytes:
    """A contribution member: count at 4, record length at 10, amount k at 226 + k*L + 63."""
    n = len(amounts) if count is None else count
    data = bytearray(226 + len(amounts) * record_length)
    struct.pack_into("<I", data, 4, n)
    struct.pack_into("<H", data, 10, record_length)
    for k, a in enumerate(amounts):
        off = 226 + k * record_length + 63
        data[off : off + 16] = a.rjust(16).encode()
    out = bytes(data)
    return out[: len(out) - cut] if cut else out


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def file_row(file_id: int, path: str, content: bytes):
    name = path.rsplit("/", 1)[1]
    return (file_id, path, name, dt.datetime(2015, 5, 13, 20), len(content), content)


FILE_SCHEMA = "file_id bigint, path string, file_name string, modified timestamp, length bigint, content binary"
ARCHIVE_SCHEMA = "archive_id bigint, path string, file_name string, modified timestamp, length bigint, content binary"
