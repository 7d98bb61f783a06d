"""Avro records decoded and encoded one at a time, written out plainly to compare the library with."""

from __future__ import annotations

import struct

FLIGHT_V1_FIELDS = [("flightNumber", "string"), ("airline", "string"), ("origin", "string"),
                    ("destination", "string"), ("scheduledDeparture", "long"),
                    ("actualDeparture", "null|long"), ("status", "string")]


class BadBody(ValueError):
    pass


def read_long(buf: bytes, pos: int, max_bytes: int = 10) -> tuple[int, int]:
    result = shift = 0
    for _ in range(max_bytes):
        if pos >= len(buf):
            raise BadBody("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            if result >= 1 << 64:
                raise BadBody("varint over 64 bits")
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise BadBody("varint too long")


def read_value(buf: bytes, pos: int, kind: str):
    if kind.startswith("null|"):
        branch, pos = read_long(buf, pos)
        if branch == 0:
            return None, pos
        if branch != 1:
            raise BadBody("bad union branch")
        kind = kind[len("null|"):]
    if kind == "string":
        size, pos = read_long(buf, pos)
        if size < 0 or pos + size > len(buf):
            raise BadBody("bad string length")
        return buf[pos:pos + size].decode("utf-8", errors="replace"), pos + size
    if kind == "long":
        return read_long(buf, pos)
    if kind == "int":
        value, pos = read_long(buf, pos, max_bytes=5)
        if not -(2 ** 31) <= value < 2 ** 31:
            raise BadBody("int out of range")
        return value, pos
    if kind == "double":
        if pos + 8 > len(buf):
            raise BadBody("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    raise ValueError(f"unsupported Avro type {kind}")


def decode_record(body: bytes, fields: list[tuple[str, str]]) -> tuple:
    """Decode one record body; raises ``ValueError`` unless it is exactly one record."""
    pos, values = 0, []
    for _, kind in fields:
        value, pos = read_value(body, pos, kind)
        values.append(value)
    if pos != len(body):
        raise BadBody("bytes left over")
    return tuple(values)


def varint(n: int) -> bytes:
    """Zig-zag varint encoding of a signed 64-bit integer."""
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def writer(kind: str):
    """A function writing one value of ``kind``, chosen once per field rather than per value."""
    if kind.startswith("null|"):
        inner = writer(kind[len("null|"):])
        return lambda v: b"\x00" if v is None else b"\x02" + inner(v)
    if kind == "string":
        def write_string(v):
            data = v.encode("utf-8")
            return varint(len(data)) + data
        return write_string
    if kind in ("long", "int"):
        return lambda v: varint(int(v))
    if kind == "double":
        return lambda v: struct.pack("<d", float(v))
    raise ValueError(f"unsupported Avro type {kind}")


def encode_record(values, fields: list[tuple[str, str]]) -> bytes:
    """The Avro binary body of one record with the given field list."""
    return b"".join(writer(kind)(v) for v, (_, kind) in zip(values, fields))
