"""Avro binary records read and written a column at a time.

A whole Arrow batch of records is decoded together: each field is read at its position
in every record with a few array operations, so no Python loop runs over records.
Flat records of strings, numbers, booleans and unions of these with null are supported.

Writer and reader schemas are ordinary Avro record schemas, as JSON text or parsed.  Fields match
by name, else by the reader's aliases; numbers may widen, and fields that a writer
lacks take the reader's default.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F

# Tasks get the code of this module with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(),
         "double": pa.float64(), "boolean": pa.bool_()}
SPARK = {"string": "string", "int": "int", "long": "bigint", "float": "float", "double": "double",
         "boolean": "boolean"}
WIDENS_TO = {"int": ("long", "float", "double"), "long": ("float", "double"), "float": ("double",)}
REQUIRED = object()  # stands for "no default"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    null_branch: int | None  # place of null in the field's union, None if it can't be null
    default: object
    aliases: tuple[str, ...]


def record_fields(schema: str | dict) -> list[Field]:
    """The fields of a record schema; refuses types that are not supported, naming the field."""
    schema = json.loads(schema) if isinstance(schema, str) else schema
    fields = []
    for field in schema["fields"]:
        kinds = field["type"] if isinstance(field["type"], list) else [field["type"]]
        kinds = [kind["type"] if isinstance(kind, dict) else kind for kind in kinds]
        values = [kind for kind in kinds if kind != "null"]
        if len(values) != 1 or values[0] not in ARROW or len(kinds) > 2:
            raise ValueError(f"field {field['name']!r} has unsupported type {field['type']!r}")
        fields.append(Field(field["name"], values[0], kinds.index("null") if "null" in kinds else None,
                            field.get("default", REQUIRED), tuple(field.get("aliases", ()))))
    return fields


def match_fields(writer: list[Field], reader: list[Field]) -> dict[str, str | None]:
    """The writer's field for every field of the reader, ``None`` where the default applies.

    Raises ``ValueError`` naming the first field that the reader cannot take from this writer.
    """
    written, matches = {field.name: field for field in writer}, {}
    for field in reader:
        source = next((written[name] for name in (field.name, *field.aliases) if name in written), None)
        if source is None and field.default is REQUIRED:
            raise ValueError(f"field {field.name!r} is not written and has no default")
        if source and source.kind != field.kind and field.kind not in WIDENS_TO.get(source.kind, ()):
            raise ValueError(f"field {field.name!r} cannot be read as {field.kind}: it is written as {source.kind}")
        if source and source.null_branch is not None and field.null_branch is None:
            raise ValueError(f"field {field.name!r} is written with nulls, which the reader does not take")
        matches[field.name] = source.name if source else None
    return matches


# ------------------------------------------------------------------ decoding

def read_numbers(data: np.ndarray, at: np.ndarray, end: np.ndarray, wanted: np.ndarray,
                 longest: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zig-zag varints that start at ``at``: their values, the places after them, and which are sound.

    Rows that are not ``wanted`` read nothing.
    """
    value, at, unfinished = np.zeros(len(at), np.uint64), at.copy(), wanted.copy()
    sound = np.ones(len(at), bool)
    for i in range(longest):
        sound &= ~unfinished | (at < end)
        unfinished &= sound
        if not unfinished.any():
            break
        byte = np.where(unfinished, data[np.where(unfinished, at, 0)], 0).astype(np.uint64)
        value |= (byte & np.uint64(0x7F)) << np.uint64(7 * i)
        if i == 9:
            sound &= byte <= 1  # more would not fit into 64 bits
        at += unfinished
        unfinished &= byte >= 0x80
    sound &= ~unfinished
    return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64), at, sound


def gather(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces one after another, and where each piece starts."""
    starts = np.concatenate([[0], np.cumsum(size)])
    return data[np.repeat(at - starts[:-1], size) + np.arange(starts[-1])], starts


def read_texts(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.Array:
    """UTF-8 texts; bytes that are none become replacement characters."""
    raw, starts = gather(data, at, size)
    raw = raw.tobytes()
    try:
        raw.decode()
        cut = (data[at[size > 0]] & 0xC0 == 0x80).any()  # a character that spans two texts
    except UnicodeDecodeError:
        cut = True
    if cut:
        return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(starts, starts[1:])], pa.string())
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(raw))


def decode(bodies: pa.Array, fields: list[Field]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Which bodies are exactly one record each, and their fields by name (null for the other bodies)."""
    bodies = bodies.cast(pa.large_binary())
    offsets = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
    content = bodies.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(1, np.uint8)
    at, end = offsets[:-1].copy(), offsets[1:]
    sound = pc.is_valid(bodies).to_numpy(zero_copy_only=False)
    columns = {}

    def keep(fine: np.ndarray) -> None:
        nonlocal sound
        sound = sound & fine

    for field in fields:
        present = sound
        if field.null_branch is not None:
            branch, at, fine = read_numbers(data, at, end, sound)
            keep(fine & ((branch == 0) | (branch == 1)))
            present = sound & (branch != field.null_branch)
        if field.kind in ("int", "long"):
            value, at, fine = read_numbers(data, at, end, present, 5 if field.kind == "int" else 10)
            keep(fine & ((field.kind == "long") | (abs(value + 0.5) < 2 ** 31)))
            column = pa.array(np.where(sound, value, 0), pa.int64()).cast(ARROW[field.kind])
        elif field.kind == "string":
            size, at, fine = read_numbers(data, at, end, present)
            keep(fine & (size >= 0) & (size <= end - at))
            size = np.where(sound & present, size, 0)
            column = read_texts(data, at, size)
            at = at + size
        else:
            width = {"float": 4, "double": 8, "boolean": 1}[field.kind]
            keep(~present | (at + width <= end))
            size = np.where(sound & present, width, 0)
            value = np.zeros((len(at), width), np.uint8)
            value[size > 0] = gather(data, at, size)[0].reshape(-1, width)
            value = value.view({4: "<f4", 8: "<f8", 1: "u1"}[width])[:, 0]
            keep((field.kind != "boolean") | (value <= 1))
            column = pa.array(value.astype(bool) if width == 1 else value, ARROW[field.kind])
            at = at + size
        columns[field.name] = (column, present)
    keep(at == end)
    return sound, {name: pc.if_else(pa.array(present & sound), column, pa.scalar(None, column.type))
                   for name, (column, present) in columns.items()}


def body_reader(writers: dict[int, str | dict], reader: str | dict) -> Callable[[Column, Column], Column]:
    """A column function of record body and writer schema id that gives the reader's fields.

    The result is a struct: ``ok``, false for a body that is not exactly one record of its schema, and the fields.
    Raises ``ValueError`` at once if the reader cannot read one of the writers.
    """
    reader_fields = record_fields(reader)
    writer_fields = {number: record_fields(schema) for number, schema in writers.items()}
    matches = {number: match_fields(fields, reader_fields) for number, fields in writer_fields.items()}
    names = ["ok", *[field.name for field in reader_fields]]

    @F.arrow_udf(", ".join(["ok boolean", *[f"`{field.name}` {SPARK[field.kind]}" for field in reader_fields]]))
    def read(bodies: pa.Array, numbers: pa.Array) -> pa.Array:
        numbers = numbers.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
        parts, places = [], []
        for number in [*writer_fields, None]:
            rows = np.flatnonzero(numbers == number if number is not None else ~np.isin(numbers, list(writer_fields)))
            sound, written = np.zeros(len(rows), bool), {}
            if number is not None:
                sound, written = decode(bodies.take(pa.array(rows)), writer_fields[number])
            columns = [pa.array(sound)]
            for field in reader_fields:
                source = matches[number][field.name] if number is not None else None
                if source:
                    columns.append(written[source].cast(ARROW[field.kind], safe=False))
                else:
                    value = None if number is None or field.default is REQUIRED else field.default
                    columns.append(pc.if_else(pa.array(sound), pa.scalar(value, ARROW[field.kind]),
                                              pa.scalar(None, ARROW[field.kind])))
            parts.append(pa.StructArray.from_arrays(columns, names))
            places.append(rows)
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(places), kind="stable")))

    # Marked nondeterministic so that Catalyst neither pushes a filter below the call nor inlines
    # it into several expressions: either would decode every record twice.
    return read.asNondeterministic()


# ------------------------------------------------------------------ encoding

def number_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varints one after another, and the size of each."""
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(10, dtype=np.uint64) * np.uint64(7)
    groups = zigzag[:, None] >> shifts
    size = np.maximum((groups > 0).sum(axis=1), 1)
    place = np.arange(10)
    spelled = (groups & np.uint64(0x7F)).astype(np.uint8) | np.where(place < size[:, None] - 1, 0x80, 0).astype(np.uint8)
    return spelled[place < size[:, None]], size


def encode(columns: list[pa.Array], fields: list[Field], header: bytes = b"") -> pa.Array:
    """One record per row, each after ``header``.  A null in a field that takes none gives a null record."""
    n, parts, complete = len(columns[0]), [], np.ones(len(columns[0]), bool)
    parts.append((np.frombuffer(header * n, np.uint8), np.full(n, len(header))))
    for column, field in zip(columns, fields):
        present = pc.is_valid(column).to_numpy(zero_copy_only=False)
        if field.null_branch is None:
            complete &= present
        else:
            parts.append(number_bytes(np.where(present, 1 - field.null_branch, field.null_branch)))
        if field.kind == "string":
            texts = column.filter(pa.array(present)).cast(pa.large_string())
            size = np.zeros(n, np.int64)
            size[present] = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            raw = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
            sizes, lengths = number_bytes(size)
            if not present.all():
                sizes, lengths = sizes[np.repeat(present, lengths)], np.where(present, lengths, 0)
            parts += [(sizes, lengths), (raw, size)]
        elif field.kind in ("int", "long"):
            raw, size = number_bytes(column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
            parts.append((raw[np.repeat(present, size)], np.where(present, size, 0)))
        else:
            values = column.fill_null(False if field.kind == "boolean" else 0).to_numpy(zero_copy_only=False)[present]
            raw = np.ascontiguousarray(values.astype({"float": "<f4", "double": "<f8", "boolean": "u1"}[field.kind]))
            width = raw.dtype.itemsize
            parts.append((raw.view(np.uint8), np.where(present, width, 0)))
    starts = np.concatenate([[0], np.cumsum(sum(size for _, size in parts))])
    out, at = np.empty(starts[-1], np.uint8), starts[:-1].copy()
    for raw, size in parts:
        before = np.cumsum(size) - size
        out[np.repeat(at - before, size) + np.arange(len(raw))] = raw
        at += size
    records = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out.tobytes())])
    return pc.if_else(pa.array(complete), records, pa.scalar(None, pa.large_binary())).cast(pa.binary())


def body_writer(schema: str | dict, header: bytes = b"") -> Callable[..., Column]:
    """A column function from the record's fields, in order, to its Avro form after ``header``."""
    fields = record_fields(schema)

    @F.arrow_udf("binary")
    def write(rows: pa.Array) -> pa.Array:
        return encode(rows.flatten(), fields, header)

    return lambda *columns: write(F.struct(*[c.cast(SPARK[f.kind]).alias(f"c{i}")
                                             for i, (c, f) in enumerate(zip(columns, fields))]))
