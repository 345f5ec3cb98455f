"""Decode a single binary Avro datum. Spark's `from_avro` requires a module that is not bundled with PySpark."""

import struct
from collections.abc import Callable
from typing import NamedTuple

# Takes a buffer and a byte offset, and returns the decoded value and the next offset.
Reader = Callable[[bytes, int], tuple[object, int]]

_MICROS_PER_UNIT = {"timestamp-millis": 1_000, "timestamp-micros": 1}


class Instant(NamedTuple):
    """A decoded Avro timestamp in epoch microseconds."""

    micros: int


def read_datum(reader: Reader, payload: bytes) -> object:
    """Decode a payload, raising `ValueError` unless it contains exactly one valid datum."""
    try:
        value, end_offset = reader(payload, 0)
    except (LookupError, struct.error, RecursionError) as error:
        raise ValueError(
            "The datum is cut off or names a choice that its schema lacks."
        ) from error
    if end_offset != len(payload):
        raise ValueError("The datum is followed by more bytes.")
    return value


def build_reader(
    schema: object, named_readers: dict[str, Reader] | None = None
) -> Reader:
    """Build a reader from an Avro schema given as parsed JSON. Records and maps decode to dicts, enums to symbols."""
    named_readers = {} if named_readers is None else named_readers
    if isinstance(schema, list):
        return _union_reader([build_reader(branch, named_readers) for branch in schema])
    if isinstance(schema, str):
        return _PRIMITIVE_READERS.get(schema) or (
            lambda data, at: named_readers[schema.rpartition(".")[2]](data, at)
        )

    match schema["type"]:
        case "record":
            reader = _record_reader(
                [
                    (field["name"], build_reader(field["type"], named_readers))
                    for field in schema["fields"]
                ]
            )
        case "enum":
            reader = _union_reader(
                [_constant_reader(symbol) for symbol in schema["symbols"]]
            )
        case "fixed":
            reader = _struct_reader(f"{schema['size']}s")
        case "array":
            return _block_reader(build_reader(schema["items"], named_readers))
        case "map":
            entry_reader = _record_reader(
                [
                    ("key", _PRIMITIVE_READERS["string"]),
                    ("value", build_reader(schema["values"], named_readers)),
                ]
            )
            return _converting_reader(
                _block_reader(entry_reader),
                lambda entries: {entry["key"]: entry["value"] for entry in entries},
            )
        case "long" if micros_per_unit := _MICROS_PER_UNIT.get(
            schema.get("logicalType")
        ):
            return _converting_reader(
                _read_long, lambda value: Instant(value * micros_per_unit)
            )
        case other_type:
            return build_reader(other_type, named_readers)
    named_readers[schema["name"].rpartition(".")[2]] = reader
    return reader


def _read_long(data: bytes, at: int, bits: int = 64) -> tuple[int, int]:
    value, shift = data[at] & 0x7F, 7
    while data[at] & 0x80 and shift < bits:
        at += 1
        value = value | (data[at] & 0x7F) << shift
        shift = shift + 7
    if data[at] & 0x80 or value >> bits:
        raise ValueError(f"An integer has more than {bits} bits.")
    return (value >> 1) ^ -(value & 1), at + 1


def _read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = _read_long(data, at)
    if not 0 <= size <= len(data) - at:
        raise ValueError("A length lies outside the datum.")
    return data[at : at + size], at + size


def _constant_reader(value: object) -> Reader:
    return lambda data, at: (value, at)


def _struct_reader(fmt: str) -> Reader:
    return lambda data, at: (
        struct.unpack_from(fmt, data, at)[0],
        at + struct.calcsize(fmt),
    )


def _converting_reader(reader: Reader, convert: Callable[[object], object]) -> Reader:
    def read(data: bytes, at: int) -> tuple[object, int]:
        value, at = reader(data, at)
        return convert(value), at

    return read


def _union_reader(readers: list[Reader]) -> Reader:
    readers_by_index = dict(enumerate(readers))

    def read(data: bytes, at: int) -> tuple[object, int]:
        branch_index, at = _read_long(data, at)
        return readers_by_index[branch_index](data, at)

    return read


def _record_reader(fields: list[tuple[str, Reader]]) -> Reader:
    def read(data: bytes, at: int) -> tuple[object, int]:
        record = {}
        for name, reader in fields:
            record[name], at = reader(data, at)
        return record, at

    return read


def _block_reader(item_reader: Reader) -> Reader:
    """Build a reader for Avro blocks, each prefixed by its item count or by a negated count and its byte size."""

    def read(data: bytes, at: int) -> tuple[object, int]:
        items = []
        while True:
            count, at = _read_long(data, at)
            if not count:
                return items, at
            block_size, at = _read_long(data, at) if count < 0 else (None, at)
            block_start = at
            for _ in range(abs(count)):
                item, at = item_reader(data, at)
                items.append(item)
                # Stop early: zero-byte items are identical, and a tiny payload could declare a huge count.
                if at == block_start:
                    break
            if block_size not in (None, at - block_start):
                raise ValueError("A block is not as long as it says.")

    return read


_PRIMITIVE_READERS = {
    "null": _constant_reader(None),
    "boolean": lambda data, at: ((False, True)[data[at]], at + 1),
    "int": lambda data, at: _read_long(data, at, 32),
    "long": _read_long,
    "float": _struct_reader("<f"),
    "double": _struct_reader("<d"),
    "bytes": _read_bytes,
    "string": _converting_reader(_read_bytes, bytes.decode),
}
