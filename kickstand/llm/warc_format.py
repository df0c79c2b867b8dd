"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

# Maps each lowercase field name to all of its values.
Fields = dict[str, list[str]]

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as "name: value" lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(lines: bytes) -> Fields:
    """Parse "name: value" lines. A line starting with a space or tab continues the previous one."""
    fields = {}
    for line in _LINE_CONTINUATION.sub(" ", lines.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.lower(), []).append(value.strip(" \t\r"))
    return fields


def serialize_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding the Content-Length header."""
    header = serialize_fields([*fields, ("Content-Length", len(block))])
    return b"".join([b"WARC/1.1\r\n", header, b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header fields and content block. Raise ValueError on malformed input."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"A record cannot start with {version_line[:40]!r}.")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        if "content-length" not in fields:
            raise ValueError("A record has no length.")
        content_length = int(fields["content-length"][0])
        block = stream.read(content_length)
        if len(block) != content_length:
            raise ValueError("The last record is cut off.")
        yield fields, block


def split_http(message: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, headers and body. The body is not decoded."""
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    start_line, _, headers = head.partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        parse_fields(headers),
        b"".join(body),
    )
