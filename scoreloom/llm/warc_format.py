"""Encoding and parsing of WARC 1.1 records and the Zstandard frames that contain them.

Archives follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the dictionary, then
one frame per record, so any record can be decompressed from just the dictionary and its own frame.
"""

import struct
from collections.abc import Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid#unknown"

_BLANK_LINE = b"\r\n\r\n"
_HEADER_ESCAPES = {code: quote(chr(code)) for code in (*range(0x21), 0x7F)}
_RLE_BLOCK_TYPE = 1


def record_bytes(page: dict, date: str, content_type: str) -> bytes:
    """Encode a page as a response record, or as a revisit record with no payload if `refers_to` is set.

    `page` must contain `page_id`, `url`, `payload`, `digest` (the payload's hex SHA-256) and `refers_to`.
    """
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": (page["url"] or PLACEHOLDER_URL).translate(_HEADER_ESCAPES),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into column values for `read_archives`."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("a frame holds no WARC record")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = rest[: int(fields["content-length"])]
    url = fields.get("warc-target-uri")
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": None if url == PLACEHOLDER_URL else url,
        "record_type": fields["warc-type"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        "payload": (
            block.partition(_BLANK_LINE)[2]
            if fields["warc-type"] == "response"
            else None
        ),
    }


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap `content` in a Zstandard skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def iter_archive_records(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, decompressed bytes) for each record. Raises if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        is_skippable = magic >> 4 == SKIPPABLE_MAGIC >> 4
        length = 8 + size if is_skippable else _frame_length(archive[offset:])
        if offset + length > len(archive):
            raise ValueError("the archive ends within a frame")
        if magic == DICTIONARY_MAGIC:
            dictionary = bytes(archive[offset + 8 : offset + length])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = zstandard.decompress(dictionary)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        elif not is_skippable:
            yield offset, length, decompressor.decompress(
                archive[offset : offset + length]
            )
        offset += length


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _frame_length(data: memoryview) -> int:
    """Compute the length of the first frame in `data` from its three-byte block headers (RFC 8878)."""
    length = zstandard.frame_header_size(data)
    is_last = False
    while not is_last and length <= len(data):
        header = int.from_bytes(data[length : length + 3], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        length += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
    return length + 4 * zstandard.get_frame_parameters(data).has_checksum
