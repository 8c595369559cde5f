"""Encode elements as OSM PBF blocks for round-trip tests of the decoder."""

import zlib


def block(
    element_type: str,
    elements: list[dict],
    *,
    dense=True,
    packed=True,
    granularity=100,
    offset=0
) -> bytes:
    string_ids = {"": 0}

    def intern_string(text: str) -> int:
        return string_ids.setdefault(text, len(string_ids))

    def quantize_coordinate(degrees: float) -> int:
        return round((degrees * 1e9 - offset) / granularity)

    def encode_common_fields(e: dict) -> bytes:
        tags = e["tags"] or {}
        info = _encode_varint_field(1, e["version"]) + _encode_varint_field(
            2, int(e["edited_at"].timestamp())
        )
        info += _encode_varint_field(4, e["user_id"]) if e["user_id"] else b""
        return (
            _encode_packed_varints(2, map(intern_string, tags))
            + _encode_packed_varints(3, map(intern_string, tags.values()))
            + _encode_bytes_field(4, info)
        )

    def encode_element(e: dict) -> bytes:
        if element_type == "node":
            position = _encode_varint_field(
                8, _encode_zigzag(quantize_coordinate(e["lat"]))
            ) + _encode_varint_field(9, _encode_zigzag(quantize_coordinate(e["lon"])))
            return _encode_bytes_field(
                1,
                _encode_varint_field(1, _encode_zigzag(e["id"]))
                + encode_common_fields(e)
                + position,
            )
        if element_type == "way":
            return _encode_bytes_field(
                3,
                _encode_varint_field(1, e["id"])
                + encode_common_fields(e)
                + _encode_packed_deltas(8, e["refs"]),
            )
        roles, refs, types = (
            [member[key] for member in e["members"]] for key in ("role", "ref", "type")
        )
        type_codes = map(["node", "way", "relation"].index, types)
        members = (
            _encode_packed_varints(8, map(intern_string, roles))
            + _encode_packed_deltas(9, refs)
            + _encode_packed_varints(10, type_codes)
        )
        return _encode_bytes_field(
            4, _encode_varint_field(1, e["id"]) + encode_common_fields(e) + members
        )

    if element_type == "node" and dense:
        info = (
            _encode_packed_varints(1, [e["version"] for e in elements])
            + _encode_packed_deltas(
                2, [int(e["edited_at"].timestamp()) for e in elements]
            )
            + _encode_packed_deltas(4, [e["user_id"] or 0 for e in elements])
        )
        keys_vals = [
            string_id
            for e in elements
            for string_id in (
                *(
                    intern_string(text)
                    for tag in (e["tags"] or {}).items()
                    for text in tag
                ),
                0,
            )
        ]
        positions = _encode_packed_deltas(
            8, [quantize_coordinate(e["lat"]) for e in elements]
        ) + _encode_packed_deltas(9, [quantize_coordinate(e["lon"]) for e in elements])
        tags = _encode_packed_varints(10, keys_vals) if any(keys_vals) else b""
        group = _encode_bytes_field(
            2,
            _encode_packed_deltas(1, [e["id"] for e in elements])
            + _encode_bytes_field(5, info)
            + positions
            + tags,
        )
    else:
        group = b"".join(map(encode_element, elements))

    string_table = b"".join(
        _encode_bytes_field(1, text.encode()) for text in string_ids
    )
    data = (
        _encode_bytes_field(1, string_table)
        + _encode_bytes_field(2, group)
        + _encode_varint_field(17, granularity)
        + _encode_varint_field(19, offset)
        + _encode_varint_field(20, offset)
    )
    return frame_blob(
        "OSMData",
        (
            _encode_varint_field(2, len(data))
            + _encode_bytes_field(3, zlib.compress(data))
            if packed
            else _encode_bytes_field(1, data)
        ),
    )


def build_truncated_block() -> bytes:
    """Return a synthetic block whose compressed data is deliberately truncated."""
    return frame_blob(
        "OSMData",
        _encode_varint_field(2, 256)
        + _encode_bytes_field(3, zlib.compress(bytes(range(256)))[:-20]),
    )


def frame_blob(block_type: str, blob: bytes) -> bytes:
    header = _encode_bytes_field(1, block_type.encode()) + _encode_varint_field(
        3, len(blob)
    )
    return len(header).to_bytes(4, "big") + header + blob


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_zigzag(value: int) -> int:
    return 2 * value if value >= 0 else -2 * value - 1


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(8 * field_number) + _encode_varint(value)


def _encode_bytes_field(field_number: int, data: bytes) -> bytes:
    return _encode_varint(8 * field_number + 2) + _encode_varint(len(data)) + data


def _encode_packed_varints(field_number: int, values) -> bytes:
    return _encode_bytes_field(field_number, b"".join(map(_encode_varint, values)))


def _encode_packed_deltas(field_number: int, values: list[int]) -> bytes:
    return _encode_packed_varints(
        field_number,
        (
            _encode_zigzag(value - previous)
            for previous, value in zip([0, *values], values)
        ),
    )
