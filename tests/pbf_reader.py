"""Non-vectorized reference decoder for OSM PBF blocks that shares no code with the library's decoder."""

import io
import zlib
from collections import defaultdict
from datetime import UTC, datetime
from itertools import accumulate


def elements(blocks: list[dict]) -> dict[str, list]:
    rows_by_table = defaultdict(list)
    for block in blocks:
        stream = io.BytesIO(block["payload"])
        if _parse_fields(stream.read(int.from_bytes(stream.read(4))))[1] != [
            b"OSMData"
        ]:
            continue
        blob = _parse_fields(stream.read())
        try:
            primitive_block = _parse_fields(
                blob[1][0] if blob[1] else zlib.decompress(blob[3][0])
            )
        except zlib.error:
            rows_by_table["damaged_blocks"].append(
                (block["file_name"], block["block_no"])
            )
            continue
        for table_name, element in _decode_block_elements(primitive_block):
            rows_by_table[table_name].append(element)
    return rows_by_table


def _decode_block_elements(block: dict):
    string_table = [entry.decode() for entry in _parse_fields(block[1][0])[1]]
    granularity = (block[17] or [100])[0]
    lat_offset = _to_signed_int64(sum(block[19]))
    lon_offset = _to_signed_int64(sum(block[20]))

    def decode_position(lat: int, lon: int) -> dict:
        return {
            "lat": (lat_offset + granularity * lat) / 1e9,
            "lon": (lon_offset + granularity * lon) / 1e9,
        }

    def build_element(
        element_id: int, tag_pairs, version: int, timestamp: int, user_id: int
    ) -> dict:
        tags = {string_table[key]: string_table[value] for key, value in tag_pairs}
        edited_at = datetime.fromtimestamp(timestamp, UTC)
        return {
            "id": element_id,
            "tags": tags,
            "version": version,
            "edited_at": edited_at,
            "user_id": max(user_id, 0) or None,
        }

    def decode_common_fields(fields: dict) -> dict:
        info = _parse_fields(fields[4][0])
        tag_pairs = zip(
            _decode_packed_varints(fields[2]), _decode_packed_varints(fields[3])
        )
        return build_element(
            fields[1][0],
            tag_pairs,
            info[1][0],
            info[2][0],
            _to_signed_int64(sum(info[4])),
        )

    for group in map(_parse_fields, block[2]):
        for node in map(_parse_fields, group[1]):
            node_id, lat, lon = (_decode_zigzag(node[field][0]) for field in (1, 8, 9))
            yield "osm_nodes", decode_common_fields(node) | {
                "id": node_id
            } | decode_position(lat, lon)
        for dense in map(_parse_fields, group[2]):
            info, keys_vals = _parse_fields(dense[5][0]), iter(
                _decode_packed_varints(dense[10])
            )
            columns = (
                *(_decode_packed_deltas(dense[n]) for n in (1, 8, 9)),
                _decode_packed_varints(info[1]),
                _decode_packed_deltas(info[2]),
                _decode_packed_deltas(info[4]),
            )
            for node_id, lat, lon, *metadata in zip(*columns, strict=True):
                tag_pairs = [
                    (key, next(keys_vals))
                    for key in iter(lambda: next(keys_vals, 0), 0)
                ]
                yield "osm_nodes", build_element(
                    node_id, tag_pairs, *metadata
                ) | decode_position(lat, lon)
        for way in map(_parse_fields, group[3]):
            yield "osm_ways", decode_common_fields(way) | {
                "refs": _decode_packed_deltas(way[8])
            }
        for relation in map(_parse_fields, group[4]):
            members = [
                {
                    "type": ("node", "way", "relation")[type_code],
                    "ref": ref,
                    "role": string_table[role],
                }
                for role, ref, type_code in zip(
                    _decode_packed_varints(relation[8]),
                    _decode_packed_deltas(relation[9]),
                    _decode_packed_varints(relation[10]),
                )
            ]
            yield "osm_relations", decode_common_fields(relation) | {"members": members}


def _read_varint(stream: io.BytesIO) -> int | None:
    if not (byte := stream.read(1)):
        return None
    return byte[0] if byte[0] < 128 else byte[0] - 128 + 128 * _read_varint(stream)


def _parse_fields(message: bytes) -> dict[int, list]:
    stream = io.BytesIO(message)
    fields = defaultdict(list)
    while (key := _read_varint(stream)) is not None:
        fields[key // 8].append(
            stream.read(_read_varint(stream)) if key % 8 == 2 else _read_varint(stream)
        )
    return fields


def _decode_packed_varints(chunks: list[bytes]) -> list[int]:
    stream = io.BytesIO(b"".join(chunks))
    return list(iter(lambda: _read_varint(stream), None))


def _to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _decode_zigzag(value: int) -> int:
    return -(value + 1) // 2 if value % 2 else value // 2


def _decode_packed_deltas(chunks: list[bytes]) -> list[int]:
    return list(accumulate(map(_decode_zigzag, _decode_packed_varints(chunks))))
