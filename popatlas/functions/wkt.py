"""SQL expressions for parsing polygons from well-known text (WKT)."""

from popatlas.functions.geometry import point

# Possessive quantifiers stop the regex engine from recursing once per vertex.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"


def _list_pattern(item_pattern: str) -> str:
    return rf"\({item_pattern}(?:,{item_pattern})*+\)"


_POLYGON_PATTERN = _list_pattern(_list_pattern(f"{_NUMBER_PATTERN} {_NUMBER_PATTERN}"))
_GEOMETRY_PATTERN = rf"(?i)\A(?:polygon{_POLYGON_PATTERN}|multipolygon{_list_pattern(_POLYGON_PATTERN)})\z"


def normalise_wkt(wkt: str) -> str:
    """Remove whitespace from WKT, leaving a single space between the coordinates of each vertex."""
    return rf"trim(regexp_replace(regexp_replace({wkt}, r'\s+', ' '), r' ?([(),]) ?', '$1'))"


def parse_wkt_polygons(wkt: str) -> str:
    """Parse normalised 2D POLYGON or MULTIPOLYGON WKT into an array of polygons; null for any other input."""
    vertex = point(
        "double(substring_index(xy, ' ', 1))", "double(substring_index(xy, ' ', -1))"
    )
    ring = f"transform(split(ring_text, ','), xy -> {vertex})"
    polygon = rf"transform(split(polygon_text, r'\),\('), ring_text -> {ring})"
    body = f"trim(BOTH '()' FROM substring({wkt}, instr({wkt}, '(')))"
    return rf"if({wkt} RLIKE r'{_GEOMETRY_PATTERN}', transform(split({body}, r'\)\),\(\('), polygon_text -> {polygon}), NULL)"
