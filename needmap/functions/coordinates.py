"""Handle GeoJSON coordinates, which make up most of a document, separately from the main JSON parse.

A single regex scan validates the syntax of each (multi)polygon's coordinates and splits the text around them. Only the
masked text, in which each coordinate array is replaced by a numbered placeholder, is parsed as a document. The
coordinates are either copied verbatim or parsed into numbers in vertex batches of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from needmap.functions.json_text import parse_strict_json
from needmap.functions.nested import let
from needmap.functions.outlines import is_finite_vertex

VERTICES_AT_ONCE = 4096

_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = rf"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+{_WHITESPACE}"


def _array_pattern(item_pattern: str) -> str:
    return rf"\[{_WHITESPACE}(?:{item_pattern}{_WHITESPACE}(?:,{_WHITESPACE}(?!\])|(?=\])))*+\]"


_VERTEX = rf"\[{_WHITESPACE}{_NUMBER},{_WHITESPACE}{_NUMBER}(?:,{_WHITESPACE}(?:{_NUMBER}|null{_WHITESPACE}))*+\]"
_POLYGON = _array_pattern(_array_pattern(_VERTEX))
_MULTI_POLYGON = _array_pattern(_POLYGON)
# Matches any other text up to the next array-valued member. String literals are consumed whole.
_NON_COORDINATES = rf'(?=.)(?:[^":]++|"(?:[^"\\]++|\\.?)*+"?|:(?!{_WHITESPACE}\[))*+:?'
_SEGMENT = rf"(?s)(?<=:){_WHITESPACE}(?:{_MULTI_POLYGON}|{_POLYGON})|{_NON_COORDINATES}"

# Once the syntax has been validated, matching brackets is enough to split an array.
_BRACKETED_VERTEX = r"\[[^\]]*+\]"
_BRACKETED_RING = rf"\[(?:[^\[\]]++|{_BRACKETED_VERTEX})*+\]"
_BRACKETED_POLYGON = rf"\[(?:[^\[\]]++|{_BRACKETED_RING})*+\]"


def split_at_coordinates(text: Column | str) -> Column:
    """Split a JSON object's text into member values that are well-formed coordinates and the text between them."""
    return F.regexp_extract_all(text, F.lit(_SEGMENT), 0)


def mask_coordinates(parts: Column) -> Column:
    """Join ``parts``, replacing each coordinate array with a numbered placeholder.

    The result is a valid JSON object only if the original text is. Placeholders are themselves well-formed coordinates,
    so none of the remaining text can be mistaken for one.
    """

    def mask_part(part: Column, index: Column) -> Column:
        return F.when(
            _is_coordinates(part), F.concat(F.lit("[[["), index, F.lit(",0]]]"))
        ).otherwise(part)

    return F.array_join(F.transform(parts, mask_part), "")


def resolve_coordinates(value: Column, parts: Column) -> Column:
    """Return the original coordinate text for a placeholder, or null if ``value`` is not a placeholder."""
    # A non-match must yield null: casting an empty string would throw and catch an expensive exception internally.
    index = F.get(F.regexp_extract_all(value, F.lit(r"\A\[\[\[(\d+),0\]\]\]\z"), 1), 0)
    return F.get(parts, index.try_cast("int"))


def restore_coordinates(text: Column, parts: Column) -> Column:
    """Replace the placeholders in a masked object with the original coordinates, removing only their whitespace."""

    def restore_part(part: Column) -> Column:
        return F.coalesce(
            F.regexp_replace(resolve_coordinates(part, parts), r"\s++", ""), part
        )

    return F.array_join(F.transform(split_at_coordinates(text), restore_part), "")


def parse_geometry(geometry_type: Column, coordinates: Column) -> Column:
    """Parse well-formed ``coordinates`` into nested arrays of polygons, rings and [x, y] vertices.

    Return null if the nesting does not match ``geometry_type`` or a number overflows a double.
    """

    def extract_elements(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(
            text, F.lit(rf"(?:\A\s*+\[|\G(?!\A))[^\[]*+({pattern})"), 1
        )

    def parse_batch(batch: Column) -> Column:
        parsed = parse_strict_json(
            F.concat(F.lit("["), batch, F.lit("]")), "array<array<double>>"
        )
        return F.transform(parsed, lambda vertex: F.slice(vertex, 1, 2))

    def parse_ring(ring: Column) -> Column:
        batch_pattern = rf"{_BRACKETED_VERTEX}(?:[^\[]*+{_BRACKETED_VERTEX}){{0,{VERTICES_AT_ONCE - 1}}}+"
        return F.flatten(
            F.transform(extract_elements(ring, batch_pattern), parse_batch)
        )

    def keep_if_finite(geometry: Column) -> Column:
        return F.when(
            F.forall(
                F.flatten(geometry), lambda ring: F.forall(ring, is_finite_vertex)
            ),
            geometry,
        )

    def matches_type(type_name: str, pattern: str) -> Column:
        return (geometry_type == type_name) & coordinates.rlike(
            rf"\A{_WHITESPACE}{pattern}"
        )

    polygons = F.when(matches_type("Polygon", _POLYGON), F.array(coordinates))
    polygons = polygons.when(
        matches_type("MultiPolygon", _MULTI_POLYGON),
        extract_elements(coordinates, _BRACKETED_POLYGON),
    )
    return let(
        F.transform(
            polygons,
            lambda polygon: F.transform(
                extract_elements(polygon, _BRACKETED_RING), parse_ring
            ),
        ),
        keep_if_finite,
    )


def _is_coordinates(part: Column) -> Column:
    """Check whether ``part`` is a coordinate array. All other parts end with a colon or at the end of the object."""
    return part.endswith("]")
