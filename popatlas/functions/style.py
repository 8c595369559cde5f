"""Map styling: density classes, colours, captions and layer order."""

from collections.abc import Sequence
from typing import NamedTuple

from popatlas.functions.sql import double, literal

# Lower bounds of density classes 1 to 13 in inhabitants per km², and fill colours for classes 0 to 13.
CLASS_BREAKS = (10, 20, 40, 80, 160, 320, 640, 1200, 2400, 4800, 9600, 19200, 38400)
CLASS_FILLS = (
    "#00ff00",
    "#00dd00",
    "#00cc00",
    "#00bb00",
    "#00aa00",
    "#009900",
    "#008800",
    "#007700",
    "#006600",
    "#005500",
    "#004400",
    "#003300",
    "#002200",
    "#001100",
)

# Other colours and legend text.
UNKNOWN_FILL = "#ff8c00"
BACKGROUND_FILL = "#ffffff"
OUTLINE_STROKE = "#ffffff"
BORDER_STROKE = "#ff0000"
TEXT_COLOUR = "#000000"
LEGEND_TITLE = "Persons per km²"
UNKNOWN_CAPTION = "No population tag in OpenStreetMap found"
DENSITY_UNIT = "/km²"
ATTRIBUTION = "Population per square kilometre - © OpenStreetMap contributors, ODbL"

# Outlines and regular labels are hidden at or above this scale denominator.
DETAIL_MAX_SCALE = 400000


class Layer(NamedTuple):
    """A map layer with its draw order and the scale denominator at or above which it is hidden."""

    number: int
    name: str
    enabled: bool = True
    max_scale: int | None = None


LAYERS = (
    Layer(1, "unknown"),
    Layer(2, "choropleth"),
    Layer(3, "outlines", max_scale=DETAIL_MAX_SCALE),
    Layer(4, "borders"),
    Layer(5, "mask", enabled=False),
    Layer(6, "extreme_labels"),
    Layer(7, "labels", max_scale=DETAIL_MAX_SCALE),
)


class LegendEntry(NamedTuple):
    """A density class covering the half-open interval ``[lo, hi)``; None means unbounded."""

    class_id: int | None
    fill: str
    lo: float | None
    hi: float | None
    caption: str


def build_legend_entries(breaks: Sequence[float] = CLASS_BREAKS) -> list[LegendEntry]:
    """Return one legend entry per density class, followed by an entry for unknown density."""
    entries = []
    for class_id, (fill, lo, hi) in enumerate(
        zip(get_class_fills(breaks), (None, *breaks), (*breaks, None))
    ):
        caption = (
            f"<{hi:.0f}"
            if lo is None
            else f"≥ {lo:.0f}" if hi is None else f"[{lo:.0f}-{hi:.0f}["
        )
        entries.append(LegendEntry(class_id, fill, lo, hi, caption))
    return [*entries, LegendEntry(None, UNKNOWN_FILL, None, None, UNKNOWN_CAPTION)]


def get_class_fills(breaks: Sequence[float]) -> Sequence[str]:
    """Return each class's fill colour; raise if the breaks are empty, too many or not strictly increasing."""
    if not 0 < len(breaks) < len(CLASS_FILLS) or list(breaks) != sorted(set(breaks)):
        raise ValueError(
            f"Give 1 to {len(CLASS_BREAKS)} rising class breaks, not {list(breaks)}"
        )
    return CLASS_FILLS[: len(breaks) + 1]


def density_class(breaks: Sequence[float] = CLASS_BREAKS) -> str:
    """The number of class breaks at or below ``population_per_km2``; null for an unknown density."""
    return lookup_by_density_class(breaks, range(len(breaks) + 1), None)


def density_fill(breaks: Sequence[float] = CLASS_BREAKS) -> str:
    """The colour of ``population_per_km2``, orange if it is unknown."""
    return lookup_by_density_class(breaks, get_class_fills(breaks), UNKNOWN_FILL)


def lookup_by_density_class(
    breaks: Sequence[float], values: Sequence, unknown_value: str | int | None
) -> str:
    """The one of ``values`` that belongs to the class of ``population_per_km2``."""
    when_clauses = (
        f"WHEN population_per_km2 < {double(hi)} THEN {literal(value)}"
        for hi, value in zip(breaks, values)
    )
    return f"""CASE WHEN population_per_km2 IS NULL THEN {literal(unknown_value)}
        {" ".join(when_clauses)} ELSE {literal(values[-1])} END"""


def label_text(unit: str = "") -> str:
    """Build a two-line label: the name, then the density as a plain integer. A null leaves its line empty."""
    density_str = "CAST(CAST(population_per_km2 AS DECIMAL(38, 0)) AS STRING)"
    return rf"concat(coalesce(name, ''), '\n', coalesce(concat({density_str}, '{unit}'), ''))"
