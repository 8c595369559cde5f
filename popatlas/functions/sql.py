"""General building blocks for SQL expressions."""

from collections.abc import Iterable


def double(value: float) -> str:
    """A double literal; a bare decimal number would be read as a DECIMAL."""
    return f"({float(value)!r}D)"


def literal(value: str | int | bool | None) -> str:
    """A constant as SQL text."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def is_in(column: str, texts: Iterable[str]) -> str:
    """Whether a column equals one of some texts; never true if there are none."""
    return f"{column} IN ({', '.join(literal(str(text)) for text in texts) or 'NULL'})"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is computed once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(values: str) -> str:
    """The sum of an array of doubles."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def dedupe_consecutive(items: str) -> str:
    """An array with each run of equal items reduced to one."""
    return let(
        "items", items, "filter(items, (item, i) -> i = 0 OR item != items[i - 1])"
    )


def drop_last(items: str) -> str:
    return f"slice({items}, 1, size({items}) - 1)"


def drop_first(items: str) -> str:
    return f"slice({items}, 2, size({items}) - 1)"


def utc_date(timestamp: str) -> str:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
