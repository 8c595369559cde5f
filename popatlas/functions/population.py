"""SQL expressions for parsing and validating the free-text ``population`` tag."""


def is_ascii_digits(column: str = "population") -> str:
    """Check that a string contains only ASCII digits, with no trailing newline. False for null."""
    return rf"coalesce({column} RLIKE r'\A[0-9]+\z', false)"


def parse_population(column: str = "population") -> str:
    """Parse a tag as an integer; null unless it is all digits and fits in a 32-bit INT."""
    return f"if({is_ascii_digits(column)}, try_cast({column} AS INT), NULL)"


def parse_number_lenient(column: str) -> str:
    """Parse an integer the way a database cast does, allowing a sign and surrounding whitespace."""
    return rf"try_cast(regexp_extract({column}, r'\A\s*([+-]?[0-9]+)\s*\z', 1) AS INT)"


def rounded_density(population: str = "population", area: str = "area_km2") -> str:
    """Return the population per km², rounded half to even. Adding zero normalises -0.0 to 0.0."""
    return f"(rint(try_divide({population}, {area})) + 0D)"


def classify_population_error(column: str = "population") -> str:
    """Return the error category of an invalid population tag."""
    return rf"""CASE
        WHEN {is_ascii_digits(column)} THEN 'overflow'
        WHEN {column} RLIKE r'\A[ \t\r\n]*\z' THEN 'blank'
        WHEN {column} RLIKE r'\A[ \t\r\n]*[0-9]+[ \t\r\n]*\z' THEN 'padded'
        WHEN {column} RLIKE r'\A[+-][0-9]+\z' THEN 'signed'
        WHEN {column} RLIKE r'\A[0-9]{{1,3}}(?:[,. ][0-9]{{3}})++\z' THEN 'grouped'
        ELSE 'other' END"""


def suggested_population(
    column: str = "population", error_type: str = "problem"
) -> str:
    """Return the corrected value of an invalid tag if the intended number is unambiguous, otherwise null."""
    is_fixable = f"{error_type} IN ('padded', 'grouped') OR {error_type} = 'signed' AND startswith({column}, '+')"
    return f"if({is_fixable}, try_cast(regexp_replace({column}, '[^0-9]', '') AS INT), NULL)"
