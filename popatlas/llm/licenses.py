"""Detect licence texts and notices by the SHA-256 digest of their normalised text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from popatlas.functions.sql import let, literal
from popatlas.llm.columns import quoted, text_or_empty
from popatlas.llm.license_texts import build_license_catalogue
from popatlas.llm.scratch import materialise
from popatlas.operators.grouping import aggregate
from popatlas.runtime import repartition_if_small

# Broadcast the catalogue if it has at most this many digests (about 20 MB).
MAX_BROADCAST_DIGESTS = 200_000

# Equivalent spellings of word stems, matched after spaces and punctuation have been stripped.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# (prefix, suffix) phrases that surround the owner's name in permissive licences.
OWNER_DELIMITERS = (
    ("neither the name of", "nor the names of"),
    ("this software is provided by", "as is and any"),
    ("event shall", "be liable for any"),
)
MAX_OWNER_CHARS = 80

_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\)[ \t]*+[0-9]{4}|©).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a licence catalogue.

    ``known_licenses`` is a table accepted by ``compute_license_digests`` and defaults to the result of
    ``build_license_catalogue``. Returns the id, the ``digest`` of the full normalised text, the ``license``
    matching the full text, if any, and the sorted ``notices`` matching its paragraphs and lines. The owner's
    name may vary, but any other added or changed word prevents a match.

    Null text is treated as empty, and empty normalised text matches nothing. Rows are deduplicated by id
    (including null) and normalised text. Other columns are ignored.
    """
    catalogue = materialise(
        compute_license_digests(
            build_license_catalogue(docs.sparkSession)
            if known_licenses is None
            else known_licenses
        )
    )
    if catalogue.count() <= MAX_BROADCAST_DIGESTS:
        catalogue = broadcast(catalogue)

    passages_expr = (
        r"array_remove(array_union(split(plain, '\n\n'), split(plain, '\n')), '')"
    )
    digests_expr = f"struct({_digest('plain')} AS whole, transform({passages_expr}, passage -> {_digest('passage')}) AS parts)"
    texts = repartition_if_small(
        docs.selectExpr(f"{quoted(id_column)} AS id", f"{quoted(text_column)} AS text")
    )
    matches = (
        texts.selectExpr(
            "id",
            f"inline(array({let('plain', normalise_license_text('text'), digests_expr)}))",
        )
        .selectExpr(
            "id", "whole", "posexplode(array_prepend(parts, whole)) AS (place, digest)"
        )
        .join(catalogue, "digest", "left")
        .filter("place = 0 OR license IS NOT NULL")
    )
    return aggregate(
        matches,
        ["id", "whole"],
        "min(license) FILTER (WHERE place = 0) AS license",
        "sort_array(collect_set(license) FILTER (WHERE place > 0)) AS notices",
    ).toDF(id_column, "digest", "license", "notices")


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return one ``license`` per digest, using the precomputed ``digest`` if present and hashing ``text`` otherwise.

    Only one of ``digest`` and ``text`` is required. Empty texts are dropped. If several licences share a digest,
    the name that sorts first is kept.
    """
    digest_exprs = {"digest": "digest", "text": _digest(normalise_license_text("text"))}
    available_exprs = [
        expr for column, expr in digest_exprs.items() if column in catalogue.columns
    ]
    if not available_exprs:
        raise ValueError("A catalogue of licences needs a column named text or digest")
    entries = catalogue.selectExpr(
        "license", f"coalesce({', '.join(available_exprs)}) AS digest"
    ).filter("digest != sha2('', 256)")
    return aggregate(entries, ["digest"], "min(license) AS license")


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one ``<identifier>.txt`` file per licence, as in the SPDX list."""
    license_expr = r"regexp_replace(url_decode(replace(_metadata.file_name, '+', '%2B')), '\.txt$', '') AS license"
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").selectExpr(
        license_expr, "value AS text"
    )


def normalise_license_text(text_expr: str) -> str:
    """Build a SQL expression that normalises licence text for matching.

    It lowercases the text, keeps only letters, digits and newlines, standardises spelling, and removes
    copyright lines and owner names.
    """
    normalised_expr = rf"replace(replace(replace(lower({text_or_empty(text_expr)}), '\r\n', '\n'), '\r', '\n'), '&', 'and')"
    for pattern in (_COPYRIGHT_LINE_PATTERN, r"[^\p{L}\p{N}\n]+"):
        normalised_expr = f"regexp_replace({normalised_expr}, {literal(pattern)}, '')"
    for variant, preferred in SPELLING_VARIANTS.items():
        normalised_expr = f"replace({normalised_expr}, '{variant}', '{preferred}')"
    for prefix, suffix in OWNER_DELIMITERS:
        # Java only uses its fast literal search if the pattern starts with four or more letters outside any group.
        first_word, rest = prefix.split(" ", 1)
        pattern = (
            f"{first_word}( {rest})(?s).{{1,{MAX_OWNER_CHARS}}}?({suffix})".replace(
                " ", r"\n*+"
            )
        )
        normalised_expr = (
            f"regexp_replace({normalised_expr}, {literal(pattern)}, '{first_word}$1$2')"
        )
    return rf"regexp_replace({normalised_expr}, 'copyright(\n*)owner', 'copyright$1holder')"


def _digest(normalised_expr: str) -> str:
    """Build a SQL expression for the SHA-256 digest of normalised text, ignoring line breaks."""
    return rf"sha2(replace({normalised_expr}, '\n', ''), 256)"
