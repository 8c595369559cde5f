"""Training texts from chat logs, without the snapshots that were logged on the way to a longer conversation.

Every step is SQL. Turns are gathered in *parts* of a bounded range of turn numbers, so a conversation of any
length is spread over tasks; only one summary row per part is accumulated along it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from popatlas.functions.sql import let, literal
from popatlas.llm.columns import quoted, text_or_empty
from popatlas.llm.scratch import materialise
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_lookup

TURNS_PER_PART = 1024

_PART_KEY = ["conv", "part"]
_HASH_COLUMNS = ("high", "low")
_SIGNATURE_COLUMNS = ["n_turns", *_HASH_COLUMNS]


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``opening``, role, ``divider``, text, ``closing``."""

    opening: str
    divider: str
    closing: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that are no prefix of a longer one; of identical ones, that with the lowest id.

    Conversations are compared by the roles and texts of their turns, in order, whatever the turn numbers are.
    There is a row for each ``part``, the turn number divided by ``part_turns``, so usually one per conversation:
    the id, ``part``, ``n_turns`` and ``n_copies`` of the conversation, ``text``, and ``loss_spans``, the
    character offsets ``start`` and ``stop`` of each text of ``trained_role`` with its closing.

    A null text is empty and a null role is "unknown". A row with a null id or turn number has no place in a
    conversation and is left out. Repeated rows count once; different rows of one turn number are ordered by
    role and text. Other columns are ignored.
    """
    messages = turns.selectExpr(
        f"{quoted(id_column)} AS conv",
        f"CAST({quoted(turn_column)} AS BIGINT) AS turn",
        f"coalesce(CAST({quoted(role_column)} AS STRING), 'unknown') AS role",
        f"{text_or_empty(quoted(text_column))} AS text",
    ).dropna(subset=["conv", "turn"])
    in_order = "sort_array(collect_set(struct(turn, role, text))) AS messages"
    parts = materialise(
        aggregate(messages, ["conv", f"turn DIV {part_turns} AS part"], in_order)
    )

    prefixes = materialise(_compute_prefix_hashes(parts))
    whole = aggregate(
        prefixes.filter("is_whole"),
        _SIGNATURE_COLUMNS,
        "min(conv) AS conv",
        "count(*) AS n_copies",
    )
    maximal = whole.join(
        prefixes.filter("NOT is_whole").select(_SIGNATURE_COLUMNS).distinct(),
        _SIGNATURE_COLUMNS,
        "left_anti",
    )
    return join_lookup(parts, maximal, "conv").selectExpr(
        f"conv AS {quoted(id_column)}",
        "part",
        "n_turns",
        "n_copies",
        *_render_exprs(template, trained_role),
    )


def _compute_prefix_hashes(parts: DataFrame) -> DataFrame:
    """Give each prefix of each conversation its ``n_turns`` and a 128-bit hash.

    The hash rolls on by an exclusive or with the hash of the next turn and its position. That is associative,
    so each part rolls on its own and takes in the total of the parts before it.
    """

    def hashed(*values: str) -> str:
        halves = (
            f"xxhash64('{half}', {', '.join(values).format(half=half)}) AS {half}"
            for half in _HASH_COLUMNS
        )
        return f"struct({', '.join(halves)})"

    earlier = "OVER (PARTITION BY conv ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    digests = parts.selectExpr(
        *_PART_KEY, f"transform(messages, m -> {hashed('m.role', 'm.text')}) AS digests"
    )
    counts = parts.selectExpr(*_PART_KEY, "size(messages.turn) AS n").selectExpr(
        *_PART_KEY,
        f"coalesce(sum(n) {earlier}, 0) AS n_before",
        "sum(n) OVER (PARTITION BY conv) AS n_all",
    )
    terms = materialise(
        digests.join(counts, _PART_KEY)
        .selectExpr("* EXCEPT (digests)", "posexplode(digests) AS (place, digest)")
        .selectExpr("*", "n_before + place + 1 AS n_turns")
        .selectExpr(
            *_PART_KEY,
            "n_turns",
            "n_turns = n_all AS is_whole",
            f"{hashed('n_turns', 'digest.{half}')} AS term",
        )
    )
    totals = aggregate(
        terms, _PART_KEY, *(f"bit_xor(term.{half}) AS {half}" for half in _HASH_COLUMNS)
    )
    before = totals.selectExpr(
        *_PART_KEY,
        *(
            f"coalesce(bit_xor({half}) {earlier}, 0) AS {half}"
            for half in _HASH_COLUMNS
        ),
    )
    rolling = "OVER (PARTITION BY conv, part ORDER BY n_turns)"
    return terms.join(before, _PART_KEY).selectExpr(
        "conv",
        "n_turns",
        "is_whole",
        *(
            f"{half} ^ bit_xor(term.{half}) {rolling} AS {half}"
            for half in _HASH_COLUMNS
        ),
    )


def _render_exprs(template: ChatTemplate, trained_role: str) -> tuple[str, str]:
    opening, divider, closing = map(literal, template)
    text = f"array_join(transform(messages, m -> concat({opening}, m.role, {divider}, m.text, {closing})), '')"
    length = f"length(m.role) + length(m.text) + {len(''.join(template))}"
    ends = f"aggregate(messages, array(0L), (ends, m) -> array_append(ends, element_at(ends, -1) + {length}))"
    span = f"struct(ends[i + 1] - length(m.text) - {len(template.closing)} AS start, ends[i + 1] AS stop)"
    spans = f"array_compact(transform(messages, (m, i) -> if(m.role = {literal(trained_role)}, {span}, NULL)))"
    return f"{text} AS text", f"{let('ends', ends, spans)} AS loss_spans"
