r"""Chat transcripts as training windows within a token budget, made with SQL functions only.

A turn is written ``<|start|>role<|body|>text<|end|>``. Where a role or text holds one of these control strings, or
one of the ``<s>`` and ``[INST]`` family, a backslash is put after its first character: ``<\|end|>``, ``[\INST]``.
Backslashes that already stand there gain one more, so the escape can be undone and other text is never changed.

The windows are those of one greedy walk along each conversation. To spread a long one over tasks, the prefix sums of
its tokens cut it into overlapping stretches. Each stretch works out where the walk would leave it for every turn at
which it might enter, and these maps are composed by doubling. So the cuts never show in the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.expressions import let, prefix_scan, prefix_max
from skyledger.llm.support.frames import stored
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshot
from skyledger.operators.windows import (
    SplitWindow,
    last_non_null,
    row_number,
    running_sum,
)

START = "<|start|>"
BODY = "<|body|>"
END = "<|end|>"

# The first character of a control string, escaped or not.
_CONTROL_TOKEN_PATTERN = (
    r"(<(?=\\*+(?:\|(?:start|body|end)\||/?s)>)|\[(?=\\*+/?INST\]))"
)
_TURN_SCHEMA = (
    "struct<number: bigint, role: string, head: string, body: string, n_tokens: bigint>"
)
_OWN_TURN_INDICES_SQL = "sequence(n_history, n_history + n_own - 1)"
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "opening", "text_hash"]


@dataclass(frozen=True)
class WindowBudget:
    """A window holds ``max_tokens``. Of these, the last ``history_turns`` before it may take ``history_tokens``.

    ``windows_per_stretch`` bounds how much of a conversation meets in one row, and changes no window.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 512
    windows_per_stretch: int = 64

    def __post_init__(self):
        if min(self.max_tokens, self.windows_per_stretch) < 1 or self.history_turns < 0:
            raise ValueError(
                "A window and a stretch must have room, and the history cannot be negative"
            )

    @property
    def stretch_tokens(self) -> int:
        """The length of a stretch. A turn beyond the budget counts as just beyond it, so every stretch holds one."""
        return self.windows_per_stretch * (self.max_tokens + 1)


def format_turn() -> Column:
    """The ``role`` and ``text`` of a row as they stand in a window, for counting their tokens beforehand."""
    return F.concat(
        _format_turn_header(), escape_control_tokens(_given("text")), F.lit(END)
    )


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window's ``text`` opens with ``n_context_turns``: the system turn in force, then as much history as fits. Then
    come ``n_turns`` new ones, from the conversation's ``first_turn``, counted from 0. ``loss_spans`` covers the new
    assistant texts, in code points with the end excluded, so each is a target exactly once. A turn that does not fit
    is never cut: it gets a window of its own that is ``over_budget``.

    ``tokens`` gives the size of each ``written_turn``. Where it is absent or null, the bytes stand in. No byte-level
    vocabulary needs more tokens than that, so the budget holds for all of them; stored counts fill the windows better.

    Null texts and roles are empty, null turn numbers come last, and a null ``conv_id`` is one conversation. Repeated
    rows are all turns; those of equal number follow in a fixed order, by role first. Other columns are ignored, and
    an empty table gives no windows.
    """
    stretches = _with_chunk_entry_offsets(
        _with_turn_sizes(turns, tokens, budget), budget
    )
    windows = stretches.selectExpr("conv_id", f"inline({_select_windows_sql(budget)})")
    ends = prefix_scan(
        f"transform(turns, turn -> length(turn.head) + length(turn.body) + {len(END)})"
    )
    span = f"struct(ends[i] - {len(END)} - length(turn.body) AS start, ends[i] - {len(END)} AS end)"
    targets = f"transform(turns, (turn, i) -> IF(i >= n_context_turns AND turn.role = 'assistant', {span}, NULL))"
    return windows.selectExpr(
        "conv_id",
        "turns[n_context_turns].number AS first_turn",
        "n_context_turns",
        "size(turns) - n_context_turns AS n_turns",
        f"array_join(transform(turns, turn -> concat(turn.head, turn.body, '{END}')), '') AS text",
        f"{let(f'array_compact({targets})', ends=ends)} AS loss_spans",
        "n_tokens",
        f"n_tokens > {budget.max_tokens} AS over_budget",
    )


def escape_control_tokens(text: Column | str) -> Column:
    """The text without any control string in it."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape_control_tokens(text: Column | str) -> Column:
    """The text as it was before ``escaped``."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def parse_turns(formatted: Column | str) -> Column:
    """The original ``role`` and ``text`` of every turn in a window."""

    def part(turn: Column, number: int) -> Column:
        return unescape_control_tokens(
            F.split_part(
                F.substr(turn, F.lit(len(START) + 1)), F.lit(BODY), F.lit(number)
            )
        )

    turns = F.filter(F.split(formatted, rf"\Q{END}\E"), lambda turn: turn != "")
    return F.transform(
        turns,
        lambda turn: F.struct(part(turn, 1).alias("role"), part(turn, 2).alias("text")),
    )


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """The original text under a window's loss mask."""
    pieces = F.transform(
        loss_spans,
        lambda span: unescape_control_tokens(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(pieces, "")


def _given(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _format_turn_header() -> Column:
    return F.concat(F.lit(START), escape_control_tokens(_given("role")), F.lit(BODY))


def _with_turn_sizes(
    turns: DataFrame, tokens: Column | None, budget: WindowBudget
) -> DataFrame:
    text = _given("text")
    n_bytes = F.octet_length(format_turn())
    order = [
        F.isnull("turn"),
        F.col("turn"),
        _given("role"),
        F.left(text, F.lit(32)),
        F.xxhash64(text),
    ]
    rows = turns.select(
        "conv_id",
        *(value.alias(name) for value, name in zip(order, _TURN_SORT_COLUMNS)),
        _format_turn_header().alias("head"),
        escape_control_tokens(text).alias("body"),
        F.greatest(n_bytes if tokens is None else F.coalesce(tokens, n_bytes), F.lit(1))
        .cast("long")
        .alias("n_tokens"),
    )
    return rows.withColumn("size", F.least("n_tokens", F.lit(budget.max_tokens + 1)))


def _with_chunk_entry_offsets(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """The stretches, each with its ``entry``: how many of its turns the last window of the one before it holds."""
    # Within a struct, null joins with null.
    key = {"conversation": F.struct("conv_id")}
    in_order = SplitWindow(rows, ["conv_id"], _TURN_SORT_COLUMNS)
    totals = rows.withColumns(key).groupBy(*key).agg(F.sum("size").alias("total"))
    long = snapshot(
        totals.filter(F.col("total") > budget.stretch_tokens), longest=F.max("total")
    )
    stretches = _chunk_turns(rows, in_order, budget)
    if not long.n_rows:
        return stretches.withColumn("entry", F.lit(0))

    of_long = _chunk_turns(
        lookup_join(rows.withColumns(key), long, list(key), "left_semi"),
        in_order,
        budget,
    )
    maps = stored(
        of_long.withColumns(key).selectExpr(
            *key, "stretch", f"{_exit_offsets_sql(budget)} AS exits"
        )
    )
    for level in range(
        (long.metrics["longest"] // budget.stretch_tokens - 1).bit_length()
    ):
        earlier = maps.selectExpr(
            *key, f"stretch + {1 << level} AS stretch", "exits AS entries"
        )
        composed = (
            "coalesce(transform(entries, entry -> get(exits, entry)), exits) AS exits"
        )
        maps = stored(
            maps.join(earlier, [*key, "stretch"], "left").selectExpr(
                *key, "stretch", composed
            )
        )
    entries = maps.selectExpr(*key, "stretch + 1 AS stretch", "exits[0] AS entry")
    return lookup_join(
        stretches.withColumns(key), entries, [*key, "stretch"], like=entries
    ).fillna({"entry": 0})


def _chunk_turns(
    rows: DataFrame, in_order: SplitWindow, budget: WindowBudget
) -> DataFrame:
    """Bounded arrays of ``turns``: ``n_history`` earlier ones, ``n_own``, and later ones that a window may reach.

    The first ``n_shared`` of its own turns are in reach of the stretch before. ``system`` is in force at the first.
    """
    length = budget.stretch_tokens
    reach = budget.max_tokens
    contents = ["role", "head", "body", "n_tokens"]
    system = F.when(
        F.col("role") == "system", F.struct(F.lit(-1), *contents).cast(_TURN_SCHEMA)
    )
    numbered = in_order.apply(
        rows,
        number=row_number(),
        end=running_sum(F.col("size")),
        system=last_non_null(system),
    )

    own = f"(end - size) div {length}"
    offset = f"(end - size) % {length}"
    is_shared = f"{offset} <= {reach}"
    is_history = f"{offset} >= {length - reach}"
    placed = numbered.selectExpr(
        "conv_id",
        f"CAST(struct(number - 1, {', '.join(contents)}) AS {_TURN_SCHEMA}) AS turn",
        f"IF({is_shared} AND {own} > 0, system, NULL) AS system",
        f"{own} AS own",
        f"{is_shared} AS is_shared",
        f"explode(sequence(greatest({own} - INT({is_shared}), 0), {own} + INT({is_history}))) AS stretch",
    )
    stretches = placed.groupBy("conv_id", "stretch").agg(
        F.expr("sort_array(collect_list(turn)) AS turns"),
        F.expr("INT(count_if(stretch > own)) AS n_history"),
        F.expr("INT(count_if(stretch = own)) AS n_own"),
        F.expr("INT(count_if(stretch = own AND is_shared)) AS n_shared"),
        F.expr("min_by(system, IF(stretch = own, turn.number, NULL)) AS system"),
    )
    return stretches.filter("n_own > 0")


def _window(budget: WindowBudget) -> str:
    """The window whose new turns begin at ``first``. Where they end is found by a binary search of the prefix sums."""
    reach = (
        f"least(first, greatest(first - {budget.history_turns}, systems[first] + 1))"
    )
    history_fits = f"sums[first] - sums[i] <= {budget.history_tokens} AND sums[first + 1] - sums[i] <= room"
    further = "known + shiftleft(1, bit)"
    step = f"(known, bit) -> IF(get(sums, {further}) - sums[since] <= room, {further}, known)"
    return let(
        "struct(retained AS retained, since AS since, first AS first, until AS until)",
        retained="IF(systems[first] = first, NULL, coalesce(get(turns, systems[first]), system))",
        room=f"{budget.max_tokens} - zeroifnull(retained.n_tokens)",
        since=f"least(first, array_min(filter(sequence({reach}, first), i -> {history_fits})))",
        until=f"aggregate(sequence(INT(log2(size(turns))), 0, -1), first + 1, {step})",
    )


def _exit_offsets_sql(budget: WindowBudget) -> str:
    """For each entry into a stretch, the entry into the next one. The jumps from window to window are doubled."""
    jumps = f"transform({_OWN_TURN_INDICES_SQL}, first -> {_window(budget)}.until - n_history)"
    doubled = "(jumps, n) -> transform(jumps, at -> IF(at < n_own, jumps[at], at))"
    leaving = f"aggregate(sequence(0, INT(log2(n_own))), {jumps}, {doubled})"
    return _with_prefix_sums(
        f"transform(slice({leaving}, 1, n_shared), at -> at - n_own)"
    )


def _select_windows_sql(budget: WindowBudget) -> str:
    """Walk through a stretch and open a window at each turn ``first`` that the one before does not hold."""
    none = f"CAST(array() AS array<struct<retained: {_TURN_SCHEMA}, since: int, first: int, until: int>>)"
    is_held = "first < coalesce(try_element_at(chosen, -1).until, n_history + entry)"
    step = f"(chosen, first) -> IF({is_held}, chosen, concat(chosen, array({_window(budget)})))"
    contents = """struct(
        concat(array_compact(array(w.retained)), slice(turns, w.since + 1, w.until - w.since)) AS turns,
        INT(w.retained IS NOT NULL) + w.first - w.since AS n_context_turns,
        zeroifnull(w.retained.n_tokens) + sums[w.until] - sums[w.since] AS n_tokens)"""
    return _with_prefix_sums(
        f"transform(aggregate({_OWN_TURN_INDICES_SQL}, {none}, {step}), w -> {contents})"
    )


def _with_prefix_sums(body: str) -> str:
    return let(
        body,
        sums=prefix_scan("concat(array(0L), turns.n_tokens)"),
        systems=prefix_max(
            "transform(turns, (turn, i) -> IF(turn.role = 'system', i, -1))"
        ),
    )
