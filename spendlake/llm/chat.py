"""Format conversations as training windows of a bounded number of tokens, with a loss mask.

Prefix sums of the turns' tokens give every turn its place. Windows are filled greedily and end between turns.
Each begins with the system turn and repeats the last turns of its predecessor as history; a reply is under the
loss mask only in the one window in which it is new.

Only built-in functions are used. A conversation is first cut into sections of some windows' worth of tokens, so
no task or row ever holds a long one whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.chat_template import ChatTemplate
from spendlake.llm.frames import text, evaluate_once
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_running_sum
from spendlake.runtime import materialize

SYSTEM, ASSISTANT = "system", "assistant"
# What the marks and the role of a turn cost.
TURN_OVERHEAD_TOKENS = 4
_SECTION_KEY = ["conv_id", "section", "is_split"]


def estimate_tokens(texts: Column) -> Column:
    """A cautious count without a vocabulary: a token is up to four ASCII letters or three digits, or one other sign."""
    return F.regexp_count(texts, F.lit(r"(?s) ?(?:[A-Za-z]{1,4}|[0-9]{1,3}|.)"))


def format_windows(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    template: ChatTemplate = ChatTemplate(),
    text_tokens: Column | None = None,
    section_windows: int = 32,
) -> DataFrame:
    """Turn rows (``conv_id``, ``turn``, ``role``, ``text``) into one row per window.

    A window has its ``conv_id``, its ``section`` and its number there (``window``), the formatted ``text``,
    ``n_tokens``, the number of leading turns that are repeats (``n_repeated``), and as ``loss_spans`` the
    ``start`` and exclusive ``end`` in code points of each new assistant text. ``is_split`` is false where the
    conversation has one section only. ``text_tokens`` counts a row's text, by default by ``estimated_tokens``.

    A system turn that opens a conversation stands in all its windows. History is the most whole turns that fit
    in ``history_tokens`` and in the budget. Within a section, a prompt and its reply share a window if they can.
    No turn is cut: one that does not fit beside the system turn gets a window that exceeds ``max_tokens``.

    Turns are ordered by ``turn`` with null last, then by role and text. A null role or text is empty, repeated
    rows are repeated turns, and the rows without a ``conv_id`` are one conversation. Other columns are ignored.
    An empty table gives no window.
    """
    section_tokens = section_windows * max_tokens
    counted = (
        estimate_tokens(text())
        if text_tokens is None
        else F.greatest(text_tokens, F.lit(0))
    )
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    tokens = (counted.cast("long") + TURN_OVERHEAD_TOKENS).alias("tokens")
    turns = turns.select("conv_id", "turn", role, text().alias("text"), tokens)

    sizes = turns.groupBy("conv_id").agg(F.sum("tokens").alias("tokens"))
    long = materialize(
        sizes.filter(F.col("tokens") > section_tokens).select("conv_id"),
        "long-conversations",
    )
    whole = lookup(turns, long, ["conv_id"], "left_anti").withColumns(
        {"section": F.lit(0), "is_split": F.lit(False)}
    )
    split = _assign_sections(
        lookup(turns, long, ["conv_id"], "left_semi"), section_tokens, history_tokens
    )

    so_far = (
        Window.partitionBy(*_SECTION_KEY)
        .orderBy(*_turn_sort_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn = F.struct(
        (F.col("end") - F.col("tokens")).alias("start"),
        "end",
        "role",
        template.header(F.col("role")).alias("header"),
        template.escape(F.col("text")).alias("body"),
    )
    sections = (
        whole.unionByName(split, allowMissingColumns=True)
        .withColumn("end", F.coalesce("end", F.sum("tokens").over(so_far)))
        .groupBy(*_SECTION_KEY)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    opening = F.col("turns")[0]
    system = F.when(
        (opening["start"] == 0) & (opening["role"] == SYSTEM), opening["end"]
    ).otherwise(0)
    spans = _window_spans(F.col("section") * section_tokens, max_tokens, history_tokens)
    windows = F.transform("spans", lambda span: _render_window(span, template))
    return (
        sections.withColumn("system", system)
        .withColumn("spans", spans)
        .select(*_SECTION_KEY, F.posexplode(windows).alias("window", "rendered"))
        .select("conv_id", "section", "window", "rendered.*", "is_split")
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Undo ``format_windows`` from its texts and masks alone, to verify them.

    Gives per section the ``turns`` (``role``, ``text``) that are new there, the unescaped ``targets`` under the
    loss mask, and the number of windows and of formatted characters.
    """

    def target(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, place: place >= F.col("n_repeated")
    )
    read = F.struct(
        "window",
        new_turns.alias("turns"),
        F.transform("loss_spans", target).alias("targets"),
    )
    return (
        windows.groupBy(*_SECTION_KEY)
        .agg(
            F.sort_array(F.collect_list(read)).alias("read"),
            F.count("*").alias("n_windows"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumns({name: F.flatten(f"read.{name}") for name in ("turns", "targets")})
        .drop("read")
    )


def _turn_sort_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text", "tokens"]


def _assign_sections(
    turns: DataFrame, section_tokens: int, history_tokens: int
) -> DataFrame:
    """Each turn with its ``end``, in the ``section`` in which it starts and in all others that may repeat it."""
    placed = with_running_sum(
        turns, ["conv_id"], _turn_sort_order(), F.col("tokens"), "end"
    )
    start = F.col("end") - F.col("tokens")
    own, last = (
        F.floor(place / section_tokens) for place in (start, start + history_tokens)
    )
    is_system = (start == 0) & (F.col("role") == SYSTEM)
    others = placed.filter(~is_system).withColumn(
        "section", F.explode(F.sequence(own, last))
    )
    occupied = placed.select("conv_id", own.alias("section")).distinct()
    systems = lookup(occupied, placed.filter(is_system), ["conv_id"], "inner")
    return others.unionByName(systems).withColumn("is_split", F.lit(True))


def _window_spans(
    section_start: Column, max_tokens: int, history_tokens: int
) -> Column:
    """The windows over ``turns``, in tokens: where each begins (``reach``), has its ``first`` new turn and ends."""
    turns, system = F.col("turns"), F.col("system")
    room = max_tokens - system

    def with_need(turn: Column, place: Column) -> Column:
        reply = F.get(turns, place + 1)
        paired = (
            (turn["role"] != ASSISTANT)
            & (reply["role"] == ASSISTANT)
            & (reply["end"] - turn["start"] <= room)
        )
        need = F.when(paired, reply["end"]).otherwise(turn["end"])
        return F.struct(
            turn["start"].alias("start"), turn["end"].alias("end"), need.alias("need")
        )

    def add(spans: Column, turn: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        extended = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), last.withField("end", turn["end"])
        )
        earliest = F.least(
            F.greatest(turn["start"] - history_tokens, turn["need"] - room),
            turn["start"],
        )
        reach = F.greatest(
            F.array_min(F.filter(turns["start"], lambda start: start >= earliest)),
            system,
        )
        opened = F.struct(
            reach.alias("reach"), turn["start"].alias("first"), turn["end"].alias("end")
        )
        fits = (turn["need"] - last["reach"] <= room) | (last["end"] == system)
        return F.when(fits, extended).otherwise(F.array_append(spans, opened))

    new_turns = F.filter(
        F.transform(turns, with_need), lambda turn: turn["start"] >= section_start
    )
    return F.aggregate(
        new_turns,
        F.array().cast("array<struct<reach: long, first: long, end: long>>"),
        add,
    )


def _render_window(span: Column, template: ChatTemplate) -> Column:
    """The text and the loss mask of one window."""
    system = F.col("system")

    def is_shown(turn: Column) -> Column:
        return (turn["end"] <= system) | (turn["start"] >= span["reach"]) & (
            turn["end"] <= span["end"]
        )

    def mask(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        marked = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            (turn["role"] == ASSISTANT) & (turn["start"] >= span["first"]), marked
        ).otherwise(state["spans"])
        return F.struct((end + len(template.end)).alias("length"), spans.alias("spans"))

    def describe(shown: Column) -> Column:
        marked = F.transform(
            shown,
            lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.end)),
        )
        blank = F.struct(
            F.lit(0).alias("length"),
            F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
        )
        return F.struct(
            F.array_join(marked, "").alias("text"),
            (system + span["end"] - span["reach"]).alias("n_tokens"),
            F.size(F.filter(shown, lambda turn: turn["start"] < span["first"])).alias(
                "n_repeated"
            ),
            F.aggregate(shown, blank, mask)["spans"].alias("loss_spans"),
        )

    return evaluate_once(F.filter("turns", is_shown), describe)
