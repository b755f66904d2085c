r"""Bring chat records of many layouts into one training text with a loss mask.

A record's layout is recognised by a fingerprint: the hash of its nested field paths, unknown
fields left out. The fingerprint selects a declarative mapping to turns of role and text.

Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and texts, every
control string of the usual chat templates gets a backslash after its opening bracket
(``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``), so that no text can open or end a
turn, and the original comes back by taking one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the opening bracket in <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"

#: Lists of messages that a record may hold.
MESSAGE_LISTS = ("messages", "conversations")
#: Field paths of a layout, in alphabetical order, and the turns they mean: role and where its text stands,
#: or the message list with its fields for role and text.
LAYOUTS: dict[tuple[str, ...], list[tuple[str, str]] | tuple[str, str, str]] = {
    ("role", "text"): [("$role", "text")],
    ("content", "role"): [("$role", "content")],
    ("messages", "messages.content", "messages.role"): ("messages", "role", "content"),
    ("conversations", "conversations.from", "conversations.value"): ("conversations", "from", "value"),
    ("input", "instruction", "output"): [("user", "instruction"), ("?user", "input"), ("assistant", "output")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("completion", "prompt"): [("user", "prompt"), ("assistant", "completion")],
    ("prompt", "response"): [("user", "prompt"), ("assistant", "response")],
    ("answer", "question"): [("user", "question"), ("assistant", "answer")],
}
#: Names that other layouts give to the three roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN = "struct<role:string,text:string>"
#: Texts are as long as a row can hold; by default, the JSON reader gives up after 20 million characters.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def fingerprint(record: Column) -> Column:
    """Hash of the known field paths of a JSON record."""
    known = F.array(*[F.lit(p) for p in sorted({p for paths in LAYOUTS for p in paths})])
    none = F.array().cast("array<string>")

    def within(name: str) -> Column:
        first = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
        return F.transform(F.coalesce(first, none), lambda key: F.concat(F.lit(f"{name}."), key))

    paths = F.concat(F.coalesce(F.json_object_keys(record), none), *map(within, MESSAGE_LISTS))
    return F.xxhash64(F.array_join(F.array_sort(F.array_intersect(paths, known)), "\n"))


def _turns(record: Column, mapping: list[tuple[str, str]] | tuple[str, str, str]) -> Column:
    if isinstance(mapping, tuple):
        name, role, text = mapping
        parsed = F.from_json(record, f"`{name}` array<struct<`{role}`:string,`{text}`:string>>", ANY_LENGTH)
        return F.transform(parsed[name], lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    fields = sorted({f for _, f in mapping} | {r[1:] for r, _ in mapping if r[0] == "$"})
    parsed = F.from_json(record, ", ".join(f"`{f}` string" for f in fields), ANY_LENGTH)
    turns = F.array(*[
        F.struct((parsed[role[1:]] if role[0] == "$" else F.lit(role.lstrip("?"))).alias("role"), parsed[text].alias("text"))
        for role, text in mapping
    ])
    optional = [i for i, (role, _) in enumerate(mapping) if role[0] == "?"]
    if not optional:
        return turns
    return F.filter(turns, lambda t, i: ~i.isin(optional) | (F.coalesce(F.length(t["text"]), F.lit(0)) > 0))


def canonical_turns(record: Column) -> Column:
    """Turns of a JSON record as an array of role and text; null for an unknown layout or no JSON.

    Null roles and texts become empty. Extra fields are ignored.
    """
    found = F.lit(None).cast(f"array<{TURN}>")
    seen = fingerprint(record)
    for paths, mapping in LAYOUTS.items():
        found = F.when(seen == F.xxhash64(F.lit("\n".join(paths))), _turns(record, mapping).cast(f"array<{TURN}>")).otherwise(found)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(
        found,
        lambda t: F.struct(
            F.coalesce(F.get(F.array(names[t["role"]]), F.lit(0)), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def formatted(records: DataFrame, conv_col: str = "conv_id", order_col: str = "turn", record_col: str = "record") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``records`` holds JSON records; those of one conversation follow each other by ``order_col``,
    ties by content. ``loss_spans`` lists start and length, in code points of ``formatted``, of
    each assistant text. Records of unknown layout count as having no turns. A null conversation
    id is a conversation of its own; an empty table gives no rows. The text of one conversation
    must fit into one row, as the result holds it whole.
    """
    turns = records.select(F.col(conv_col).alias("conv_id"), F.col(order_col).alias("_order"), F.posexplode_outer(canonical_turns(F.col(record_col))).alias("_at", "_turn"))
    role, text = escaped(F.col("_turn.role")), escaped(F.col("_turn.text"))
    pieces = turns.select(
        "conv_id", "_order", "_at",
        (F.col("_turn.role") == "assistant").alias("_learn"),
        F.concat(F.lit(START), role, F.lit(SEP)).alias("_head"),
        text.alias("_text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("_order", "_at", "_head", "_text")
    size = F.char_length("_head") + F.char_length("_text") + len(END)
    placed = pieces.select(
        "conv_id", "_learn", "_head", "_text",
        F.row_number().over(in_order).alias("_n"),
        F.coalesce(F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    span = F.when(F.col("_learn"), F.struct((F.col("_before") + F.char_length("_head")).alias("start"), F.char_length("_text").cast("long").alias("length")))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("_n", F.concat("_head", "_text", F.lit(END)).alias("piece")))).alias("_pieces"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )
    return whole.select("conv_id", F.array_join(F.col("_pieces.piece"), "").alias("formatted"), "loss_spans")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    pieces = F.split(text, r"<\|im_end\|>")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescaped(F.substring_index(F.substr(piece, F.lit(len(START) + 1)), SEP, 1)).alias("role"),
            unescaped(F.substring_index(piece, SEP, -1)).alias("text"),
        ),
    )


def loss_text(text: Column, spans: Column) -> Column:
    """What the loss mask covers, joined without anything between, control strings restored."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
