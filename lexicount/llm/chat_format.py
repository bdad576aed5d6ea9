r"""Bring chat records of different layouts into one form, and render them for training.

The nested field paths of a table or of a JSON record are hashed into a
fingerprint, which selects the declarative mapping of its layout; a mapping
gives turns of a role and a text.  The template then marks each turn::

    <|role|>
    text</s>

Control strings inside texts are escaped reversibly, so no text can end its
turn or open another one.  Everything is made of DataFrame functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"
#: The JSON parser otherwise refuses strings above 20 million characters.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """One record layout.

    Either ``turns`` lists the roles and the fields that hold their texts, or
    ``items`` names a list whose elements hold each turn's role and text.
    """

    turns: tuple[tuple[str, str], ...] = ()
    items: tuple[str, str, str] | None = None
    renamed: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> str:
        """Field paths in alphabetical order, as ``field_paths`` gives them."""
        if self.items:
            return f"OBJECT<{self.items[0]}: ARRAY<OBJECT<{', '.join(sorted(self.items[1:]))}>>>"
        return f"OBJECT<{', '.join(sorted({field for _, field in self.turns}))}>"

    def read(self, record: Column) -> Column:
        """The turns of a JSON record of this layout."""
        if not self.items:
            fields = F.from_json(record, ", ".join(f"`{field}` string" for _, field in self.turns), _ANY_LENGTH)
            return F.array(*(F.struct(F.lit(role).alias("role"), fields[field].alias("text")) for role, field in self.turns))
        name, role, text = self.items
        listed = F.from_json(record, f"`{name}` array<struct<`{role}`:string,`{text}`:string>>", _ANY_LENGTH)[name]

        def turn(item: Column) -> Column:
            known = item[role]
            for old, new in self.renamed:
                known = F.when(item[role] == old, new).otherwise(known)
            return F.struct(known.alias("role"), item[text].alias("text"))

        return F.transform(listed, turn)


LAYOUTS = {
    "messages": Layout(items=("messages", "role", "content")),
    "conversations": Layout(items=("conversations", "from", "value"), renamed=(("human", "user"), ("gpt", "assistant"))),
    "instruction, input": Layout((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    "instruction": Layout((("user", "instruction"), ("assistant", "output"))),
    "prompt, response": Layout((("user", "prompt"), ("assistant", "response"))),
    "prompt, completion": Layout((("user", "prompt"), ("assistant", "completion"))),
    "question, answer": Layout((("user", "question"), ("assistant", "answer"))),
    "system, prompt, response": Layout((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
}


def field_paths(record: Column) -> Column:
    """The nested field paths of a JSON record, without the types of single values; null if it is not JSON."""
    # Variants cannot hold very long strings; the paths are the same with shorter ones.
    plain = F.regexp_replace(record, r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})', "_")
    short = F.regexp_replace(plain, r'[^"\\\x00-\x1f]{1000,}', "_")
    variant = F.coalesce(F.try_parse_json(record), F.try_parse_json(short))
    return F.regexp_replace(F.schema_of_variant(variant), r": (?!OBJECT|ARRAY)[A-Z_]+(\([0-9,]+\))?", "")


def with_turns(records: DataFrame, record_column: str = "record", layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """``records`` with the ``layout`` found for each JSON record and its ``turns``.

    Records of no known layout, broken and null records have a null layout and
    null turns; null texts and roles become empty.
    """
    record = F.col(f"`{record_column}`")
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for name, known in layouts.items():
        here = F.col("__fingerprint") == F.xxhash64(F.lit(known.paths))
        layout, turns = F.when(here, name).otherwise(layout), F.when(here, known.read(record)).otherwise(turns)

    def filled(turn: Column) -> Column:
        return F.struct(*(F.coalesce(turn[part], F.lit("")).alias(part) for part in ("role", "text")))

    found = records.withColumn("__fingerprint", F.xxhash64(field_paths(record)))
    return found.withColumns({"layout": layout, "turns": F.transform(turns, filled)}).drop("__fingerprint")


#: Strings that mark turns here or in other common templates; a backslash after the first character disarms them.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>"
_ROLE_END, _TURN_END = "|>\n", "</s>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def render(turns: Column, learned_role: str = "assistant") -> Column:
    """Pieces of the training text, in order, each with whether the loss covers it.

    The texts of ``learned_role`` are covered, the marks around them are not.
    The training text is all pieces joined.
    """

    def pieces(turn: Column) -> Column:
        role = F.regexp_replace(escape(turn["role"]), r"\|(\\*)>", r"|\\$1>")
        parts = ((F.concat(F.lit("<|"), role, F.lit(_ROLE_END)), F.lit(False)), (escape(turn["text"]), turn["role"] == learned_role), (F.lit(_TURN_END), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), learned.alias("learned")) for text, learned in parts))

    return F.flatten(F.transform(turns, pieces))


def parse(formatted: Column) -> Column:
    """The turns of a training text made by ``render``."""

    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, _ROLE_END, 1)
        text = F.substring(marked, F.length(role) + len(_ROLE_END) + 1, F.length(marked))
        role = F.regexp_replace(F.substring(role, F.lit(3), F.length(role)), r"\|\\(\\*)>", "|$1>")
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    whole = F.split(formatted, _TURN_END, -1)
    return F.transform(F.slice(whole, F.lit(1), F.size(whole) - 1), turn)


@dataclass(frozen=True)
class TableLayout:
    """Where a table keeps its conversations: one row per turn, or ``items`` with one row per conversation.

    ``role`` and ``text`` are columns, or fields of the elements of ``items``.
    Without ``turn``, turns stand in their order within ``items``.
    """

    id: str
    role: str
    text: str
    turn: str | None = None
    items: str | None = None
    renamed: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        inside = f"{self.items}[]." if self.items else ""
        return frozenset([self.id, f"{inside}{self.role}", f"{inside}{self.text}", *([self.turn] if self.turn else [])])

    def read(self, rows: DataFrame) -> DataFrame:
        """``id`` and ``turns`` of each conversation; null roles and texts count as empty."""

        def told(role: Column, text: Column) -> list[Column]:
            known = F.coalesce(role, F.lit(""))
            for old, new in self.renamed:
                known = F.when(role == old, new).otherwise(known)
            return [known.alias("role"), F.coalesce(text, F.lit("")).alias("text")]

        key = F.col(f"`{self.id}`").alias("id")
        if self.items:
            listed = F.transform(F.col(f"`{self.items}`"), lambda item: F.struct(*told(item[self.role], item[self.text])))
            return rows.select(key, F.coalesce(listed, F.array().cast(TURNS)).alias("turns"))
        turn = F.struct(F.col(f"`{self.turn}`").alias("turn"), *told(F.col(f"`{self.role}`"), F.col(f"`{self.text}`")))
        return rows.select(key, turn.alias("t")).groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


TABLE_LAYOUTS = (
    TableLayout("conv_id", "role", "text", turn="turn"),
    TableLayout("conversation_id", "role", "content", turn="position"),
    TableLayout("id", "role", "content", items="messages"),
    TableLayout("id", "from", "value", items="conversations", renamed=(("human", "user"), ("gpt", "assistant"))),
)


def schema_paths(schema: StructType, before: str = "") -> set[str]:
    """The nested field paths of a table, with ``[]`` after the name of a list."""
    found = set()
    for field in schema.fields:
        kind, path = field.dataType, before + field.name
        while isinstance(kind, ArrayType):
            kind, path = kind.elementType, f"{path}[]"
        found |= schema_paths(kind, f"{path}.") if isinstance(kind, StructType) else {path}
    return found


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def table_layout(schema: StructType, layouts: tuple[TableLayout, ...] = TABLE_LAYOUTS) -> TableLayout:
    """The layout whose fingerprint is that of the table's field paths; an error if there is none.

    If the table has further columns, the largest layout whose paths it holds is taken.
    """
    paths = schema_paths(schema)
    known = {_fingerprint(layout.paths): layout for layout in layouts}
    held = [layout.paths for layout in layouts if layout.paths <= paths]
    found = known.get(_fingerprint(paths)) or known.get(_fingerprint(max(held, key=len, default=())))
    if not found:
        raise ValueError(f"no known layout has the fields {sorted(paths)}")
    return found


def format_conversations(rows: DataFrame, layout: TableLayout | None = None) -> DataFrame:
    """Render the conversations of a table, whose field paths select its layout unless one is given.

    Turns follow their number; rows with the same number, repeated ones
    included, are all kept, ordered by role and text, and a null number comes
    first.  Null roles and texts count as empty.  Returns the id column,
    ``formatted`` and its ``pieces`` with the loss mask.
    """
    layout = layout or table_layout(rows.schema)
    pieces = layout.read(rows).select("id", render(F.col("turns")).alias("pieces"))
    return pieces.select(F.col("id").alias(layout.id), F.array_join("pieces.text", "").alias("formatted"), "pieces")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its loss mask."""
    turns = parse(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("pieces", lambda p: p["learned"]), lambda p: unescape(p["text"]))
    out = format_conversations(rows).withColumn("__learned", F.array_join(learned, ""))
    return out.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("__learned").cast("bigint").alias("loss_chars"),
        F.sha2("__learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
