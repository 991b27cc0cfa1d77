"""Conversations of any known layout as canonical turns, formatted for chat training.

The nested field paths of a record are hashed, and the hash selects a declarative mapping to turns
of role and text. The chat template marks each turn; control strings inside texts are escaped so
that the formatted text can be read back exactly. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ledgerstar.llm.columns import quoted

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Field paths that mark a layout, its fields as DDL for JSON records, and an SQL expression for the turns.

    A layout with ``per_turn`` holds one turn per row; its expression gives (position, role, text).
    """

    paths: tuple[str, ...]
    fields: str
    turns: str
    per_turn: bool = False


def _pair(user: str, assistant: str) -> str:
    return (f"filter(array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant})), "
            "t -> t.text is not null)")


LAYOUTS = (
    Layout(("role", "text", "turn"), "turn bigint, role string, text string",
           "named_struct('turn', turn, 'role', role, 'text', text)", per_turn=True),
    Layout(("messages[].content", "messages[].role"), "messages array<struct<role: string, content: string>>",
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"), "conversations array<struct<`from`: string, value: string>>",
           "transform(conversations, m -> named_struct('role', case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' "
           "else m.`from` end, 'text', m.value))"),
    Layout(("prompt", "response"), "prompt string, response string", _pair("prompt", "response")),
    Layout(("completion", "prompt"), "prompt string, completion string", _pair("prompt", "completion")),
    Layout(("instruction", "output"), "instruction string, output string", _pair("instruction", "output")),
    Layout(("input", "instruction", "output"), "instruction string, input string, output string",
           _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
)
KNOWN_PATHS = frozenset(path for layout in LAYOUTS for path in layout.paths)


def layout_hash(paths) -> str:
    """SHA-256 of the field paths that any layout knows, sorted; other fields don't count."""
    return hashlib.sha256("\n".join(sorted(KNOWN_PATHS.intersection(paths))).encode()).hexdigest()


_BY_HASH = {layout_hash(layout.paths): layout for layout in LAYOUTS}


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a schema, ``[]`` standing for the elements of an array."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    return [prefix]


def _clean(turns: Column) -> Column:
    """Turns with empty strings for null roles and texts."""
    return F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                 F.coalesce(t["text"], F.lit("")).alias("text")))


def canonical_turns(df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns) for typed columns, the layout chosen by the hash of the schema's field paths.

    Rows that hold one turn each are gathered by id in order of their turn number, ties by role and
    text. Other layouts give one conversation per row. Columns that no layout knows are ignored, null
    texts are empty, and repeated rows are repeated turns. An unknown layout raises ValueError.
    """
    layout = _BY_HASH.get(layout_hash(field_paths(df.schema)))
    if layout is None:
        raise ValueError(f"no layout for the fields {sorted(field_paths(df.schema))}")
    rows = df.select(F.col(quoted(id_col)).alias(id_col), F.expr(layout.turns).alias("turns"))
    if layout.per_turn:
        rows = rows.groupBy(id_col).agg(F.array_sort(F.collect_list("turns")).alias("turns"))
    return rows.select(id_col, _clean(F.coalesce("turns", F.array())).alias("turns"))


def canonical_turns_json(df: DataFrame, json_col: str) -> DataFrame:
    """``df`` with ``turns`` from JSON records that may each have another layout; null if none fits.

    Elements of an array are judged by its first one. Layouts of one turn per row don't apply here.
    """
    record = F.col(quoted(json_col))
    inner = lambda key: F.json_object_keys(F.call_function(
        "get_json_object", record, F.concat(F.lit("$."), key, F.lit("[0]"))))
    nested = F.flatten(F.transform(F.json_object_keys(record), lambda key: F.coalesce(
        F.transform(inner(key), lambda leaf: F.concat(key, F.lit("[]."), leaf)), F.array(key))))
    known = F.array_sort(F.array_intersect(nested, F.array(*map(F.lit, sorted(KNOWN_PATHS)))))
    found = F.sha2(F.array_join(known, "\n"), 256)
    layouts = {key: layout for key, layout in _BY_HASH.items() if not layout.per_turn}
    fields = ", ".join(dict.fromkeys(f for layout in layouts.values() for f in _split_fields(layout.fields)))
    # The given columns wait in one struct, so that their names can't clash with the records' fields.
    parsed = (df.select(F.struct(*(F.col(quoted(c)) for c in df.columns)).alias("_given"), found.alias("_layout"),
                        F.from_json(record, fields).alias("_record")).select("_given", "_layout", "_record.*"))
    turns = F.coalesce(*(F.when(F.col("_layout") == key, F.expr(layout.turns)) for key, layout in layouts.items()))
    kept = [F.col("_given")[c].alias(c) for c in df.columns if c.lower() != "turns"]
    return parsed.select(*kept, _clean(turns).alias("turns"))


def _split_fields(ddl: str) -> list[str]:
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in StructType.fromDDL(ddl)]


def _escape(text: Column) -> Column:
    """Double each backslash and part ``<|`` by one, so that no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own are written as ``<\\n``."""
    return F.replace(_escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_chat(conversations: DataFrame, turns_col: str = "turns") -> DataFrame:
    """``conversations`` with ``segments``, the formatted text in parts that are under the loss mask or not,
    and ``formatted``, the parts joined.

    A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Only
    the assistant's texts are under the mask. A conversation without turns is an empty text.
    """
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(F.transform(turns_col, lambda t: F.array(
        part(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        part(_escape(t["text"]), t["role"] == TRAINED_ROLE),
        part(F.lit(END + "\n"), F.lit(False)))))
    return (conversations.withColumn("segments", segments)
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text, unescaped."""
    parts = F.filter(F.split(F.col(formatted), "<\\|im_end\\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(_unescape_role(F.substring(role, F.lit(len(START) + 1), F.char_length(role))).alias("role"),
                        _unescape(F.substring(part, F.char_length(role) + 2, F.char_length(part))).alias("text"))

    return F.transform(parts, turn)


def trained_text(segments: str) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: _unescape(s["text"])), "")


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text and its mask."""
    chats = format_chat(conversations).withColumn("read", read_turns("formatted")).withColumn("trained", trained_text("segments"))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
