"""Bring chat records of different layouts into one template.

The nested field paths of a record are hashed to a fingerprint, and the
fingerprint selects a declarative mapping that reads the record's turns.  The
template marks turns with control strings; the same strings inside a text get a
backslash, which reading removes again.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates and tokenizers: never left as they are inside a text.
CONTROL = r"([<\[])%s(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one record layout holds its turns.

    ``turns`` names a list whose items have the fields ``role`` and ``text``.
    Without it, ``fields`` lists (role, field) pairs of a flat record.
    ``roles`` renames role values.
    """

    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def shape(self) -> str:
        """The record's nested field paths, in the form that ``record_shape`` gives."""
        if self.turns:
            return f"OBJECT<{self.turns}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"
        return f"OBJECT<{', '.join(sorted(name for _, name in self.fields))}>"

    def read(self, get: Callable[[str, str], Column]) -> Column:
        """The canonical turns; ``get`` reads a field of the record as a type."""
        if not self.turns:
            return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(get(name, "string"), F.lit("")).alias("text"))
                             for role, name in self.fields])
        items = get(self.turns, f"array<struct<{self.role}:string,{self.text}:string>>")

        def turn(item: Column) -> Column:
            role = F.coalesce(item[self.role], F.lit(""))
            for name, canonical in self.roles.items():
                role = F.when(item[self.role] == name, F.lit(canonical)).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(items, turn)


LAYOUTS = (
    Layout(turns="messages"),
    Layout(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def record_shape(record: Column) -> Column:
    """Nested field paths of a variant value: its schema without the types of plain values."""
    return F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9,]+\))?(?=[,>])", "")


def struct_shape(record: Column, kind: T.StructType) -> Column:
    """The same for a struct, whose null fields don't count."""

    def paths(part: T.DataType) -> str:
        if isinstance(part, T.ArrayType):
            return f": ARRAY<{paths(part.elementType).removeprefix(': ')}>"
        if isinstance(part, T.StructType):
            return f": OBJECT<{', '.join(sorted(f.name + paths(f.dataType) for f in part))}>"
        return ""

    there = [F.when(record[f.name].isNotNull(), f.name + paths(f.dataType)) for f in sorted(kind, key=lambda f: f.name)]
    return F.concat(F.lit("OBJECT<"), F.concat_ws(", ", *there), F.lit(">"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL % r"(\\*)", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL % r"\\(\\*)", r"$1$2$3")


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint`` and ``segments`` to records held as JSON text or as structs.

    A struct has the fields of all layouts, and those that its record lacks are
    null.  Only structs suit very long records: Spark's JSON reader takes none
    with a text beyond 20 million characters, and those have null segments.

    The formatted conversation is the concatenation of the segments' ``text``;
    ``loss`` marks the segments a model is trained on, which are the assistant
    texts.  A record that is null, not JSON or of an unknown layout has null
    segments.  Null texts and roles are empty.  The other columns stay as they
    are, but for any that are named like the two added ones: those are replaced.
    """
    others = [name for name in records.columns if name not in ("fingerprint", "segments")]
    kind, held = records.schema[record].dataType, F.col("record")
    if isinstance(kind, T.StructType):
        value, shape = F.col(record), struct_shape(held, kind)
        known = set(kind.fieldNames())
        layouts = tuple(x for x in layouts if known.issuperset([x.turns] if x.turns else [name for _, name in x.fields]))

        def get(name: str, wanted: str) -> Column:
            return held[name].cast(wanted) if wanted == "string" else held[name]
    else:
        value, shape = F.try_parse_json(record), record_shape(held)

        def get(name: str, wanted: str) -> Column:
            return F.variant_get(held, f"$.{name}", wanted)

    parsed = records.select(F.struct("*").alias("row"), value.alias("record"))
    parsed = parsed.withColumn("fingerprint", F.when(held.isNotNull(), F.xxhash64(shape)))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.shape())), layout.read(get)).otherwise(turns)

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return parsed.withColumn("turns", turns).select(
        *[F.col("row")[name].alias(name) for name in others], "fingerprint",
        F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    marked = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|im_sep\|>|<\|im_end\|>", -1)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(marked, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, read back."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests read back from formatted chats, to compare them with their source."""
    chats = chats.withColumn("_formatted", formatted_text(F.col("segments")))
    chats = chats.withColumn("_turns", read_turns(F.col("_formatted"))).withColumn("_loss", loss_text(F.col("segments")))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        key, F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("_formatted").cast("long").alias("formatted_chars"))
