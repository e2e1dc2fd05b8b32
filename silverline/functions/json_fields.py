"""Column expressions for reading fields out of raw JSON lines.

Each line is parsed once into a VARIANT. Fields are then looked up in the
binary variant, and their JSON type is read from ``schema_of_variant`` so
that a quoted number, a JSON null and an absent key can be told apart. All
of this stays in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant scalar types that stand for a JSON integer (no point, no exponent).
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# A blank line holds nothing but white space.
BLANK_LINE = r"(?U)^\s*$"

# Zoneless ISO timestamp with an optional fraction of a second.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"

# Text forms accepted for numbers that arrive quoted.
DIGITS = r"^[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Follows a line in the array it is parsed in; see ``parse_object``.
LINE_END = "end of line 5f0c93"

# Placeholder session id some clients send instead of a real one.
PLACEHOLDER_SESSION = "sess_0000000000000000"


def is_blank(value: Column) -> Column:
    """True when the line holds only white space (or nothing)."""
    return value.rlike(BLANK_LINE)


def parse_marked(value: Column) -> Column:
    """The line and an end marker as a VARIANT array, null when that is broken; see ``parse_object``."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{LINE_END}"]')))


def parse_object(value: Column, marked: Column | None = None) -> Column:
    """The line as a VARIANT when it is one JSON object and nothing else, else null.

    The parser stops after the first complete value, so the line is parsed as
    the first item of an array: text after the object breaks the array or puts
    something before its closing marker. An object that repeats a key counts as
    broken, because which of the values was meant cannot be told. ``marked`` is
    that array where a column holds it already.
    """
    pair = parse_marked(value) if marked is None else marked
    whole = F.try_variant_get(pair, "$[1]", "string") == LINE_END
    return F.when(value.rlike(r"^\s*\{") & whole, F.try_variant_get(pair, "$[0]", "variant"))


def field(obj: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when absent."""
    return F.try_variant_get(obj, path, "variant")


def json_type(obj: Column, path: str) -> Column:
    """JSON type of the field: string, number, boolean, null, object, array.

    Null when the key is absent (or its parent is absent or no object).
    """
    s = F.schema_of_variant(field(obj, path))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_integer(obj: Column, path: str) -> Column:
    """True when the field is a JSON integer literal."""
    return F.schema_of_variant(field(obj, path)).isin(*INTEGER_VARIANT_TYPES)


def is_string(obj: Column, path: str) -> Column:
    return F.schema_of_variant(field(obj, path)) == "STRING"


def string_or_null(obj: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(is_string(obj, path), F.try_variant_get(obj, path, "string"))


def integer_or_null(obj: Column, path: str) -> Column:
    """The field as a bigint when it is a JSON integer that fits, else null."""
    return F.when(is_integer(obj, path), F.try_variant_get(obj, path, "bigint"))


def text_of(obj: Column, path: str) -> Column:
    """The field as text, whatever its JSON type; null when absent or null."""
    return F.try_variant_get(obj, path, "string")


def strings_or_null(obj: Column, path: str) -> Column:
    """The field when it is a JSON list of nothing but strings (or empty), else null."""
    # A list without any value, or of nulls only, has the type ARRAY<VOID>.
    listed = F.schema_of_variant(field(obj, path)).isin("ARRAY<STRING>", "ARRAY<VOID>")
    items = F.try_variant_get(obj, path, "array<string>")
    return F.when(listed & F.forall(items, lambda item: item.isNotNull()), items)


def present(obj: Column, path: str) -> Column:
    """True when the key exists and is not JSON null."""
    f = field(obj, path)
    return f.isNotNull() & ~F.is_variant_null(f)


def lenient_int(obj: Column, path: str) -> tuple[Column, Column]:
    """(value, bad) for a count that may arrive as an integer or digit text.

    ``bad`` is true when the field is present, not null, and neither an
    integer in range nor a string of digits in range.
    """
    s = F.schema_of_variant(field(obj, path))
    as_text = F.try_variant_get(obj, path, "string")
    value = (
        F.when(s.isin(*INTEGER_VARIANT_TYPES), F.try_variant_get(obj, path, "int"))
        .when((s == "STRING") & as_text.rlike(DIGITS), as_text.try_cast("int"))
    )
    bad = present(obj, path) & value.isNull()
    return value, bad


def lenient_money(obj: Column, path: str) -> tuple[Column, Column]:
    """(value, bad) for an amount that may arrive as a number or as text.

    Numbers and plain decimal text (``-12.5``) become decimal(12,2), rounded
    half up to the cent. A decimal comma or any other text is bad, never
    reinterpreted.
    """
    s = F.schema_of_variant(field(obj, path))
    as_text = F.try_variant_get(obj, path, "string")
    numeric = s.isin(*INTEGER_VARIANT_TYPES) | s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT")
    value = (
        F.when(numeric, F.try_variant_get(obj, path, "decimal(12,2)"))
        .when((s == "STRING") & as_text.rlike(DECIMAL_TEXT), as_text.try_cast("decimal(12,2)"))
    )
    bad = present(obj, path) & value.isNull()
    return value, bad


def valid_timestamp(text: Column) -> Column:
    """Zoneless timestamp from ``yyyy-MM-ddTHH:mm:ss[.fff]`` text, else null.

    The shape is checked first: a bare cast would accept ``2025`` or drop a
    zone suffix, and a parse through the session time zone could shift
    local times around daylight-saving changes.
    """
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))
