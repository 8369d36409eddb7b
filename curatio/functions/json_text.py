"""Column expressions for raw JSON-lines text.

A landed line is cleaned (trailing white space, one trailing comma, trailing
white space), classified as blank, malformed or object, and parsed into an
ordered ``array<struct<raw, name, value, jtype>>`` of its top-level entries:
``raw`` is the key as written, ``name`` its normalised spelling, ``value`` a
VARIANT holding the JSON value with its token type and ``jtype`` the variant's
type name (BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID for null, ...).

Everything here is a built-in Spark expression, so parsing runs on the
executors inside generated code; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jackson options that make Spark's JSON reader follow RFC 8259: no single
# quotes, no NaN/Infinity, no unescaped control characters, no leading zeros,
# no comments, no unquoted names.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "mode": "PERMISSIVE",
}

# What may follow the object on a line, besides one comma.
WHITE_SPACE = " \t\n\x0b\f\r"

# Characters that key normalisation treats as word separators.
KEY_SEPARATORS = " .()$%"

STATUS_OBJECT = "object"
STATUS_MALFORMED = "malformed"
STATUS_BLANK = "blank"

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def clean_line(line: Column) -> Column:
    """Strip trailing white space, then one trailing comma, then white space.

    Most lines end in a brace and a comma, of which only the comma has to go.
    """
    stripped = F.rtrim(line, F.lit(WHITE_SPACE))
    but_last = lambda text: F.substr(text, F.lit(1), F.length(text) - 1)
    return (
        F.when(line.endswith("},"), but_last(line))
        .when(stripped.endswith(","), F.rtrim(but_last(stripped), F.lit(WHITE_SPACE)))
        .otherwise(stripped)
    )


def parse_object(clean: Column) -> Column:
    """Parse cleaned text as one JSON object into ``map<string, variant>``.

    The map keeps every entry in written order, repeated keys included, and
    each value's JSON token type. Null when the text does not start with a
    well-formed object.
    """
    return F.from_json(clean, "map<string,variant>", STRICT_JSON_OPTIONS)


def nothing_after_object(clean: Column) -> Column:
    """True when the well-formed object that starts ``clean`` is followed only by blanks.

    ``from_json`` stops after the first value, so ``{"a":1} junk`` would pass
    it; wrapping the text as ``[text,0]`` and asking for two elements rejects
    any trailing text. Text that closes the array early, such as
    ``{"a":1},5] junk``, has the same length with and without the second
    element, so both lengths are checked. Neither is needed where the only
    closing brace is the last character, as in most lines: the object ends there.
    """
    ends_at_brace = F.instr(clean, "}") == F.length(clean)
    alone = F.json_array_length(F.concat(F.lit("["), clean, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), clean, F.lit(",0]")))
    return F.when(ends_at_brace, F.lit(True)).otherwise(F.coalesce((alone == F.lit(1)) & (followed == F.lit(2)), F.lit(False)))


def line_status(clean: Column, parsed: Column) -> Column:
    """'blank', 'object' or 'malformed' for a cleaned line and its parse."""
    return (
        F.when(clean == F.lit(""), F.lit(STATUS_BLANK))
        .when(parsed.isNotNull() & nothing_after_object(clean), F.lit(STATUS_OBJECT))
        .otherwise(F.lit(STATUS_MALFORMED))
    )


def normalize_key(key: Column) -> Column:
    """Normalise a raw key spelling.

    Each separator (space . ( ) $ %) becomes '_'; every character right after
    an '_' is upper-cased; all '_' are removed. The first character and any
    other character ('-', '/', digits) are kept, so 'sale_id' -> 'saleId',
    '_id' -> 'Id', 'Area (sq. mi.)' -> 'AreaSqMi'.
    """
    underscored = F.regexp_replace(key, "[ .()$%]", "_")
    parts = F.split(underscored, "_", -1)
    capitalised = F.transform(
        parts,
        lambda p, i: F.when(i == 0, p).otherwise(
            F.concat(F.upper(F.substr(p, F.lit(1), F.lit(1))), F.substr(p, F.lit(2)))
        ),
    )
    return F.when(key.rlike("[ .()$%_]"), F.array_join(capitalised, "")).otherwise(key)


def object_entries(parsed: Column) -> Column:
    """Ordered top-level entries with raw key, normalised key, value, type."""
    return F.transform(
        F.map_entries(parsed),
        lambda e: F.struct(
            e["key"].alias("raw"),
            normalize_key(e["key"]).alias("name"),
            e["value"].alias("value"),
            F.schema_of_variant(e["value"]).alias("jtype"),
        ),
    )


def raw_keys(parsed: Column) -> Column:
    """Top-level keys as written, each once, in order of first appearance."""
    return F.array_distinct(F.map_keys(parsed))


def last_entry(entries: Column, name: str) -> Column:
    """The last entry whose normalised key is ``name`` (later keys win)."""
    matches = F.filter(entries, lambda e: e["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))
