"""Row contracts: typed field lists compiled into Column expressions.

A contract checks the ordered entries produced by
:func:`curatio.functions.json_text.object_entries`. Each field must be present
(the last entry whose normalised key equals the field name wins), non-null
unless the field is nullable, and of its JSON type:

* ``integer``      a JSON number without fraction or exponent, within 64 bits
* ``string``       a JSON string
* ``boolean``      ``true`` or ``false``
* ``lax_integer``  an integer, a number with zero fraction, or a string of an
  optional sign and digits, within 64 bits
* ``lax_boolean``  ``true`` or ``false``, also as a string in any letter case, or 1 or 0
* ``lax_float``    a number, ``true``/``false`` (1.0/0.0) or a string holding a
  decimal number

Errors are reported per field in contract order as ``Field:missing``,
``Field:null`` or ``Field:type``; a line that is not one JSON object gets
``malformed`` alone. The typed values of every field are returned in one
struct column so that curation can select them without re-parsing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from curatio.functions.json_text import INTEGER_TYPES, STATUS_BLANK, STATUS_OBJECT, STRICT_JSON_OPTIONS

INTEGER = "integer"
STRING = "string"
BOOLEAN = "boolean"
LAX_INTEGER = "lax_integer"
LAX_FLOAT = "lax_float"
LAX_BOOLEAN = "lax_boolean"

_SPARK_TYPES = {
    INTEGER: T.LongType(),
    LAX_INTEGER: T.LongType(),
    STRING: T.StringType(),
    BOOLEAN: T.BooleanType(),
    LAX_FLOAT: T.DoubleType(),
    LAX_BOOLEAN: T.BooleanType(),
}

# Nothing follows, not even a line break, which "$" would allow. The patterns
# become SQL text, so they have no backslashes.
_END = "(?!.|[^.])"
# A string that a lax integer field accepts: optional sign, then digits.
_INTEGER_TEXT = "^[+-]?[0-9]+" + _END
# A string that a lax float field accepts: optional sign, digits with an
# optional decimal point, optional exponent. A decimal comma is not accepted.
_DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?" + _END
_LONG_LIMIT = 9.223372036854775807e18


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    nullable: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Contract:
    """An ordered set of typed fields that a record must satisfy.

    With ``any_case``, a key names its field in any letter case.
    """

    name: str
    fields: tuple[Field, ...]
    any_case: bool = False

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, f.nullable) for f in self.fields])

    def __contains__(self, name: str) -> bool:
        return name in self.field_names

    def lenient(self) -> Contract:
        """The same fields, with numbers and booleans also accepted in other forms and keys in any letter case."""
        forms = {INTEGER: LAX_INTEGER, BOOLEAN: LAX_BOOLEAN}
        fields = tuple(replace(f, kind=forms.get(f.kind, f.kind)) for f in self.fields)
        return Contract(self.name, fields, any_case=True)


_INT_TYPES_SQL = ", ".join(f"'{t}'" for t in INTEGER_TYPES)


def _get(entry: str, type_name: str) -> str:
    return f"try_variant_get({entry}.value, '$', '{type_name}')"


def typed_value_sql(kind: str, entry: str) -> str:
    """SQL for the entry's value converted for the field kind, or null when
    the JSON value does not have an accepted type (or is JSON null).

    Conversions are guarded by the JSON type, so each value is converted at
    most once.
    """
    jt = f"{entry}.jtype"
    if kind == INTEGER:
        return f"CASE WHEN {jt} IN ({_INT_TYPES_SQL}) THEN {_get(entry, 'bigint')} END"
    if kind == STRING:
        return f"CASE WHEN {jt} = 'STRING' THEN {_get(entry, 'string')} END"
    if kind == BOOLEAN:
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN {_get(entry, 'boolean')} END"
    if kind == LAX_BOOLEAN:
        number, text = _get(entry, "bigint"), _get(entry, "string")
        return (
            f"CASE WHEN {jt} = 'BOOLEAN' THEN {_get(entry, 'boolean')} "
            f"WHEN {jt} IN ({_INT_TYPES_SQL}) THEN CASE {number} WHEN 1 THEN true WHEN 0 THEN false END "
            f"WHEN {jt} = 'STRING' THEN CASE WHEN {text} RLIKE '^(?i:true){_END}' THEN true "
            f"WHEN {text} RLIKE '^(?i:false){_END}' THEN false END END"
        )
    if kind == LAX_INTEGER:
        dec, dbl, text = _get(entry, "decimal(38,10)"), _get(entry, "double"), _get(entry, "string")
        return (
            f"CASE WHEN {jt} IN ({_INT_TYPES_SQL}) THEN {_get(entry, 'bigint')} "
            f"WHEN {jt} LIKE 'DECIMAL%' THEN CASE WHEN {dec} = floor({dec}) THEN try_cast({dec} AS BIGINT) END "
            f"WHEN {jt} = 'DOUBLE' THEN CASE WHEN {dbl} = floor({dbl}) AND abs({dbl}) < {_LONG_LIMIT!r} "
            f"THEN CAST({dbl} AS BIGINT) END "
            f"WHEN {jt} = 'STRING' THEN CASE WHEN {text} RLIKE '{_INTEGER_TEXT}' THEN try_cast({text} AS BIGINT) END END"
        )
    if kind == LAX_FLOAT:
        text = _get(entry, "string")
        return (
            f"CASE WHEN {jt} IN ({_INT_TYPES_SQL}) OR {jt} LIKE 'DECIMAL%' OR {jt} = 'DOUBLE' THEN {_get(entry, 'double')} "
            f"WHEN {jt} = 'BOOLEAN' THEN CASE WHEN {_get(entry, 'boolean')} THEN 1.0D ELSE 0.0D END "
            f"WHEN {jt} = 'STRING' THEN CASE WHEN {text} RLIKE '{_DECIMAL_TEXT}' THEN try_cast({text} AS DOUBLE) END END"
        )
    raise ValueError(f"unknown field kind {kind!r}")


def read_plain_records(df: DataFrame, contract: Contract) -> DataFrame:
    """Add ``plain``, the record of each line that is written just as ``contract`` names it; null for any other.

    Such a line (``_clean``) has every field once, under its own name and with a value of
    its own type, and nothing else. Spark reads it straight into typed fields, which takes
    a fraction of the time of finding out what a line holds. As many quotes as the
    fields and their texts need leave none for another key or a repeated one.
    """
    if contract.any_case or any(f.nullable or f.kind not in (INTEGER, STRING, BOOLEAN) for f in contract.fields):
        return df.selectExpr("*", f"CAST(NULL AS {contract.schema.simpleString()}) AS plain")
    texts = {f.name for f in contract.fields if f.kind == STRING}
    # As text, a number would pass for a string; a variant tells them apart.
    schema = ", ".join(f"{f.name} {'variant' if f.name in texts else f.spark_type.simpleString()}" for f in contract.fields)
    options = ", ".join(f"'{k}', '{v}'" for k, v in STRICT_JSON_OPTIONS.items())
    quotes = 2 * (len(contract.fields) + len(texts))
    likely = (
        f"octet_length(_clean) - octet_length(replace(_clean, '\"', '')) = {quotes} "
        "AND instr(_clean, '}') = length(_clean)"
    )
    read = df.selectExpr("*", f"CASE WHEN {likely} THEN from_json(_clean, '{schema}', map({options})) END AS _read")
    typed = [
        f"schema_of_variant(_read.{f.name}) = 'STRING'" if f.name in texts else f"_read.{f.name} IS NOT NULL" for f in contract.fields
    ]
    values = ", ".join(
        f"'{f.name}', " + (f"variant_get(_read.{f.name}, '$', 'string')" if f.name in texts else f"_read.{f.name}")
        for f in contract.fields
    )
    return read.selectExpr("* EXCEPT (_read)", f"CASE WHEN {' AND '.join(typed)} THEN named_struct({values}) END AS plain")


def apply_contract(df: DataFrame, contract: Contract, entries: str = "entries", status: str = "status") -> DataFrame:
    """Check parsed lines against ``contract``.

    Adds ``errors`` (array<string>), ``valid`` (boolean) and ``record`` (a
    struct of the contract's typed fields, null where invalid). Blank lines
    get empty errors and ``valid = false``.

    Separate stages keep every expensive expression evaluated once per row:
    list the names, pick each field's entry, convert each value, find the errors,
    then assemble the record from those columns. The expressions are written as
    SQL text, which keeps building a wide contract cheap. Fields are found by their
    position among the names, since a lambda for each field takes several times as long.
    Lines with a ``plain`` record (:func:`read_plain_records`) keep to the contract; that column is used up.
    """
    named = lambda name: name.lower() if contract.any_case else name
    plain = "plain" in df.columns
    keep = [f"`{c}`" for c in df.columns if c != "plain"]
    held = ["plain"] if plain else []
    value = lambda i, f: f"CASE WHEN plain IS NOT NULL THEN plain.{f.name} ELSE {typed_value_sql(f.kind, f'_f{i}')} END" if plain else typed_value_sql(f.kind, f"_f{i}")
    fields = list(enumerate(contract.fields))
    names = f"transform({entries}, e -> lower(e.name))" if contract.any_case else f"{entries}.name"
    listed = df.selectExpr(*keep, *held, f"reverse({names}) AS _names")
    picked = listed.selectExpr(
        *keep,
        *held,
        *[f"try_element_at({entries}, CAST(-nullif(array_position(_names, '{named(f.name)}'), 0) AS INT)) AS _f{i}" for i, f in fields],
    )
    converted = picked.selectExpr(
        *keep,
        *[f"coalesce(_f{i}.jtype, 'MISSING') AS _j{i}" for i, _ in fields],
        *[f"{value(i, f)} AS _v{i}" for i, f in fields],
    )
    errors = []
    for i, f in fields:
        err = f"WHEN _j{i} = 'MISSING' THEN '{f.name}:missing' "
        if not f.nullable:
            err += f"WHEN _j{i} = 'VOID' THEN '{f.name}:null' "
        err += f"WHEN _j{i} <> 'VOID' AND _v{i} IS NULL THEN '{f.name}:type'"
        errors.append(f"CASE {err} END")
    # A field with a value has no error.
    complete = " AND ".join([f"{status} = '{STATUS_OBJECT}'", *[f"_v{i} IS NOT NULL" for i, _ in fields]])
    errs = (
        f"CASE WHEN {status} = '{STATUS_BLANK}' OR ({complete}) THEN CAST(array() AS array<string>) "
        f"WHEN {status} = '{STATUS_OBJECT}' THEN array_compact(array({', '.join(errors)})) "
        f"ELSE array('malformed') END"
    )
    checked = converted.selectExpr(*keep, *[f"_v{i}" for i, _ in fields], f"{errs} AS _errors")
    valid = f"({status} = '{STATUS_OBJECT}' AND size(_errors) = 0)"
    record = "named_struct(" + ", ".join(
        f"'{f.name}', CAST(_v{i} AS {f.spark_type.simpleString()})" for i, f in fields
    ) + ")"
    # One-row inline: filters on valid or errors stay above this Generate
    # and read the computed columns rather than re-evaluating the contract.
    outputs = f"inline(array(named_struct('errors', _errors, 'valid', {valid}, 'record', CASE WHEN {valid} THEN {record} END)))"
    return checked.selectExpr(*keep, outputs)
