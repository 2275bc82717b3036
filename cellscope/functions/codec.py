"""Payload codecs: measurement records to and from keyed JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.schema import MEASUREMENT_SCHEMA

# from_json options: bare NaN / Infinity are numbers, strings take double quotes only.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

FLOAT_FIELDS = [f.name for f in MEASUREMENT_SCHEMA.fields if f.dataType.typeName() == "float"]
TEXT_FIELDS = [f.name for f in MEASUREMENT_SCHEMA.fields if f.name not in FLOAT_FIELDS]
# A number as the value of a text field, and a string as the value of a float field.
NUMBER_IN_TEXT = (
    rf'([{{,]\s*"(?:{"|".join(TEXT_FIELDS)})"\s*:\s*)'
    r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)
STRING_IN_FLOAT = rf'([{{,]\s*"(?:{"|".join(FLOAT_FIELDS)})"\s*:\s*)"(?:[^"\\]++|\\.)*+"(?=\s*[,}}])'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(data) -> Column:
    """Payload bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def _json_objects(texts: Column, fields: str = "") -> Column:
    """Each text's struct of ``fields`` (DDL); NULL for a text that is not exactly one JSON object.

    The JSON reader stops after the first value, so a text is read as the first of
    two array elements: only if the second one arrives, with the text's length, did
    the first end where the text does. Spark repeats an expression wherever it is
    mentioned, but not a lambda's argument, so each step is one ``transform``.
    """
    names = ", ".join(x for x in (fields, "text_length int") if x)

    def read(text: Column) -> Column:
        closed = F.concat(F.lit("["), text, F.lit(',{"text_length":'), F.length(text).cast("string"), F.lit("}]"))
        return F.struct(F.length(text).alias("n"), F.from_json(closed, f"array<struct<{names}>>", DECODE_OPTIONS).alias("values"))

    def first(read: Column) -> Column:
        whole = (F.size(read["values"]) == 2) & (F.get(read["values"], F.lit(1)).getField("text_length") == read["n"])
        return F.when(whole, F.get(read["values"], F.lit(0)))

    return F.transform(F.transform(texts, read), first)


def json_object(text) -> Column:
    """An empty struct if ``text`` is exactly one JSON object, else NULL."""
    return F.get(_json_objects(F.array(_col(text))), F.lit(0))


def json_texts(texts, fields: list) -> Column:
    """Structs of the given fields as text, each named ``<field>_text``, from an array of JSON objects."""
    found = _json_objects(_col(texts), ", ".join(f"`{f}` string" for f in fields))
    return F.transform(found, lambda x: F.struct(*[x[f].alias(f"{f}_text") for f in fields]))


def decode_measurements(texts) -> Column:
    """Structs of the nine measurement fields, parsed from an array of JSON texts.

    Field names are case-sensitive, extra fields are ignored, a number in a text
    field is kept as written, a quoted number in a float field gives NULL for that
    field only, and text that is not exactly one JSON object gives NULL.
    """
    texts = F.transform(_col(texts), lambda t: F.regexp_replace(
        F.regexp_replace(t, NUMBER_IN_TEXT, r'$1"$2"'), STRING_IN_FLOAT, r"$1null"))
    return _json_objects(texts, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MEASUREMENT_SCHEMA.fields))


def encode_measurement(fields: dict) -> Column:
    """UTF-8 JSON bytes of one measurement record.

    ``fields`` maps the nine field names to columns; text fields are JSON
    strings, ``signal`` and ``precision`` JSON numbers.  NULL becomes JSON
    ``null`` and non-finite numbers are written bare (``NaN``, ``Infinity``,
    ``-Infinity``), which is what the stream decoder accepts.
    """
    text = F.to_json(
        F.struct(*[c.alias(name) for name, c in fields.items()]),
        {"ignoreNullFields": "false"},
    )
    bare = F.regexp_replace(
        text, r'([{,])"(signal|precision)":"(NaN|Infinity|-Infinity)"', r'$1"$2":$3'
    )
    return F.encode(bare, "UTF-8")
