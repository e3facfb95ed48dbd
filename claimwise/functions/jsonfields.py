"""JSON payload helpers.

Payloads arrive as bytes.  They are read as UTF-8 only when the bytes are
valid UTF-8; otherwise the payload counts as unparsable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that holds a plain decimal number, optionally signed, with an optional
# fraction and exponent; no NaN or Infinity words.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT_PATTERN = r"^\s*[+-]?\d+\s*$"
# Text that the parser may have respelled from a JSON number.
PARSED_NUMBER_PATTERN = r'^"?-?(\d+(\.\d+)?(E-?\d+)?|Infinity)"?$'
# The next number outside strings, after everything that comes before it.
NEXT_NUMBER_PATTERN = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


# JSON as its standard has it, without single quotes and NaN literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_strict_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; false for null.

    Spark's parser stops after the first value and ignores what follows.  So the
    text is parsed as the first element of an array, with a hash of the text as
    the second: the hash is found there only if the text is a single value.
    """
    end = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.get(elements, F.lit(1)) == end, F.lit(False))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` from a text that is exactly one JSON object, else null.

    A field of the wrong JSON type is null and leaves the others intact.  The end
    of the text is checked as in ``is_strict_json``, in the same parse: the filter
    refers to the parsed array once.  The struct has one more field, ``_end``.
    """
    end = F.xxhash64(text).cast("string")
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.StringType())]))
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), end, F.lit('"}]')), marked, STRICT_JSON)
    whole = F.filter(F.array(elements), lambda e: F.get(e, F.lit(1))["_end"] == end)
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def keep_number_text(parsed: Column, text: Column, schema: T.StructType) -> Column:
    """``parsed`` with numbers in its text fields as the payload spells them.

    Spark's parser respells them (``1.50`` as ``1.5``, ``1e3`` as ``1000.0``).  Only a
    field that looks like a number is read again, from the payload with its numbers
    put in quotes.
    """
    quoted = F.regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"')

    def field(row: Column, f: T.StructField) -> Column:
        value = row[f.name]
        if isinstance(f.dataType, T.StringType):
            spelled = F.coalesce(F.get_json_object(quoted, f"$.{f.name}"), value)
            value = F.when(value.rlike(PARSED_NUMBER_PATTERN), spelled).otherwise(value)
        return value.alias(f.name)

    return F.get(F.transform(F.array(parsed), lambda row: F.struct(*[field(row, f) for f in schema.fields])), F.lit(0))


def utf8_text(payload: Column | str) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    b = F.col(payload) if isinstance(payload, str) else payload
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def decimal_text_to_double(text: Column) -> Column:
    """Text holding a decimal number as a double; other text gives null."""
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.trim(text).try_cast("double"))


def json_value_type(text: Column, path: str) -> Column:
    """JSON type name (STRING, BIGINT, DECIMAL(..), DOUBLE, OBJECT.., ARRAY.., VOID)
    of the value at ``path``; null when absent or when the text is not strict JSON."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), path, "variant"))


def expand_parsed(df, struct_col: str, keep: list[str] | None = None):
    """Turn a struct of parsed fields into columns, parsing each payload once.

    Filters on parsed fields would otherwise be pushed below the parse and
    evaluated on their own copy of the parser expression, so every row would be
    parsed twice (once to filter, once to project), and before the rows are
    spread over tasks.  Predicates on a generator's output stay above the
    generator, so the fields are expanded through a one-element ``inline``.
    """
    keep = keep or []
    fields = F.struct(*[F.col(c) for c in keep], F.col(f"{struct_col}.*"))
    return df.select(F.inline(F.array(fields)))
