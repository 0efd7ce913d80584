"""Field access and type checks on JSON records held as Spark variants.

Response bodies are parsed once with ``parse_json``; fields are read with
``variant_get`` so a field's JSON type can be told apart from its value
(a JSON string "1834000" is not a JSON integer 1834000).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def field(v: Column, name: str) -> Column:
    """The field as a variant; SQL NULL when missing."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_absent(v: Column) -> Column:
    """Missing field or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def text_field(v: Column, name: str) -> Column:
    """A field read as text; missing or JSON null gives NULL."""
    return F.try_variant_get(v, f"$.{name}", "string")


def raw_json(v: Column, name: str) -> Column:
    """The field's JSON text (a string keeps its quotes); NULL when missing or null."""
    f = field(v, name)
    return F.when(~is_absent(f), F.to_json(f))


def integer_field(v: Column, name: str) -> Column:
    """A JSON integer as bigint; anything else gives NULL."""
    f = field(v, name)
    return F.when(json_type(f).isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def integer_fits(v: Column, name: str) -> Column:
    f = field(v, name)
    return is_absent(f) | json_type(f).isin(*INTEGER_TYPES)


def boolean_field(v: Column, name: str) -> Column:
    f = field(v, name)
    return F.when(json_type(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def boolean_fits(v: Column, name: str) -> Column:
    f = field(v, name)
    return is_absent(f) | (json_type(f) == "BOOLEAN")


def iso_date(text: Column) -> Column:
    """A YYYY-MM-DD text as a date; other shapes (2021, 2021-03) give NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def date_field(v: Column, name: str) -> Column:
    f = field(v, name)
    return F.when(json_type(f) == "STRING", iso_date(F.try_variant_get(f, "$", "string")))


def date_fits(v: Column, name: str) -> Column:
    f = field(v, name)
    return is_absent(f) | date_field(v, name).isNotNull()
