"""CSV field expressions over text columns.

These turn one CSV record held in a string column into an array of its fields
with Spark's own ``from_csv``, and tell how a line leaves a quoted field.

The functions return Spark SQL expression text over another expression's
text.  Building an expression from text costs one
call into the JVM, where nesting ``pyspark.sql.functions`` calls costs one
per node, which matters when plans are built per micro-batch.

Dialect: comma separator; a field may be quoted with ``"``, a doubled quote
inside quotes stands for one quote, and a quoted field may hold commas and
line breaks.  Spaces around fields are kept.
"""

from __future__ import annotations

# Put behind the last field to tell missing fields from empty ones.
END_MARK = "\x1e"
# Whether a line ends inside a quoted field, which its line break then
# belongs to: when it starts outside one, and when it starts inside one.  A
# quote opens a field only at the field's start.  The quantifiers are
# possessive, so long values cost no recursion.
_OPEN_FIELD = r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+(?:""[^"]*+)*+'
OPENS_PATTERN = f"^{_OPEN_FIELD}$"
STAYS_OPEN_PATTERN = rf'^[^"]*+(?:""[^"]*+)*+(?:"[^,]*+,{_OPEN_FIELD})?+$'
BYTE_ORDER_MARK = "\ufeff"


def fields_sql(record: str, width: int) -> str:
    """The record's field values as an array, its first ``width`` ones if there
    are more.

    Lambdas hold what is used more than once, so the record is split once
    wherever Spark moves the expression.
    """
    schema = ", ".join(f"f{place} STRING" for place in range(width + 1))
    split = f"from_csv(concat({record}, ',{END_MARK}'), '{schema}', map('escape', '\"'))"
    values = ", ".join(f"coalesce(s.f{place}, '')" for place in range(width + 1))
    return (f"transform(transform(array({split}), s -> array({values})), v -> slice(v, 1, "
            f"CAST(if(array_contains(v, '{END_MARK}'), array_position(v, '{END_MARK}') - 1, {width}) AS INT)))[0]")


def strip_bom_sql(text: str) -> str:
    """The text without a leading byte order mark."""
    return (f"CASE WHEN startswith({text}, '{BYTE_ORDER_MARK}') "
            f"THEN substr({text}, 2) ELSE {text} END")


def is_long_sql(value: str) -> str:
    """True when the value is one or more ASCII digits fitting 64 bits."""
    return (f"({value} <> '' AND translate({value}, '0123456789', '') = '' "
            f"AND try_cast({value} AS BIGINT) IS NOT NULL)")


def parse_long_sql(value: str) -> str:
    """ASCII digits as a 64-bit integer (``00712`` is 712); anything else is null."""
    return f"CASE WHEN {is_long_sql(value)} THEN try_cast({value} AS BIGINT) END"
