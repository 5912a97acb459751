"""Strict JSON parsing with Spark's built-in parser.

``from_json`` alone is too permissive for payment data: it accepts single quotes, NaN and trailing content after
the first value, and it silently replaces invalid UTF-8 bytes.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomised so that senders cannot guess the key.
_WRAPPER_KEY = f"_{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame, input_col: str, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse ``input_col`` with ``schema`` into ``output_col``; null unless it is exactly one UTF-8 JSON object.

    The text is wrapped as ``{"<key>": [<text>, {"<key>": ""}]}`` before parsing. The trailing sentinel object is
    the second and last element only if the text is a single complete value.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_WRAPPER_KEY, StringType())])
    wrapper_schema = (
        StructType().add(_WRAPPER_KEY, ArrayType(schema)).add("fault", StringType())
    )
    wrapped = F.expr(
        f"""concat('{{"{_WRAPPER_KEY}":[', try_validate_utf8(string({input_col})), ',{{"{_WRAPPER_KEY}":""}}]}}')"""
    )
    elements = f"_frame.{_WRAPPER_KEY}"
    is_valid = f"_frame.fault IS NULL AND size({elements}) = 2 AND get({elements}, 1).{_WRAPPER_KEY} IS NOT NULL"
    return df.withColumn(
        "_frame", F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    ).selectExpr(
        "* EXCEPT (_frame)", f"IF({is_valid}, get({elements}, 0), NULL) AS {output_col}"
    )


def with_optimization_barrier(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Ensure the given expensive columns are evaluated only once per row, moving them to the end of the schema.

    Catalyst inlines a projected expression into every filter that references it, but not across a generator.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def preserve_quotes_sql(text: str) -> str:
    """Return SQL that adds a pair of escaped quotes inside every JSON string, including keys.

    This keeps the string "12.5" distinct from the number 12.5 when both are parsed as strings. The variant type
    would also distinguish them, but rejects duplicate keys by default.
    """
    return rf"""regexp_replace(try_validate_utf8(string({text})), r'"((?:[^"\\]++|\\.)*+)("?)', r'"\\"$1\\"$2')"""


def quoted_key_schema(keys: Iterable[str]) -> StructType:
    """Build a schema that reads ``keys`` as strings from JSON rewritten by ``preserve_quotes_sql``."""
    return StructType([StructField(f'"{key}"', StringType()) for key in keys])


def unquoted(text: Column) -> Column:
    return F.substring(text, 2, F.length(text) - 2)


def json_kind(text: Column) -> Column:
    """Classify a value parsed with quotes preserved as 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_map = F.expr(
        """map('"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null', '{', 'object', '[', 'array')"""
    )
    first_char = F.substring(F.coalesce(text, F.lit("null")), 1, 1)
    return F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))
