"""Parse and serialize JSON with a known schema, using only built-in Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    greatest,
    inline,
    is_variant_null,
    length,
    lit,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillhouse.functions.money import AMOUNT_TYPE

# JSON writer options for staged documents: use a fixed timestamp format and preserve null fields.
DOCUMENT_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Spark's JSON parser rejects input with this many levels of nesting, or this many digits in a number.
PARSER_LIMIT = 1000

_STRING = r'"(?s:[^"\\]++|\\.)*+"?'


def with_json_object(rows: DataFrame, name: str, text: str, schema: str) -> DataFrame:
    """Parse the JSON in column `text` with `schema` and add the result as the struct column `name`.

    The struct is null unless the text is exactly one well-formed object. A field that doesn't match
    its declared type is null and doesn't affect other fields. Declare a field as `string` to get
    any value as text, or as `variant` to read it with one of the `json_` functions.

    An object with duplicate keys counts as well-formed only under `session.REQUIRED_SETTINGS`.
    """

    # Spark's parsers ignore trailing content after the first value. To detect it, parse
    # `[<text>, <hash of text>]` and check that the second element is the hash.
    def parse_with_sentinel(json: Column) -> Column:
        return try_parse_json(
            concat(lit("["), json, lit(","), xxhash64(text).cast("string"), lit("]"))
        )

    may_exceed_limits = length(text) >= PARSER_LIMIT
    wrapped = coalesce(
        parse_with_sentinel(col(text)),
        when(may_exceed_limits, parse_with_sentinel(_fit_parser_limits(col(text)))),
    )
    is_single_value = expr(
        f"try_variant_get(_listed, '$[1]', 'bigint') = xxhash64(`{text}`)"
    )
    parsed = when(
        is_single_value, try_variant_get("_listed", "$[0]", f"struct<{schema}>")
    )
    return rows.withColumn("_listed", wrapped).select(
        *rows.columns, evaluate_once(**{name: parsed})
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a single-row generator so that predicate pushdown doesn't re-evaluate them."""
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def json_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(to_json(value).startswith('"'), value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_amount(value: Column) -> Column:
    """Parse a number or numeric string to five decimal places (HALF_UP). Return 0 if missing, null if invalid."""
    return _number_to_string(value).try_cast(AMOUNT_TYPE)


def json_quantity(value: Column) -> Column:
    """Truncate a number or numeric string toward zero. Return 0 if missing, null if invalid or out of range."""
    text = _number_to_string(value)
    # Casting a high-precision decimal to int goes through a double, which would turn 2.999... into 3.
    truncated = call_function("div", text.try_cast("decimal(38,27)"), lit(1))
    return coalesce(text.try_cast("int"), truncated.try_cast("int"))


def to_document_json(schema: StructType) -> Column:
    """Serialize the columns of `schema` as a JSON object with recursively sorted keys."""
    fields = sorted(schema.fields, key=lambda field: field.name)
    field_cols = [
        _sort_keys(col(f"`{field.name}`"), field.dataType).alias(field.name)
        for field in fields
    ]
    return to_json(struct(*field_cols), DOCUMENT_FORMAT)


def parse_document(text: Column | str, schema: str, strict: bool = False) -> Column:
    """Parse a staged document. Values that don't match the schema become null, or fail the job if `strict`."""
    return from_json(text, schema, {"mode": "FAILFAST" if strict else "PERMISSIVE"})


def _fit_parser_limits(json: Column) -> Column:
    """Rewrite `json` to fit Spark's parser limits without affecting its well-formedness or any declared field.

    Digit sequences are truncated to 300 digits. The subtree at every 500th nesting level is validated
    separately and replaced with null.
    """
    truncated = regexp_replace(json, rf"({_STRING})|(\d{{300}})\d++", "$1$2")
    tokens = regexp_extract_all(
        truncated, lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'), 0
    )

    def make_state(depth: Column, fragment: Column, stack: Column) -> Column:
        return struct(
            depth.alias("depth"),
            fragment.alias("part"),
            stack.cast("array<string>").alias("outer"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        depth = acc["depth"] + is_open.cast("int") - is_close.cast("int")
        stack = acc["outer"]
        level = greatest(depth, acc["depth"], lit(1))
        fragment = concat(acc["part"], token)
        is_boundary = level % (PARSER_LIMIT // 2) == 0
        placeholder = when(try_parse_json(fragment).isNull(), "?").otherwise(" null ")
        return (
            when(
                is_boundary & is_open,
                make_state(depth, token, array_prepend(stack, acc["part"])),
            )
            .when(
                is_boundary & is_close,
                make_state(
                    depth,
                    concat(get(stack, 0), placeholder),
                    F.slice(stack, 2, size(stack)),
                ),
            )
            .otherwise(make_state(depth, fragment, stack))
        )

    initial_state = make_state(lit(0), lit(""), array())
    return aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda acc: when(acc["depth"] == 0, acc["part"]),
    )


def _number_to_string(value: Column) -> Column:
    return when(value.isNull() | is_variant_null(value), "0").otherwise(
        btrim(to_json(value), lit('"'))
    )


def _sort_keys(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        field_cols = [
            _sort_keys(value[name], dtype[name].dataType).alias(name)
            for name in sorted(dtype.names)
        ]
        return when(value.isNotNull(), struct(*field_cols))
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, (StructType, ArrayType, MapType)
    ):
        return transform(value, lambda item: _sort_keys(item, dtype.elementType))
    if isinstance(dtype, MapType):
        keys = sort_array(map_keys(value))
        return map_from_arrays(
            keys, transform(keys, lambda key: _sort_keys(value[key], dtype.valueType))
        )
    return value
