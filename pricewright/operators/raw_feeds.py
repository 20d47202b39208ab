"""Parse and validate raw CSV lines and JSON messages. Bad input gets a status and never raises."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.expressions import with_expr_columns, string

IS_OK = "status = 'ok'"

ORDER_FILE_FIELDS = ("order_id", "order_item_id", "product_id", "price", "note")
# An RFC 4180 field: quoted with inner quotes doubled, or unquoted with no quotes or commas.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_BYTE_ORDER_MARK = chr(0xFEFF)
# A full five-field line. Group 1 captures all fields except the note, with their trailing commas.
_ORDER_LINE = rf"\A{_BYTE_ORDER_MARK}?+((?:{_CSV_FIELD},){{4}}){_CSV_FIELD}\r?\z"
_POSITION = r"\A[0-9]{1,18}\z"
_PLAIN_DECIMAL = r"\A-?[0-9]++(\.[0-9]++)?\z"

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
_JSON_OBJECT = r"\A[ \t\r\n]*+\{"
# Matches a non-string JSON value after Spark has read it into a string column.
_JSON_OTHER_TYPE = r'\A([\[{"]|(true|false|[-+.0-9E]++)\z)'
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _matches(expr: str, pattern: str) -> str:
    return f"({expr} RLIKE {string(pattern)})"


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse order file lines into typed columns, skipping blank lines and headers at any position.

    ``status`` is 'malformed', 'bad_number', 'missing_key' or 'ok', and only ok lines have values.
    Lines are validated with a regex because Spark's CSV reader would repair stray quotes and
    accept numbers such as ``1e3``.
    """
    skipped_line_parts = product(
        ("", _BYTE_ORDER_MARK), ("", ",".join(ORDER_FILE_FIELDS)), ("", "\r")
    )
    records = lines.filter(
        ~F.col("line_text").isin(["".join(parts) for parts in skipped_line_parts])
    )
    leading_fields = f"regexp_extract(line_text, {string(_ORDER_LINE)})"
    tokenized = with_expr_columns(
        records,
        fields=f"regexp_extract_all({leading_fields}, {string(_CSV_FIELD + ',')})",
    )

    def unquote(field: str) -> str:
        unescaped = (
            f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        )
        return f"""nullif(if(startswith({field}, '"'), {unescaped}, {field}), '')"""

    field_exprs = {
        name: unquote(f"get(fields, {i})")
        for i, name in enumerate(ORDER_FILE_FIELDS[:-1])
    }
    has_valid_item_id = _matches("order_item_id", _POSITION)
    has_valid_numbers = f"{has_valid_item_id} AND {_matches('price', _PLAIN_DECIMAL)}"
    status = (
        "CASE WHEN size(fields) = 0 THEN 'malformed' "
        f"WHEN NOT ({has_valid_numbers}) THEN 'bad_number' "
        "WHEN order_id IS NULL OR order_item_id IS NULL THEN 'missing_key' ELSE 'ok' END"
    )
    return with_expr_columns(
        with_expr_columns(tokenized, **field_exprs), status=status
    ).selectExpr(
        "file_name",
        "line_no",
        "status",
        f"if({IS_OK}, order_id, NULL) AS order_id",
        f"if({IS_OK}, try_cast(order_item_id AS BIGINT), NULL) AS order_item_id",
        f"if({IS_OK}, product_id, NULL) AS product_id",
        f"if({IS_OK}, try_cast(price AS DOUBLE), NULL) AS price",
        "line_text",
    )


def parse_quote_messages(messages: DataFrame) -> DataFrame:
    """Add ``status``, ``product_id`` and ``current_price`` to raw batch or streaming requests.

    ``status`` is 'bad_json' unless the body is one JSON object, 'bad_product' unless its
    ``product_id`` is a string, and 'bad_price' unless its ``current_price`` is absent, null, or a
    finite number, optionally quoted. For duplicate keys, the last value is used.
    """
    # from_json ignores content after the first value. To detect it, wrap the body in an array with
    # a sentinel holding its MD5 hash. The sentinel is parsed second only if nothing is in between.
    wrapped_body = """concat('[', body_text, ',{"product_id":"', seal, '"}]')"""
    schema = "'array<struct<product_id: string, current_price: string>>'"
    parsed = with_expr_columns(
        with_expr_columns(messages, seal="md5(body_text)"),
        parsed=f"from_json({wrapped_body}, {schema}, {_STRICT_JSON})",
    )
    extracted = with_expr_columns(
        parsed,
        is_object=f"{_matches('body_text', _JSON_OBJECT)} AND get(parsed, 1).product_id = seal",
        product_id="get(parsed, 0).product_id",
        price_text="get(parsed, 0).current_price",
        current_price="try_cast(get(parsed, 0).current_price AS DOUBLE)",
    )
    # An id such as 7 may have been a number or a string. Reparse only ambiguous ids as VARIANT.
    variant_id = (
        f"from_json(body_text, 'product_id variant', {_STRICT_JSON}).product_id"
    )
    is_string_id = (
        f"if({_matches('product_id', _JSON_OTHER_TYPE)}, "
        f"schema_of_variant({variant_id}) = 'STRING' AND string({variant_id}) = product_id, "
        "product_id IS NOT NULL)"
    )
    is_finite_price = (
        f"{_matches('price_text', _JSON_NUMBER)} AND abs(current_price) < double('inf')"
    )
    status = (
        "CASE WHEN is_object IS NOT TRUE THEN 'bad_json' "
        f"WHEN {is_string_id} IS NOT TRUE THEN 'bad_product' "
        f"WHEN NOT ({is_finite_price}) THEN 'bad_price' ELSE 'ok' END"
    )
    return with_expr_columns(extracted, status=status).selectExpr(
        *messages.columns,
        "status",
        f"if({IS_OK}, product_id, NULL) AS product_id",
        f"if({IS_OK}, current_price, NULL) AS current_price",
    )
