"""Tests for parsing raw order lines and quote requests. The malformed inputs are synthetic."""

import json
import math
import random

from pricewright.operators.raw_feeds import parse_order_lines, parse_quote_messages
from pricewright.schemas import ORDER_FILE_LINES, QUOTE_MESSAGES
from tests.support import create_df, values

BOM = chr(0xFEFF)
HEADER = "order_id,order_item_id,product_id,price,note"
SKIPPED_LINES = ["", "\r", BOM, HEADER, f"{BOM}{HEADER}\r"]
VALID_LINES = {
    f"{BOM}o,1,p,2.50,\r": ("o", 1, "p", 2.5),
    '"o,1","007","say ""hi""","-3","a, ""b"""': ("o,1", 7, 'say "hi"', -3),
    ' o ,999999999999999999,"",,é': (" o ", 10**18 - 1, None, None),
    '"""",1,再,0,"' + 'long ""note"", ' * 20_000 + '"': ('"', 1, "再", 0),
}
INVALID_LINES = {
    "malformed": [
        "o,1,p,2",
        "o,1,p,2,50,",
        'o,1,p,2,"cut',
        'o,1,"p"x,2,',
        'o,1,p"x,2,',
        " ",
    ],
    "bad_number": [
        *(
            f"o,1,p,{price},"
            for price in ('"2,50"', "1e3", ".5", "5.", "+5", " 5", "ten", "٣")
        ),
        *(f"o,{item_id},p,2," for item_id in ("-1", "1.0", "1" * 19, "#1")),
        ",x,p,2,",
    ],
    "missing_key": [",1,p,2,", "o,,p,2,", '"",1,p,2,', ",,,,"],
}


def test_order_lines_are_parsed_or_rejected_with_a_reason(spark):
    expected = {line: ("ok", *fields) for line, fields in VALID_LINES.items()}
    expected |= {
        line: (reason, *[None] * 4)
        for reason, lines in INVALID_LINES.items()
        for line in lines
    }
    rows = [
        ("f", line_number, line)
        for line_number, line in enumerate([*SKIPPED_LINES, *expected])
    ]
    parsed = values(
        parse_order_lines(create_df(spark, ORDER_FILE_LINES, rows).repartition(2))
    )
    assert {row[-1]: row[2:-1] for row in parsed} == expected


def parse_strict_json(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_int=float, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "not JSON"


def reference_validate_message(body):
    request = parse_strict_json(body)
    if not isinstance(request, dict):
        return "bad_json", None, None
    product_id = request.get("product_id")
    price = request.get("current_price")
    if not isinstance(product_id, str):
        return "bad_product", None, None
    if price is None:
        return "ok", product_id, None
    if isinstance(price, str) and price == price.strip():
        price = parse_strict_json(price)
    is_number = isinstance(price, float) and math.isfinite(price)
    return ("ok", product_id, price) if is_number else ("bad_price", None, None)


def generate_message_bodies():
    literals = r"""
        "a" "" "\t\n" "7" "true" "[x" "{" "\"" "1e3" "01" "1." "null" "NaN" "1e999" 7 -0 "\u00e9\n"
        1.50 2E-3 1e999 -1e999 1e-999 123456789012345678901234567890123456789012
        0.1234567890123456789 01 .5 +1 NaN Infinity 'a' true false null
        [] [1] {} {"product_id":"a"} {"k":1,"k":2}
    """.split()
    literals += ['" 7"', '"7\\n"', "9" * 400]
    bodies = [None, "", " ", "null", "7", '"a"', "{}", "[]", '[{"product_id": "a"}]']
    for literal in literals:
        bodies += [
            f'{{"product_id": {literal}}}',
            f'{{"current_price": {literal},\n"product_id":"a"}}',
            f'{{"product_id": {literal}, "product_id": "last", "Current_Price": "x"}}',
            f'{{"product_id": "first", "other": {literal}, "product_id": {literal}}}',
        ]
    valid = '{"product_id": "a", "caller": {"current_price": [1, "}"]}, "current_price": 12.5}'
    suffixes = [
        " \r\n\t",
        "x",
        ",",
        "]",
        "}",
        valid,
        f",{valid}",
        f",{valid}]",
        "//",
        "\0",
    ]
    bodies += [valid + suffix for suffix in suffixes] + [f" \n{valid}", BOM + valid]
    rng = random.Random(2)
    for _ in range(1_500):
        offset = rng.randrange(len(valid))
        delete_count = rng.randrange(3)
        bodies.append(
            valid[:offset]
            + rng.choice(["", *'{}[]",:\\ \n0e-.'])
            + valid[offset + delete_count :]
        )
    return bodies


def test_message_validation_matches_strict_json_parser(spark):
    messages = create_df(
        spark,
        QUOTE_MESSAGES,
        [(n, None, body) for n, body in enumerate(generate_message_bodies())],
    )
    parsed = parse_quote_messages(messages.repartition(2))
    results = values(parsed, "body_text", "status", "product_id", "current_price")
    assert [
        row for row in results if row[1:] != reference_validate_message(row[0])
    ] == []
    assert {row[1] for row in results} == {"ok", "bad_json", "bad_product", "bad_price"}
