"""Generate synthetic annotated sentences to train a span model when no labelled data exists.

In a format template, ``#`` is any digit, ``!`` a digit from 2 to 9, ``~`` a letter and ``^`` a hex
digit. ``%`` is a valid Luhn check digit, ``&`` an invalid one, and ``??`` are IBAN check digits.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.expressions import with_expr_columns, string
from pricewright.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    iban_remainder,
)

# Formats that are PII in any context.
_UNAMBIGUOUS_PII_FORMATS = {
    "email": (
        "~~~~.~~~@~~~~~.com",
        "~é~~#@~~ü~~.de",
        "~~~~~ [at] ~~~~ [dot] org",
        "~~~(at)~~~~~~.net",
        "~~~.~~~~## (at) ~~~~~~~ dot com",
        "~~~~~ @ ~~~~.~~~~~.fr",
    ),
    "ip": (
        "1##.#.##.1##",
        "!#.1##.1##.#",
        "2^^^:^^^^:^^^^:^^^:^^^^:^^^^:^^^:^^^^",
        "2^^^:^^^::^",
        "fe80::^^^^:^^^:^^^^:^^^^",
        "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^:^^::^^^^",
    ),
    "card": (
        "4##############%",
        "5### #### #### ###%",
        "4###-####-####-###%",
        "4###.####.####.###%",
        "37## ###### ####%",
        "34############%",
        "36###########%",
        "6### #### #### ###%",
    ),
    "phone": (
        "+1 (!##) ###-####",
        "+!# ## #### ####",
        "+!#-###-###-####",
        "(!##) ###-####",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??WEST##############",
        "NL?? ABNA #### #### ##",
        "ES??####################",
        "FR?? #### #### #### #### #### ###",
    ),
}
# Formats that are PII unless preceded by a negative keyword.
_LIKELY_PII_FORMATS = {
    "phone": (
        "!##-###-####",
        "!##.###.####",
        "!## ### ####",
        "0## #### ####",
        "0! ## ## ## ##",
        "0##/#######",
        "0### #######",
    ),
    "ssn": ("1##-##-####", "!##-##-####", "0##-##-####"),
}
# Formats that are PII only when preceded by a context keyword for their kind.
_CONTEXTUAL_PII_FORMATS = {
    "phone": ("!#########", "0##########", "!## ### ###"),
    "ssn": ("#########", "### ## ####"),
}
# Hard negatives: dates, times, amounts, versions, ISBNs, hashes and other values resembling PII.
_NON_PII_FORMATS = (
    "20##-0#-1#",
    "20##0#1#",
    "19##-20##",
    "1#:!#:0#",
    "1#########",
    "1############",
    "#.###.###.###.###",
    "!## ### ### EUR",
    "$!##.###.###",
    "1 ### ### ###",
    "9##.##.#.###",
    "978-#-###-#####-#",
    "978##########",
    "4##############&",
    "5### #### #### ###&",
    "37############&",
    "4###-####-####-###&",
    "######################",
    "0000 0000 0000 0000 0000",
    "^^a##########f^^^^^^^^^^^^^^b#########c^",
    "^^^^^^^^-^^^^-####-####-############",
    "~~~-###-###-####",
    "~~~/##########/~~",
    "###-###-####-##",
    "AB00 #### #### #### ##",
    "XY00##############",
    "~~~~ @ ##.##",
    "~~~ (at) #.#",
    "^^:^^:^^",
    "+# ###",
    "#.##########",
    "1## ### ### ### ### ###",
    "19## 19## 20## 20## 20##",
)

_FILLERS = ("", "~~~~~ ~~ ~~~~~~ ", "~~~ ~~~~, ", "~~~~~~.\n", "~~~ (")
_CONNECTORS = (" ", ": ", " no. ", " is ", " ~~ ~~ ")
_ENDINGS = ("", ".", " ~~~~ ~~~", ", ~~ ~~~~", ") ~~~", "\n~~~~", ". ~~~", " ## ~~~~")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate ``doc_id``, ``text`` and ``spans``: one span per positive, none per negative."""

    def random_choice(array_expr: str, salt: str) -> str:
        return f"{array_expr}[int(pmod(xxhash64({seed}, doc_id, {salt}), size({array_expr})))]"

    def fill_placeholders(column: str) -> str:
        charsets = {
            "#": "0123456789",
            "!": "23456789",
            "~": "bdgkmnruvz",
            "^": "0123456789abcdef",
        }
        cases = " ".join(
            f"WHEN '{placeholder}' THEN {random_choice(_string_array(charset), f'{string(column)}, n')}"
            for placeholder, charset in charsets.items()
        )
        chars_expr = f"transform(split({column}, ''), (sign, n) -> CASE sign {cases} ELSE sign END)"
        return f"array_join({chars_expr}, '')"

    keyword_entries = ", ".join(
        f"'{kind}', {_string_array(keywords)}"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    df = with_expr_columns(
        spark.range(count, numPartitions=4).toDF("doc_id"),
        format=random_choice(f"array({', '.join(_build_format_specs())})", "'format'"),
        stance=random_choice(
            _string_array(("none", "none", "cue", "counter")), "'stance'"
        ),
        before=random_choice(_string_array(_FILLERS), "'filler'"),
        connector=random_choice(_string_array(_CONNECTORS), "'connector'"),
        after=random_choice(_string_array(_ENDINGS), "'ending'"),
    )
    df = with_expr_columns(
        df,
        value="format.shape",
        cues=f"map({keyword_entries})[coalesce(format.kind, {random_choice(_string_array(CONTEXT_KEYWORDS), string('kind'))})]",
        personal="array_contains(format.stances, stance)",
    )
    keyword_expr = random_choice(
        f"IF(stance = 'cue', cues, {_string_array(NEGATIVE_KEYWORDS)})", "'cue'"
    )
    df = with_expr_columns(
        df, before=f"before || IF(stance = 'none', '', {keyword_expr} || connector)"
    )
    df = with_expr_columns(
        df,
        **{
            column: fill_placeholders(column) for column in ("before", "value", "after")
        },
    )
    span_expr = "struct(format.kind, length(before) AS start, length(before) + length(value) AS end)"
    return df.selectExpr(
        "doc_id",
        f"before || {_with_check_digits('value')} || after AS text",
        f"IF(personal, array({span_expr}), array()) AS spans",
    )


def _string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(string, values))})"


def _build_format_specs() -> list[str]:
    """Build a SQL struct per format with its kind and the keyword contexts in which it is PII."""
    format_groups = (
        (_UNAMBIGUOUS_PII_FORMATS, ("cue", "none", "counter")),
        (_LIKELY_PII_FORMATS, ("cue", "none")),
        (_CONTEXTUAL_PII_FORMATS, ("cue",)),
    )
    specs = [
        (string(kind), template, pii_contexts)
        for formats, pii_contexts in format_groups
        for kind, templates in formats.items()
        for template in templates
    ]
    specs += [("string(NULL)", template, ("never",)) for template in _NON_PII_FORMATS]
    return [
        f"struct({kind} AS kind, {string(template)} AS shape, {_string_array(pii_contexts)} AS stances)"
        for kind, template, pii_contexts in specs
    ]


def _with_check_digits(column: str) -> str:
    candidates = f"transform(sequence(0, 9), digit -> regexp_replace({column}, '[%&]', string(digit)))"
    luhn_condition = (
        f"luhn_check(regexp_replace(number, '[^0-9]', '')) = contains({column}, '%')"
    )
    remainder = iban_remainder(f"replace({column}, '??', '00')")
    return f"""CASE
        WHEN {column} RLIKE '[%&]' THEN filter({candidates}, number -> {luhn_condition})[0]
        WHEN contains({column}, '??') THEN replace({column}, '??', lpad(98 - {remainder}, 2, '0'))
        ELSE {column} END"""
