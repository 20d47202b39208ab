"""Spans that might be personal data, and the features by which they are judged, all in SQL.

The patterns are possessive and guarded by look-behinds, so that they take linear time and no stack
on a megabyte of digits or letters.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.expressions import with_expr_columns, string

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
DOCUMENT_KEY = ["doc_id", "text_hash"]

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of ``pattern`` that do not overlap one another.

    It runs on the texts in which the cheaper pattern ``needs`` occurs. A match for which the SQL
    condition ``certain`` holds is personal data whatever a model says.
    """

    name: str
    kind: str
    needs: str
    pattern: str
    certain: str = "false"


_DIGITS_PATTERN = "[0-9][0-9. ()-]"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_ANY_MAILBOX = r"[\p{L}0-9._%+-]"
_ANY_LABEL = r"[\p{L}0-9-]++"
_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
    ),
    CandidateGenerator(
        "ipv4",
        "ip",
        _DIGITS_PATTERN,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain="all_octets",
    ),
    CandidateGenerator(
        "digit_run",
        "card",
        _DIGITS_PATTERN,
        r"[0-9](?:[ -]?[0-9]){11,}+",
        certain="n_digits BETWEEN 16 AND 19 AND passes_luhn",
    ),
    CandidateGenerator(
        "dialled_abroad",
        "phone",
        _DIGITS_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain="n_digits BETWEEN 8 AND 15",
    ),
    CandidateGenerator(
        "disguised_email",
        "email",
        r"@|[\[({](?i:at)",
        rf"(?i)(?<!{_ANY_MAILBOX}){_ANY_MAILBOX}++{_AT_PATTERN}"
        rf"{_ANY_LABEL}(?:{_DOT_PATTERN}{_ANY_LABEL})++",
    ),
    CandidateGenerator(
        "ipv6",
        "ip",
        ":[0-9A-Fa-f:]",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
    ),
    CandidateGenerator(
        "card_groups",
        "card",
        _DIGITS_PATTERN,
        r"(?<![0-9])[0-9]{4}"
        r"(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{5}|[0-9]{9,15})(?![0-9])",
    ),
    CandidateGenerator(
        "dialled_at_home",
        "phone",
        _DIGITS_PATTERN,
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:0[0-9](?:[ .][0-9]{2}){4}"
        r"|(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
    ),
    CandidateGenerator(
        "ssn",
        "ssn",
        _DIGITS_PATTERN,
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        "iban",
        _DIGITS_PATTERN,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?",
    ),
)

# Words that announce each kind of personal data, and words that announce other numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "sku",
    "serial",
    "ticket",
    "part",
    "total",
)


def iban_remainder(value: str) -> str:
    """SQL for the ISO 7064 remainder of an account number, which is 1 if it is valid."""
    compact = f"replace({value}, ' ', '')"
    rotated = f"split(substring({compact}, 5) || left({compact}, 4), '')"
    step = "(rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97"
    return f"aggregate({rotated}, 0, (rest, sign) -> {step})"


def _preceded_by_keyword(cues: tuple[str, ...]) -> str:
    return f"before RLIKE {string(rf'(?iU)\b(?:{"|".join(cues)})\b')}"


_VALUE_PARTS = {
    "digits": "regexp_replace(value, '[^0-9]+', '')",
    "groups": "regexp_extract_all(value, '[0-9]+', 0)",
}
_FORMAT_FEATURES = {
    **{
        f"is_{generator.name}": f"generator = {n}"
        for n, generator in enumerate(GENERATORS)
    },
    "n_chars": "length(value)",
    "n_digits": "length(digits)",
    "n_distinct_digits": "size(array_distinct(split(digits, '')))",
    "first_digit": "try_cast(left(digits, 1) AS int)",
    "n_groups": "size(groups)",
    "first_group": "length(get(groups, 0))",
    "second_group": "length(get(groups, 1))",
    "last_group": "length(try_element_at(groups, -1))",
    "n_spaces": "regexp_count(value, ' ')",
    "n_dashes": "regexp_count(value, '-')",
    "n_dots": "regexp_count(value, '[.]')",
    "n_colons": "regexp_count(value, ':')",
    "has_double_colon": "contains(value, '::')",
    "has_bracket": "contains(value, '(')",
    "has_plus": "startswith(value, '+')",
    "ends_in_letters": r"value RLIKE r'\p{L}{2}$'",
    "all_octets": "forall(groups, part -> double(part) <= 255)",
    "passes_luhn": "luhn_check(digits)",
    "passes_iban_check": f"IF(kind = 'iban', {iban_remainder('value')} = 1, false)",
}
_CONTEXT_FEATURES = {
    "joined_before": r"before RLIKE r'(?:[\p{L}0-9_]|[\p{L}0-9][./-])\z'",
    "joined_after": r"after RLIKE r'^(?:[\p{L}0-9_]|[,./-][0-9])'",
    "number_before": r"before RLIKE r'[0-9] \z'",
    "number_after": "after RLIKE '^ [0-9]'",
    "is_amount": r"before RLIKE r'[$€£] ?\z' OR after RLIKE '^ ?(?:[$€£%]|USD|EUR)'",
    "cued": " OR ".join(
        f"kind = '{kind}' AND {_preceded_by_keyword(CONTEXT_KEYWORDS[kind])}"
        for kind in PII_KINDS
    ),
    "cued_otherwise": _preceded_by_keyword(NEGATIVE_KEYWORDS),
}
FEATURES = _FORMAT_FEATURES | _CONTEXT_FEATURES
_MAX_FEATURE_VALUE = 63


def get_keyed_texts(docs: DataFrame) -> DataFrame:
    """Texts under a key that tells rows apart even where ids are null or repeated."""
    filled = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return filled.withColumn("text_hash", F.xxhash64("text"))


def candidates(docs: DataFrame) -> DataFrame:
    """Each proposed ``kind``, ``start`` and ``end``, whether it is ``certain``, and its features.

    Offsets count code points from 0, and the end is exclusive. Those of different generators
    overlap.
    """
    needs = {
        pattern: f"has_{n}"
        for n, pattern in enumerate(sorted({g.needs for g in GENERATORS}))
    }
    checked = with_expr_columns(
        get_keyed_texts(docs),
        **{flag: f"text RLIKE {string(need)}" for need, flag in needs.items()},
    )
    found = (
        f"IF({needs[generator.needs]}, {_extract_matches(number, generator)}, array())"
        for number, generator in enumerate(GENERATORS)
    )
    matches = checked.selectExpr(*DOCUMENT_KEY, f"inline(concat({', '.join(found)}))")
    in_order = Window.partitionBy(*DOCUMENT_KEY, "generator").orderBy("number")
    placed = (
        matches.repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(in_order).cast("int")
        )
        .withColumn("start", F.col("end") - F.length("value"))
    )
    certain = " OR ".join(f"is_{g.name} AND {g.certain}" for g in GENERATORS)
    levels = (
        f"least(zeroifnull(int({name})), {_MAX_FEATURE_VALUE}) AS {name}"
        for name in FEATURES
    )
    return with_expr_columns(
        with_expr_columns(placed, **_VALUE_PARTS), **FEATURES
    ).selectExpr(
        *DOCUMENT_KEY, "kind", "start", "end", f"{certain} AS certain", *levels
    )


def _extract_matches(number: int, generator: CandidateGenerator) -> str:
    """SQL for the matches in ``text``; the gaps between them give their places and context."""
    pattern = string(generator.pattern)
    match = f"""named_struct(
        'generator', {number}, 'kind', '{generator.kind}', 'number', n, 'value', value,
        'gap', length(gaps[n]),
        'before', right(gaps[n], {_CONTEXT_CHARS}), 'after', left(gaps[n + 1], {_CONTEXT_CHARS})
    )"""
    values = f"IF(size(gaps) > 1, regexp_extract_all(text, {pattern}, 0), array())"
    matches = f"transform({values}, (value, n) -> {match})"
    return f"transform(array(split(text, {pattern})), gaps -> {matches})[0]"
