"""Synthetic sentences with labelled PII, for corpora that have no labelled spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
)

from tillhouse.functions.columns import let, evaluate_once
from tillhouse.llm.pii import SpanModel, extract_digits, fit_span_model, passes_luhn

# Placeholders: # is a digit, ? a letter, ~ a hex digit, and a trailing ! the Luhn check digit.
# Formats that are PII unless the context indicates otherwise:
_UNAMBIGUOUS_FORMATS = {
    "email": "????? [at] ?????? [dot] com|???.????(at)?????.org|????## at ????? dot net",
    "ip": "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~|2~~~:~~~~::~~~~:~~~:~~~~|fe80::~~~~:~~~~",
    "card": "37## ###### ####!|34############!|4###.####.####.###!|36## ###### ###!",
    "phone": "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|(0##) #### ####",
    "ssn": "###-##-####",
    "iban": "DE## #### #### #### #### ##|GB##NWBK##############|ES######################",
}
# Formats that are PII only when the context indicates it:
_AMBIGUOUS_FORMATS = {
    "card": "################|#### #### #### ####|####-####-####-####",
    "phone": "##########|### ### ####|###-####|0### #######|0##/#######|### ### ###|0## #### ####",
    "ssn": "#########|### ## ####",
    "birthdate": "19##-0#-1#|2#/0#/19##|1#.0#.200#|#/#/19##",
}
# Formats that are never PII:
_NON_PII_FORMATS = (
    "1#:##:##|19##-20##|#.###.###|## ### ###|978-#-###-#####-#|####.##|##.#######|20##-0#-1# 1#:##|"
    "19## 19## 20## 20##|## ## ## ##|??##########|$#######|~~:~~:~~|17###########|3##.###.###.###"
)
_PII_PREFIXES = {
    "email": "Write to |E-mail: |contact ",
    "ip": "the client at |IP address: |host ",
    "card": "Card number: |paid with visa |my credit card is |Karte ",
    "phone": "Call me on |Tel. |phone: |our fax number is |Telefon |mobile ",
    "ssn": "SSN: |social security number ",
    "iban": "IBAN: |to the account |Konto ",
    "birthdate": "born on |Date of birth: |DOB |geboren am ",
}
_NEUTRAL_PREFIXES = "|and then |It was |see |????? ??? |??????. |????: |on |????\n"
_NON_PII_PREFIXES = (
    "Order no. |invoice |ISBN |serial number: |version |tracking code |part |Ref: "
)
_SUFFIXES = "|.|. ?????| ??? ?????|, ????|\n|;"


def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on common PII formats and their context keywords in a few languages."""
    return fit_span_model(generate_example_sentences(spark))


def generate_example_sentences(
    spark: SparkSession, count: int = 8000, first: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, seeded by IDs starting at ``first``."""
    cases = []
    for formats, is_unambiguous in (
        (_UNAMBIGUOUS_FORMATS, True),
        (_AMBIGUOUS_FORMATS, False),
    ):
        for kind, templates in formats.items():
            cases += [
                (kind, _PII_PREFIXES[kind], templates),
                (kind * is_unambiguous, _NEUTRAL_PREFIXES, templates),
            ]
            if kind not in ("email", "ip"):
                cases.append(("", _NON_PII_PREFIXES, templates))
    cases += [
        ("", prefixes, _NON_PII_FORMATS)
        for prefixes in (
            _NEUTRAL_PREFIXES,
            _NEUTRAL_PREFIXES,
            _NEUTRAL_PREFIXES,
            _NON_PII_PREFIXES,
        )
    ]

    case = col("case")
    ids_df = spark.range(first, first + count, numPartitions=4)
    cases_df = ids_df.withColumn(
        "case",
        evaluate_once(_choose_by_hash(lit([list(entry) for entry in cases]), "case")),
    )
    parts_df = cases_df.select(
        case[0].alias("kind"),
        _fill_template(case[1], "before").alias("before"),
        let(_fill_template(case[2], "value"), _with_check_digit).alias("value"),
        _fill_template(lit(_SUFFIXES), "after").alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda s: s.kind != "").alias("spans"),
    )


def _choose_by_hash(options: Column, *salt: str | Column) -> Column:
    return options[pmod(F.hash("id", *map(lit, salt)), size(options))]


def _fill_template(templates: Column, salt: str) -> Column:
    alphabets = {
        "#": "0123456789",
        "?": "abcdefghijklmnopqrstuvwxyz",
        "~": "0123456789abcdef",
    }
    alphabet_map = map_from_arrays(lit(list(alphabets)), lit(list(alphabets.values())))

    def fill_placeholder(char: Column, index: Column) -> Column:
        return _choose_by_hash(
            split(coalesce(alphabet_map[char], char), ""), salt, index
        )

    template = _choose_by_hash(split(templates, r"\|"), salt)
    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    candidates = transform(
        lit(list("0123456789")), lambda digit: replace(value, lit("!"), digit)
    )
    return coalesce(
        get(
            F.filter(
                candidates, lambda candidate: passes_luhn(extract_digits(candidate))
            ),
            0,
        ),
        value,
    )
