"""Compare column functions with pure-Python reference implementations on generated inputs."""

import json
import re
import unicodedata
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import json_values, patterns, text, wallets
from tests.support.tables import to_arrow_table

# Each example runs a Spark job, so use a few large batches.
bulk_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=150, max_size=150)


def evaluate_column(spark, schema, records, column):
    return (
        spark.createDataFrame(to_arrow_table(schema, records))
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )


def evaluate_on_texts(spark, texts, column_fn):
    return evaluate_column(
        spark, "value string", [(value,) for value in texts], column_fn(F.col("value"))
    )


def convert_or_none(convert, value):
    try:
        return convert(value)
    except (ValueError, TypeError):
        return None


def test_fold_lowercases_and_strips_accents(spark):
    letters = [
        chr(code)
        for span in (range(0x20, 0x250), range(0x400, 0x500), range(0x1E00, 0x1F00))
        for code in span
    ]
    texts = [*letters, "Éclair ", "🎁É", "套装", "한글"]
    decomposed = (unicodedata.normalize("NFD", value.lower()) for value in texts)
    stripped = (
        "".join(char for char in value if unicodedata.category(char) != "Mn")
        for value in decomposed
    )
    assert evaluate_on_texts(spark, texts, text.fold) == [
        unicodedata.normalize("NFC", value) for value in stripped
    ]


def test_fold_normalizes_final_sigma(spark):
    assert len(set(evaluate_on_texts(spark, ["ΟΔΟΣ", "οδός", "οδοσ"], text.fold))) == 1


@bulk_settings
@given(batches_of(st.text("0112_.eE+- \rdfx", max_size=6)))
def test_parse_decimal_matches_python_float(spark, texts):
    texts += ["1_250", ".75", "8.", "2.5e1", "1d", "0x1p3", "1e1_0"]
    assert evaluate_on_texts(spark, texts, text.parse_decimal) == [
        convert_or_none(float, value) for value in texts
    ]


@bulk_settings
@given(
    batches_of(
        st.builds(
            "{}@{}.{}".format,
            *[st.text("aaaaZ1_.|é +", max_size=size) for size in (2, 2, 9)],
        )
    )
)
def test_is_email_matches_python_regex(spark, texts):
    assert evaluate_on_texts(spark, texts, text.is_email) == [
        bool(re.match(text.EMAIL_PATTERN, s)) for s in texts
    ]


def test_json_integer_matches_python_int(spark):
    values = [
        3,
        -2.7,
        2.7,
        1e3,
        1e-9,
        True,
        False,
        "3",
        " -1_0\n",
        "2.7",
        "1e3",
        "",
        "x",
        None,
        [3],
        {"n": 1},
    ]
    converted = evaluate_on_texts(
        spark,
        map(json.dumps, values),
        lambda col: json_values.json_integer(F.parse_json(col)),
    )
    assert converted == [convert_or_none(int, value) for value in values]


def test_body_must_be_a_single_valid_json_object(spark):
    # Synthetic, deliberately malformed request bodies.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},"b":2',
        '{"a": 1}}',
        "[{}]",
        "{'a': 1}",
        '{"a": 1,}',
        "null",
        "",
        None,
    ]

    def is_parseable(body):
        return json_values.extract_object_fields(
            json_values.parse_body(body), body, ["a"]
        ).isNotNull()

    parseable = evaluate_on_texts(spark, [" {} ", *invalid], is_parseable)
    assert parseable == [True] + [False] * len(invalid)


def reference_like(pattern: str, name: str) -> bool:
    if not pattern:
        return not name
    if pattern[0] == "%":
        return any(
            reference_like(pattern[1:], name[offset:])
            for offset in range(len(name) + 1)
        )
    if pattern[0] == "\\" and len(pattern) > 1:
        return name[:1] == pattern[1] and reference_like(pattern[2:], name[1:])
    return (
        bool(name)
        and pattern[0] in ("_", name[0])
        and reference_like(pattern[1:], name[1:])
    )


@bulk_settings
@given(
    batches_of(
        st.tuples(
            st.text("aa%%_\\.\n🎁", max_size=5), st.text("aaa%_\\.\n🎁", max_size=3)
        )
    )
)
def test_to_regex_matches_reference_like(spark, cases):
    matches = F.regexp_like("name", patterns.to_regex(F.col("pattern")))
    assert evaluate_column(spark, "pattern string, name string", cases, matches) == [
        reference_like(*case) for case in cases
    ]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    matches = F.regexp_like("name", patterns.to_regex(F.col("pattern")))
    cases = [
        ("%a" * 60 + "%b", "a" * 256),
        ("%" * 5000, "a"),
        ("%" + "x" * 20_000, "x"),
    ]
    assert evaluate_column(spark, "pattern string, name string", cases, matches) == [
        False,
        True,
        False,
    ]


@bulk_settings
@given(batches_of(st.integers(0, 2**63 - 1)))
def test_shares_are_exact(spark, amounts):
    amounts.append(2**63 - 1)
    shares = F.array(
        wallets.owner_share(F.col("amount")), wallets.courier_share(F.col("amount"))
    )
    expected = [[amount * 80 // 100, amount * 20 // 100] for amount in amounts]
    assert (
        evaluate_column(
            spark, "amount bigint", [(amount,) for amount in amounts], shares
        )
        == expected
    )


def test_funds_are_compared_exactly(spark):
    cases = [(12, 12.0), (12, 12.0001), (0, -0.5)]
    cases += [(2**60 - 1, 2.0**60), (2**60, 2.0**60), (10**37, 1e300), (-5, -1e300)]
    cases += [
        (int(price) + offset, price)
        for price in (2.0**63, 1e19, 1e30, -1e30, 1e38)
        for offset in (-1, 0)
    ]
    records = [(Decimal(funds), price) for funds, price in cases]
    has_funds = wallets.has_sufficient_funds(F.col("funds"), F.col("price"))
    actual = evaluate_column(
        spark, "funds decimal(38,0), price double", records, has_funds
    )
    assert actual == [funds >= price for funds, price in cases]


def test_to_ether_preserves_precision(spark):
    ether = evaluate_column(
        spark,
        "wei decimal(38,0)",
        [(Decimal("9" * 38),), (Decimal(-1),)],
        wallets.to_ether(F.col("wei")),
    )
    assert ether == [Decimal("9" * 20 + "." + "9" * 18), Decimal("-1e-18")]
