from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docforge.functions.numbers import OverflowPolicy, narrow_integer
from docforge.functions.times import date_from_iso, epoch_seconds_from_iso
from docforge.operators.normalize import normalize_types
from docforge.session import session_settings
from tests.support import at, to_multiset, day, make_df


@pytest.fixture(
    params=[("UTC", "true"), ("America/New_York", "false")],
    ids=["utc-strict", "new-york-lenient"],
)
def any_session(request, spark):
    time_zone, ansi_enabled = request.param
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "timestamp",
            {
                at("2024-07-01 12:00:00.999+00:00"): "2024-07-01T12:00:00Z",
                at("2024-11-03 06:15:00+00:00"): "2024-11-03T06:15:00Z",
                at("1969-12-31 23:59:59.500+00:00"): "1969-12-31T23:59:59Z",
            },
        ),
        ("timestamp_ntz", {at("2024-03-10 02:30:00.500"): "2024-03-10T02:30:00Z"}),
        (
            "date",
            {
                day(text): f"{text}T00:00:00Z"
                for text in ("0001-01-01", "2024-02-29", "9999-12-31")
            },
        ),
        (
            "decimal(38, 0)",
            {
                Decimal(number): number
                for number in (3_000_000_000, 2**63 - 1, -(2**63))
            },
        ),
        (
            "decimal(19, 2)",
            {
                Decimal("5.00"): 5.0,
                Decimal("12345678901234567.89"): 1.2345678901234568e16,
            },
        ),
    ],
)
def test_normalization_is_independent_of_session_settings(
    any_session, data_type, cases
):
    df = make_df(
        any_session, f"value {data_type}", [(value,) for value in [*cases, None]]
    )
    assert to_multiset(normalize_types(df)) == to_multiset(
        [(value,) for value in [*cases.values(), None]]
    )


@pytest.mark.parametrize(
    ("bits", "number"), [(32, 2**31), (32, -(2**31) - 1), (64, 2**63)]
)
def test_overflow_raises_or_returns_null_without_wrapping(any_session, bits, number):
    df = make_df(
        any_session, "amount decimal(38, 0)", [(Decimal(number),), (Decimal(7),)]
    )
    assert to_multiset(normalize_types(df, OverflowPolicy.NULL, bits)) == to_multiset(
        [(None,), (7,)]
    )
    with pytest.raises(Exception, match=f"amount does not fit {bits} bits: {number}"):
        normalize_types(df, OverflowPolicy.ERROR, bits).collect()


def test_rejects_unsupported_bit_width_or_overflow_policy(spark):
    with pytest.raises(ValueError, match="bits"):
        narrow_integer(F.col("n"), 16)
    with pytest.raises(ValueError, match="wrap"):
        narrow_integer(F.col("n"), 32, "wrap")


def test_normalizes_nested_values_and_preserves_null_containers(spark):
    schema = "s struct<`on.day`: date, update_no: int>, a array<struct<n: decimal(5, 0)>>, m map<string, date>"
    nested_row = (
        {"on.day": day("2024-01-02"), "update_no": 1},
        [{"n": Decimal(4)}, None],
        [("k", day("2024-01-03"))],
    )
    normalized_df = normalize_types(
        make_df(spark, schema, [nested_row, (None, None, None)])
    )
    assert to_multiset(normalized_df) == to_multiset(
        [
            (
                ("2024-01-02T00:00:00Z", 1),
                [(4,), None],
                [("k", "2024-01-03T00:00:00Z")],
            ),
            (None, None, None),
        ]
    )


def test_normalization_preserves_column_names_and_order_and_is_idempotent(spark):
    normalized_df = normalize_types(
        make_df(spark, "`a.b` date, date_text string, `c``d` decimal(3, 1)", [])
    )
    assert normalized_df.dtypes == [
        ("a.b", "string"),
        ("date_text", "string"),
        ("c`d", "double"),
    ]
    assert normalize_types(normalized_df) is normalized_df


def test_parses_iso_strings_to_date_and_epoch_seconds(any_session):
    iso_df = make_df(
        any_session,
        "t string",
        [("1969-12-31T23:59:59Z",), ("2024-03-10T02:30:00Z",), (None,)],
    )
    parsed_df = iso_df.select(
        date_from_iso(F.col("t")), epoch_seconds_from_iso(F.col("t"))
    )
    assert to_multiset(parsed_df) == to_multiset(
        [(day("1969-12-31"), -1), (day("2024-03-10"), 1710037800), (None, None)]
    )
