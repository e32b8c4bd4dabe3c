"""Text rules at their edges: quotes in CSV lines, whole JSON bodies, line ends, and clock changes."""

import pytest
from pyspark.sql import functions as F
from storeline.functions.emails import is_valid_email
from storeline.functions.json_fields import field, json_type, parse_body
from storeline.functions.times import iso_seconds
from storeline.functions.wallets import is_wallet
from storeline.sources.snapshot import to_declared
from storeline.sources.tables import STORED_SCHEMAS


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t")).alias("x")).first()["x"]


@pytest.mark.parametrize("body, kind", [
    ('{"id":1}', "OBJECT<id: BIGINT>"), ('{"id":1} x', None), ('{"id":1}],[2', None), ('{"id":1},{"id":2}', None),
    (' {"id":1} ', "OBJECT<id: BIGINT>"), ("", None), ("[1]", "ARRAY<BIGINT>"),
])
def test_a_body_is_one_json_value(spark, body, kind):
    assert one(spark, body, lambda t: json_type(parse_body(t))) == kind


def test_the_last_of_repeated_keys_counts(spark):
    assert one(spark, '{"id":1,"id":2}', lambda t: F.to_json(field(parse_body(t), "id"))) == "2"


@pytest.mark.parametrize("text, valid", [("a@b.com", True), ("a@b.com\n", False), ("a c@b.com", False), ("a\u0085c@b.com", False)])
def test_email_ends_and_spaces(spark, text, valid):
    assert one(spark, text, is_valid_email) is valid


def test_wallet_ends_with_its_digits(spark):
    assert one(spark, "0x" + "a" * 40, is_wallet) is True
    assert one(spark, "0x" + "a" * 40 + "\n", is_wallet) is False


def test_utc_text_in_a_zone_that_changes_its_clocks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert one(spark, "2026-03-29T02:30:00.5Z", lambda t: iso_seconds(t.cast("timestamp"))) == "2026-03-29T02:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("table", sorted(STORED_SCHEMAS))
def test_columns_of_another_name_are_mapped(spark, table):
    declared = spark.createDataFrame([], STORED_SCHEMAS[table])
    own = {c: f"own_{c}" for c in declared.columns}
    live = declared.withColumnsRenamed(own)
    assert to_declared(live, table, own).schema == declared.schema
