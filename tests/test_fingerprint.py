"""Row fingerprints: test vectors and the laws the framed encoding keeps."""

import hashlib

import pytest
from pyspark.sql import functions as F

from snapdiff import with_fingerprint


def test_legacy_vectors(spark):
    df = spark.createDataFrame([("Alice", 50000)], "name string, salary bigint")
    got = with_fingerprint(df, ["name", "salary"], encoding="delimited").first().row_hash
    assert got == "cc4eae2acabc0691c49dd490127339eabc605adc360aa7d0bfa967585de3d80a"
    empty = with_fingerprint(df, [], encoding="delimited").first().row_hash
    assert empty == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def framed_py(values):
    return "".join("N" if v is None else f"{len(v)}:{v}" for v in values)


@pytest.mark.parametrize(
    "values",
    [("hello", "en"), (None, "en"), ("", None), ("a|b", "c"), ("ünïcødé 注记", "fr"), ("N", None)],
)
def test_framed_matches_definition(spark, values):
    df = spark.createDataFrame([values], "text string, lang string")
    got = with_fingerprint(df, ["text", "lang"]).first().row_hash
    assert got == hashlib.sha256(framed_py(values).encode("utf-8")).hexdigest()


def test_framed_separates_shifted_and_null_values(spark):
    df = spark.createDataFrame(
        [(1, "ab", "c"), (2, "a", "bc"), (3, None, "x"), (4, "N", "x"), (5, "", "x")], "k int, a string, b string"
    )
    hashes = [r.row_hash for r in with_fingerprint(df, ["a", "b"]).orderBy("k").collect()]
    assert len(set(hashes)) == 5


def test_fingerprint_ignores_time_zone(spark):
    df = spark.createDataFrame([(1,)], "k int").select(F.lit("2026-03-01 10:00:00").cast("timestamp").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    a = with_fingerprint(df, ["t"]).first().row_hash
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        b = with_fingerprint(df, ["t"]).first().row_hash
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


def test_rejects_existing_name(spark):
    df = spark.createDataFrame([(1, "x")], "row_hash int, a string")
    with pytest.raises(ValueError):
        with_fingerprint(df, ["a"])
