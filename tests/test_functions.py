"""Column functions on small made-up values."""

from pyspark.sql import functions as F

from versus.functions import normalize_key, parse_int, parse_number, seeded_hash, slugify, split_tokens, strip_ws


def test_seeded_hash_check_value(spark):
    row = spark.range(1).select(seeded_hash(42, 1, 2).alias("h")).first()
    assert row["h"] == 67544361172209746


def test_strip_and_keys(spark):
    df = spark.createDataFrame([("\t Flabé  ",), ("  ",), (None,)], "s string")
    got = [tuple(r) for r in df.select(strip_ws("s"), normalize_key("s")).collect()]
    assert got == [("Flabé", "flabé"), ("", ""), (None, None)]


def test_numbers(spark):
    cells = [" 45\t", "45.0", "1O5", "4 5", "-", "high", ".5", "+7", "1e3", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [tuple(r) for r in df.select(parse_number("c"), parse_int("c")).collect()]
    assert got == [(45.0, 45), (45.0, 45), (None, None), (None, None), (None, None), (None, None),
                   (0.5, 0), (7.0, 7), (None, None), (None, None)]


def test_tokens_and_slugs(spark):
    df = spark.createDataFrame([("Wild  Tremor, ,pale-veil,",)], "t string")
    row = df.select(split_tokens("t").alias("tok"), F.transform(split_tokens("t"), slugify).alias("slug")).first()
    assert row["tok"] == ["Wild  Tremor", "", "pale-veil", ""]
    assert row["slug"] == ["wild--tremor", "", "pale-veil", ""]
