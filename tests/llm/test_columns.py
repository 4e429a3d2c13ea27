from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import get_executed_plan
from tickloom.llm.characters import CharacterBuffer
from tickloom.llm.columns import ascii_lower, look_up


def test_ascii_lower_only_lowercases_ascii_letters(spark):
    lowered = (
        spark.range(1)
        .select(ascii_lower(lit("ABC")), ascii_lower(lit("ÉA\u212aİ😀Z")))
        .first()
    )
    assert tuple(lowered) == ("abc", "Éa\u212aİ😀z")


def test_look_up_is_null_safe_and_handles_special_column_names(spark):
    df = spark.createDataFrame(
        [(None, 1, 2, 3), ("b", 4, 5, 6)], "k string, V int, _found_v int, `a.b` int"
    )
    lookup_df = spark.createDataFrame([(None, "of null")], "k string, v string")
    assert set(look_up(df, lookup_df, k=col("k")).collect()) == {
        (None, "of null", 2, 3),
        ("b", None, 5, 6),
    }


def test_look_up_uses_skew_join_even_against_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8).select(
        "id", when(col("id") % 10 == 0, col("id")).alias("k")
    )
    joined = look_up(df, df.groupBy("k").count(), k=col("k"))
    assert len(joined.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined)


def test_word_hash_is_independent_of_position():
    single_word = CharacterBuffer(["Übung"]).words(str.isalnum)
    multiple_words = CharacterBuffer(["", "eine übung, ÜBUNG", "übungen"]).words(
        str.isalnum
    )
    assert multiple_words.bounds.tolist() == [0, 0, 3, 4]
    assert (multiple_words.hashes == single_word.hashes[0]).tolist() == [
        False,
        True,
        True,
        False,
    ]
    assert CharacterBuffer(["", " "]).words(str.isalnum).bounds.tolist() == [0, 0, 0]
