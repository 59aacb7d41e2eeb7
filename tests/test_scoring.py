"""Scoring rules: prominent pollutant, data criteria and AQI, as expressions and as SQL functions."""

import pytest
from pyspark.sql import functions as F

from aerolake.functions.readings import reading_to_int
from aerolake.functions.scoring import SCORING_ORDER, aqi_score, prominent_pollutant, sub_index_criteria
from aerolake.functions.sql import register_scoring_functions

# pm25, pm10, so2, no2, nh3, co, o3 -> prominent, criteria, aqi
VECTORS = [
    ((41, 57, 5, 21, 4, 39, 11), "PM10", 3, 57),
    ((56, 70, 12, 4, 17, 47, 3), "PM10", 3, 70),
    ((89, 70, 12, 4, 17, 47, 3), "PM25", 3, 89),
    ((0, 0, 0, 0, 0, 0, 0), "PM25", 0, 0),
    ((50, 50, 1, 1, 0, 0, 0), "PM25", 3, 50),
    ((0, 30, 0, 0, 0, 60, 60), "CO", 3, 60),
    ((0, 0, 10, 20, 30, 40, 90), "O3", 2, 0),
    ((80, 90, 5, 0, 0, 0, 0), "PM10", 2, 0),
    ((10, 0, -1, -2, 0, 0, 0), "PM25", 3, 10),
    ((-5, 0, 3, 4, 0, 0, 0), "NO2", 2, 0),
    ((None,) * 7, "PM25", 0, 0),
    ((None, 20, None, 5, None, 7, None), "PM10", 3, 20),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [tuple(v) + (p, c, a) for v, p, c, a in VECTORS]
    schema = ", ".join(f"{c} bigint" for c in SCORING_ORDER) + ", want_p string, want_c bigint, want_a bigint"
    return spark.createDataFrame(rows, schema)


def test_expressions_match_vectors(vectors):
    cols = [F.col(c) for c in SCORING_ORDER]
    got = vectors.select(prominent_pollutant(*cols).alias("p"), sub_index_criteria(*cols).alias("c"),
                         aqi_score(*cols).alias("a"), "want_p", "want_c", "want_a").collect()
    for row in got:
        assert (row.p, row.c, row.a) == (row.want_p, row.want_c, row.want_a)


def test_sql_functions_match_vectors(spark, vectors):
    register_scoring_functions(spark)
    vectors.createOrReplaceTempView("scoring_vectors")
    args = ", ".join(SCORING_ORDER)
    got = spark.sql(
        f"SELECT prominent_index({args}) AS p, three_sub_index_criteria({args}) AS c, "
        f"air_quality_index({args}) AS a, want_p, want_c, want_a FROM scoring_vectors").collect()
    for row in got:
        assert (row.p, row.c, row.a) == (row.want_p, row.want_c, row.want_a)


def test_get_int_rule(spark):
    register_scoring_functions(spark)
    rows = spark.sql(
        "SELECT get_int(x) AS v FROM VALUES ('NA'), (NULL), ('12.4'), ('12.5'), ('-2.5'), ('7') AS t(x)").collect()
    assert [r.v for r in rows] == [0, 0, 12, 13, -3, 7]


def test_reading_to_int(spark):
    df = spark.createDataFrame([("NA",), (None,), ("12.4",), ("12.5",), ("-2.5",), ("0.5",)], "x string")
    assert [r.v for r in df.select(reading_to_int(F.col("x")).alias("v")).collect()] == [0, 0, 12, 13, -3, 1]


@pytest.mark.parametrize("bad", ["abc", ""])
def test_other_text_is_an_error(spark, bad):
    df = spark.createDataFrame([(bad,)], "x string")
    with pytest.raises(Exception):
        df.select(reading_to_int(F.col("x"))).collect()


def test_lowercase_marker_is_not_missing(spark):
    df = spark.createDataFrame([("na",)], "x string")
    with pytest.raises(Exception):
        df.select(reading_to_int(F.col("x"))).collect()


def test_readings_round_once(spark):
    texts = ["0.49999999999", "-0.49999999999", "0.50000000001", "12.500000000000", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    register_scoring_functions(spark)
    for column in (reading_to_int(F.col("t")), F.expr("get_int(t)")):
        assert [r[0] for r in df.select(column).collect()] == [0, 0, 1, 13, 7]
