from pyspark.sql import functions as F

from eyeflow.functions import distributions as D


def test_known_values(spark):
    df = spark.createDataFrame([(2.0, 5.0)], "t double, df double")
    r = df.select(D.t_two_sided_p("t", "df").alias("p"), D.t_quantile(F.lit(0.975), "df").alias("q"),
                  D.f_quantile(F.lit(0.95), F.lit(5.0), F.lit(10.0)).alias("fq"),
                  D.chi2_upper_p(F.lit(3.841458820694124), F.lit(1.0)).alias("c"),
                  D.f_upper_p(F.lit(3.325834530413), F.lit(5.0), F.lit(10.0)).alias("fp")).first()
    assert abs(r["p"] - 0.1019394788) < 1e-8
    assert abs(r["q"] - 2.5705818366) < 1e-8
    assert abs(r["fq"] - 3.3258345304) < 1e-8
    assert abs(r["c"] - 0.05) < 1e-10
    assert abs(r["fp"] - 0.05) < 1e-9


def test_null_inputs_stay_null(spark):
    df = spark.createDataFrame([(None, 3.0)], "t double, df double")
    assert df.select(D.t_two_sided_p("t", "df").alias("p")).first()["p"] is None
