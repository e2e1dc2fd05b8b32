import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from silverline.plans.churn_model import fit_churn_model, score_churn


def test_scores_in_a_session_that_used_an_observation(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up users: those seen long ago churned.
    rows = [(i, dt.date(2026, 4, 16) - dt.timedelta(days=i % 14), i % 14, 1 + i % 3, 5, i % 2, 10.0 * (i % 2), i % 14 > 6) for i in range(60)]
    features = spark.createDataFrame(rows, "user_id bigint, last_event_date date, recency_days int, active_days bigint, events bigint, "
                                           "purchases bigint, spend double, churned boolean")
    scores = {r["user_id"]: r["churn_probability"] for r in score_churn(fit_churn_model(features), features).collect()}
    assert scores.keys() == set(range(60))
    assert all((p > 0.5) == (i % 14 > 6) for i, p in scores.items())
