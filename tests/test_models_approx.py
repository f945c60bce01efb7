"""Model and approximate jobs against brute-force answers on the same trips."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from farebox.functions import duration_minutes
from farebox.plans import approx, models
from farebox.plans.common import clean_trips


def _clean_pdf(spark, folder):
    df = clean_trips(spark, folder).withColumn("duration", duration_minutes())
    return df.toPandas()


def test_fare_fit_matches_least_squares(spark, sf0001):
    got = {r.taxi_type: r for r in models.fare_linear_fit(spark, sf0001).collect()}
    pdf = _clean_pdf(spark, sf0001)
    train = pdf[
        (pdf.pickup_ts.dt.year == 2023)
        & (pdf.trip_distance > 0) & (pdf.trip_distance <= 100)
        & (pdf.fare_amount > 0) & (pdf.duration > 0) & (pdf.duration <= 180)
    ]
    for fleet, rows in train.groupby("taxi_type"):
        x = np.column_stack([np.ones(len(rows)), rows.trip_distance, rows.duration])
        beta, *_ = np.linalg.lstsq(x, rows.fare_amount.to_numpy(), rcond=None)
        resid = rows.fare_amount.to_numpy() - x @ beta
        r2 = 1 - (resid ** 2).sum() / ((rows.fare_amount - rows.fare_amount.mean()) ** 2).sum()
        g = got[fleet]
        assert g.n_train == len(rows)
        for a, b in zip((g.intercept, g.per_mile, g.per_minute, g.r2), (*beta, r2)):
            assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
        s = math.sqrt((resid ** 2).mean())
        want_out = int((np.abs(resid) > 3 * s).sum())
        got_out = models.fare_outliers_from_fit(spark, sf0001).filter(F.col("taxi_type") == fleet).count()
        assert got_out == want_out


def test_forecast_is_the_weekday_mean_of_the_last_four_weeks(spark, sf0001):
    got = models.daily_volume_forecast(spark, sf0001)
    assert got.dtypes == [("taxi_type", "string"), ("date", "date"), ("forecast_trips", "double")]
    got, pdf = got.toPandas(), _clean_pdf(spark, sf0001)
    pdf["d"] = pdf.pickup_ts.dt.normalize()
    for fleet, rows in pdf.groupby("taxi_type"):
        daily = rows.groupby("d").size()
        own = got[got.taxi_type == fleet].sort_values("date")
        assert [str(d) for d in own.date] == [f"2024-01-0{k}" for k in range(1, 8)]
        for _, r in own.iterrows():
            same = [pd.Timestamp(r.date) - pd.Timedelta(days=7 * k) for k in range(1, 5)]
            assert math.isclose(r.forecast_trips, sum(daily.get(d, 0) for d in same) / 4.0)


def test_trips_of_other_years_do_not_move_the_forecast(spark, sf0001, tmp_path):
    before = sorted(map(tuple, models.daily_volume_forecast(spark, sf0001).collect()))
    for table, pickup in (("yellow_trips", "tpep_pickup_datetime"), ("green_trips", "lpep_pickup_datetime")):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        late = rows.withColumn(pickup, F.concat(F.lit("2024-01-0"), F.pmod(F.xxhash64(pickup), F.lit(9)) + 1, F.lit(" 08:00:00")))
        rows.union(late).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert sorted(map(tuple, models.daily_volume_forecast(spark, str(tmp_path)).collect())) == before


def test_forecast_error_of_a_made_up_series(spark):
    """Twenty trips every day, and thirty on the last."""
    days = spark.range(35).selectExpr("'a' AS taxi_type", "date_add(date'2023-11-27', int(id)) AS pickup_date", "if(id = 34, 30, 20) AS trips")
    error = models.forecast_error(days, date(2023, 12, 31)).collect()
    assert len(error) == 1 and math.isclose(error[0].error_pct, 100 / 3 / 7)


def test_tips_are_predicted_for_each_held_out_trip(spark):
    """Made-up trips where a long ride is tipped and a short one is not."""
    rows = spark.range(2000).selectExpr(
        "'yellow_taxi' AS taxi_type",
        "timestamp_ntz'2023-05-01 00:00:00' + make_interval(0, 0, 0, 0, int(id % 24), 0, 0) AS pickup_ts",
        "timestamp_ntz'2023-05-02 00:00:00' AS dropoff_ts",
        "id AS pu_location_id",
        "id % 7 AS do_location_id",
        "double(id % 20) AS trip_distance",
        "IF(id % 2 = 0, 'North', null) AS pickup_borough",
        "IF(id % 20 >= 10, 2.5, 0.0) AS tip_amount",
    )
    got = models.predict_tips(rows)
    trips = got.collect()
    assert 200 < len(trips) < 600
    assert all(r.label == int(r.trip_distance >= 10) for r in trips)
    assert sum(r.label == r.predicted for r in trips) >= 0.95 * len(trips)
    scores = models.tip_scores(got).first()
    assert scores.test_rows == len(trips) and scores.accuracy >= 0.95 and scores.auc > 0.98
    assert models.predict_tips(rows.filter("tip_amount > 0")).collect() == []


def test_duration_estimates_beat_the_fleet_median(spark, sf001):
    got = models.trip_duration_estimates(spark, sf001).toPandas()
    past = clean_trips(spark, sf001).filter(
        "year(pickup_ts) = 2023 AND month(pickup_ts) < 12 AND trip_distance > 0 AND trip_distance <= 100"
    ).selectExpr("taxi_type", "timestampdiff(SECOND, pickup_ts, dropoff_ts) / 60.0D AS minutes")
    past = past.filter("minutes > 0 AND minutes <= 180").toPandas()
    median = got.taxi_type.map(past.groupby("taxi_type").minutes.median())
    assert len(got) and (got.estimated_minutes > 0).all()
    error = (got.estimated_minutes - got.minutes).abs().mean()
    assert error <= 0.8 * (median - got.minutes).abs().mean()


def test_durations_without_past_trips(spark, sf0001):
    trips = clean_trips(spark, sf0001).filter("trip_distance > 0").selectExpr("*", "1.0D AS minutes")
    assert models.estimate_durations(trips.limit(0), trips).count() == 0
    unseen = trips.withColumn("taxi_type", F.lit("blue_taxi"))
    assert models.estimate_durations(trips, unseen).count() == trips.count()


def test_zone_clusters_cover_every_pickup_zone_once(spark, sf0001):
    got = models.zone_profile_clusters(spark, sf0001)
    zones = clean_trips(spark, sf0001).select("pu_location_id").distinct().count()
    assert got.count() == zones == got.select("pu_location_id").distinct().count()
    assert got.agg(F.sum("total_trips")).collect()[0][0] == clean_trips(spark, sf0001).count()


def _rank_ok(values, q, p, slack):
    n = len(values)
    le = sum(v <= q for v in values)
    lt = sum(v < q for v in values)
    return le >= (p - slack) * n and lt <= (p + slack) * n and q in values


def test_approx_quantiles_meet_their_rank_bound(spark, sf001):
    got = approx.approx_fare_per_mile_quantiles(spark, sf001).collect()
    pdf = clean_trips(spark, sf001).filter("trip_distance > 0").withColumns(
        {"r": F.col("fare_amount") / F.col("trip_distance"), "y": F.year("pickup_ts"), "m": F.month("pickup_ts")}
    ).toPandas()
    groups = {k: sorted(v.r.tolist()) for k, v in pdf.groupby(["taxi_type", "y", "m"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.taxi_type, r.year, r.month)]
        assert r.n == len(vals)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, p, 0.01)


def test_approx_duration_median_meets_its_rank_bound(spark, sf0001):
    got = approx.approx_trip_duration_median(spark, sf0001).collect()
    pdf = clean_trips(spark, sf0001).filter("dropoff_ts > pickup_ts").withColumns(
        {"d": duration_minutes(), "y": F.year("pickup_ts"), "m": F.month("pickup_ts")}
    ).toPandas()
    groups = {k: sorted(v.d.tolist()) for k, v in pdf.groupby(["taxi_type", "pu_location_id", "y", "m"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.taxi_type, r.pu_location_id, r.year, r.month)]
        assert r.m == len(vals) and _rank_ok(vals, r.median_minutes, 0.5, 0.01)


def test_distinct_routes_within_five_percent(spark, sf001):
    got = approx.approx_distinct_routes(spark, sf001).collect()
    exact = {
        (r.taxi_type, r.y, r.m): (r.trips, r.routes)
        for r in clean_trips(spark, sf001)
        .groupBy("taxi_type", F.year("pickup_ts").alias("y"), F.month("pickup_ts").alias("m"))
        .agg(F.count("*").alias("trips"), F.count_distinct("pu_location_id", "do_location_id").alias("routes"))
        .collect()
    }
    for r in got:
        trips, routes = exact[(r.taxi_type, r.year, r.month)]
        assert r.trips == trips and abs(r.routes_est - routes) <= 0.05 * routes


def test_heavy_routes_bounds(spark, sf0001):
    got = {(r.taxi_type, r.pu_location_id, r.do_location_id): r.trips_est
           for r in approx.approx_heavy_routes(spark, sf0001).collect()}
    routes = clean_trips(spark, sf0001).groupBy("taxi_type", "pu_location_id", "do_location_id").count().toPandas()
    totals = routes.groupby("taxi_type")["count"].sum()
    for _, r in routes.iterrows():
        n = totals[r.taxi_type]
        key = (r.taxi_type, r.pu_location_id, r.do_location_id)
        if r["count"] >= 0.01 * n:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert key not in got


def test_sampled_mean_is_near_the_true_one(spark, sf001):
    rows = approx.sampled_fare_per_mile_mean(spark, sf001).collect()
    trips = clean_trips(spark, sf001, fleets=("yellow_taxi",)).filter("trip_distance > 0")
    truth = trips.groupBy(F.year("pickup_ts").alias("y"), F.month("pickup_ts").alias("m")).agg(
        F.avg(F.col("fare_amount") / F.col("trip_distance")).alias("mean"), F.count("*").alias("n")
    )
    truth = {(r.y, r.m): r for r in truth.collect()}
    large = [r for r in rows if truth[r.year, r.month].n > 1000]
    assert len(large) >= 10
    assert all(0.05 < r.sample_trips / truth[r.year, r.month].n < 0.15 for r in large)
    # An estimate of a tenth of the trips misses by few of its standard errors;
    # rare tiny distances make the mean's tail heavy, so one month may miss more.
    missed = [r for r in large if abs(r.est_avg_fare_per_mile - truth[r.year, r.month].mean) > 4 * r.std_error]
    assert len(missed) <= len(large) // 3
