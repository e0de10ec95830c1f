"""Models over place visit data: usage-profile clusters, an industry classifier and forecasts.

Profiles are built by unpacking the hourly arrays and summing per place and hour of the week (a
partial aggregation, so a place with many weekly rows costs one row per hour and task), then
training with Spark ML estimators, which fit on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.places import PLACE_ID, latest_snapshot
from footfall.functions.dates import day_of
from footfall.functions.packed import count_array
from footfall.plans.analytics import weekly_place_visits
from footfall.session import checkpoint_root

HOURS_PER_WEEK = 168


def hourly_profiles(patterns: DataFrame) -> DataFrame:
    """Each place's share of visits in each of the 168 hours of the week, as an array.

    Places with no visits at all are left out. Element ``h`` of a row starting on weekday ``d``
    (Monday = 0) is hour ``24 * d + h`` of the week, modulo 168.
    """
    hours = patterns.select(PLACE_ID, F.weekday(day_of("date_range_start")).alias("_wd"),
                            F.posexplode(count_array("visits_by_each_hour")).alias("_pos", "visits"))
    hour = (F.col("_wd") * 24 + F.col("_pos")) % HOURS_PER_WEEK
    per_hour = hours.where(F.col("visits").isNotNull()) \
        .groupBy(PLACE_ID, hour.alias("how")).agg(F.sum("visits").alias("v"))
    totals = per_hour.groupBy(PLACE_ID).agg(
        F.sum("v").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("how", "v"))).alias("m"))
    share = F.transform(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)),
                        lambda h: F.coalesce(F.col("m")[h], F.lit(0)).cast("double")
                        / F.col("total").cast("double"))
    return totals.where(F.col("total") > 0).select(PLACE_ID, "total", share.alias("profile"))


def place_profile_clusters(patterns: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Places grouped by the shape of their weekly visit profile (k-means on hour shares).

    Returns the place, its cluster, the profile's peak hour of the week (0 = Monday 00:00) and
    its share of visits on weekend hours.
    """
    # One row per place, used for fitting and scoring: computed from the raw rows once.
    checkpoint_root(patterns.sparkSession)
    profiles = hourly_profiles(patterns).withColumn("features", array_to_vector("profile")) \
        .checkpoint()
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    if profiles.isEmpty():
        return profiles.select(PLACE_ID, F.lit(None).cast("int").alias("cluster"),
                               peak.cast("int").alias("peak_hour"),
                               F.lit(None).cast("double").alias("weekend_share"),
                               F.col("total").alias("visits"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    scored = model.transform(profiles)
    weekend = F.aggregate(F.slice("profile", 5 * 24 + 1, 48), F.lit(0.0), lambda a, x: a + x)
    return scored.select(PLACE_ID, F.col("cluster").cast("int"), peak.cast("int").alias("peak_hour"),
                         weekend.alias("weekend_share"), F.col("total").alias("visits"))


def naics_sector_classifier(patterns: DataFrame, poi: DataFrame, test_fraction: float = 0.2,
                            seed: int = 11) -> DataFrame:
    """Predict each place's 2-digit NAICS sector from its name, brand and hourly profile.

    Trains a multinomial logistic regression on places of the newest snapshot with a known code,
    holding out a random ``test_fraction`` of them; every place gets a prediction and a ``split``
    column (train, test or unlabeled) so held-out accuracy can be read off the result.
    """
    names = patterns.groupBy(PLACE_ID).agg(
        F.max("location_name").alias("location_name"), F.max("brands").alias("brands"))
    text = names.select(PLACE_ID, F.lower(F.concat_ws(" ", F.trim("location_name"),
                                                      F.coalesce("brands", F.lit(""))))
                        .alias("text"))
    labels = latest_snapshot(poi).where(F.col("naics_code").rlike("^[0-9]{2}")) \
        .groupBy(PLACE_ID).agg(F.min(F.substring("naics_code", 1, 2)).alias("sector"))
    # A place without hourly visits has an empty profile and still its name and brand.
    none = F.array_repeat(F.lit(0.0), 168)
    # The split follows from the place id, whatever the order and partitioning of the rows.
    draw = F.pmod(F.xxhash64(PLACE_ID, F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    data = text.join(hourly_profiles(patterns), PLACE_ID, "left").join(labels, PLACE_ID, "left") \
        .withColumn("profile_vec", array_to_vector(F.coalesce("profile", none))) \
        .withColumn("_r", draw)
    data = data.withColumn("split", F.when(F.col("sector").isNull(), F.lit("unlabeled"))
                           .when(F.col("_r") < test_fraction, F.lit("test"))
                           .otherwise(F.lit("train")))
    # One row per place, used for fitting and scoring: computed from the raw rows once.
    checkpoint_root(patterns.sparkSession)
    data = data.checkpoint()
    train = data.where(F.col("split") == "train")
    if train.isEmpty():
        # Nothing labeled to learn from: every place is returned without a prediction.
        return data.select(PLACE_ID, "sector", F.lit(None).cast("string").alias("predicted_sector"),
                           "split")
    indexer = StringIndexer(inputCol="sector", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=["tf", "profile_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           family="multinomial"),
    ])
    model = pipeline.fit(train)
    labels_in_order = model.stages[0].labels
    scored = model.transform(data.drop("label") if "label" in data.columns else data)
    back = IndexToString(inputCol="prediction", outputCol="predicted_sector",
                         labels=labels_in_order)
    return back.transform(scored).select(PLACE_ID, "sector", "predicted_sector", "split")


def place_visit_forecast(patterns: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast each place's visits for the ``horizon`` weeks after its last delivered week.

    Fits a least-squares line to all of the place's weekly visit totals and
    extends it, never below zero. Places with fewer than two such weeks repeat their last value.
    """
    weekly = weekly_place_visits(patterns).where(F.col("visits").isNotNull())
    x = F.date_diff("week_start", F.lit("1970-01-05").cast("date")) / 7.0
    y = F.col("visits").cast("double")
    fit = weekly.groupBy(PLACE_ID).agg(
        F.max("week_start").alias("last_week"), F.count(F.lit(1)).alias("weeks"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.max_by("visits", "week_start").alias("last_visits"))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    week = F.date_add("last_week", F.col("step") * 7)
    xf = F.date_diff(week, F.lit("1970-01-05").cast("date")) / 7.0
    line = F.col("intercept") + F.col("slope") * xf
    value = F.when(F.col("weeks") >= 2, F.greatest(line, F.lit(0.0))) \
        .otherwise(F.col("last_visits").cast("double"))
    return steps.select(PLACE_ID, week.alias("week_start"), F.col("step").cast("int"),
                        value.alias("forecast_visits"), "weeks")
