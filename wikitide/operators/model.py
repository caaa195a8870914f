"""Bot-flag model: learn which users are bots and score every user.

Per-user features are aggregated from the event table in one pass (no row
leaves Spark): activity volume and burstiness, the event-type mix, flag
rates, edit sizes, breadth across wikis and pages, comment habits, and the
shape of the user name (a ``bot`` suffix, an IP address, digits).  The
``bot`` column itself is never a feature; it only gives the training label:
true if any row of the user says bot, false if rows say not-bot and none
says bot, none when every row lacks the flag.

A logistic regression (Spark ML, distributed) is fitted on labelled users and
scores all users, including those without a label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitide.functions import minute_floor

FEATURES = (
    "log_events", "events_per_minute", "edit_share", "new_share", "log_share", "categorize_share",
    "other_type_share", "minor_share", "patrolled_share", "length_missing_share", "log_abs_length",
    "wiki_breadth", "title_breadth", "log_comment_length", "bot_comment_share", "empty_comment_share",
    "name_bot_suffix", "name_has_bot", "name_is_address", "name_has_digit",
)


def user_features(ev: DataFrame) -> DataFrame:
    """One row per user (neither NULL nor '') with behaviour features and label."""
    n = F.count(F.lit(1))

    def share(cond):
        return F.count_if(cond) / n

    users = ev.filter(F.col("user").isNotNull() & (F.col("user") != ""))
    agg = users.groupBy("user").agg(
        n.alias("n"),
        F.approx_count_distinct(minute_floor("dt")).alias("minutes"),
        share(F.col("type") == "edit").alias("edit_share"),
        share(F.col("type") == "new").alias("new_share"),
        share(F.col("type") == "log").alias("log_share"),
        share(F.col("type") == "categorize").alias("categorize_share"),
        share(~F.coalesce(F.col("type").isin("edit", "new", "log", "categorize"), F.lit(False)))
        .alias("other_type_share"),
        share(F.col("minor")).alias("minor_share"),
        share(F.col("patrolled")).alias("patrolled_share"),
        share(F.col("length").isNull()).alias("length_missing_share"),
        F.coalesce(F.avg(F.abs(F.col("length"))), F.lit(0.0)).alias("abs_length"),
        F.approx_count_distinct("wiki").alias("wikis"),
        F.approx_count_distinct("title").alias("titles"),
        F.coalesce(F.avg(F.length("comment")), F.lit(0.0)).alias("comment_length"),
        share(F.col("comment").rlike("(?i)^bot\\b")).alias("bot_comment_share"),
        share(F.coalesce(F.col("comment"), F.lit("")) == "").alias("empty_comment_share"),
        F.max(F.col("bot").cast("int")).alias("any_bot"),
        F.count("bot").alias("flagged"),
    )
    name = F.lower(F.col("user"))
    return agg.select(
        "user",
        F.log1p("n").alias("log_events"),
        (F.col("n") / F.greatest(F.col("minutes"), F.lit(1))).alias("events_per_minute"),
        "edit_share", "new_share", "log_share", "categorize_share", "other_type_share",
        "minor_share", "patrolled_share", "length_missing_share",
        F.log1p("abs_length").alias("log_abs_length"),
        (F.col("wikis") / F.col("n")).alias("wiki_breadth"),
        (F.col("titles") / F.col("n")).alias("title_breadth"),
        F.log1p("comment_length").alias("log_comment_length"),
        "bot_comment_share", "empty_comment_share",
        name.rlike("bot$").cast("double").alias("name_bot_suffix"),
        name.contains("bot").cast("double").alias("name_has_bot"),
        name.rlike(r"^(\d{1,3}(\.\d{1,3}){3}|[0-9a-f:]+:[0-9a-f:]*)$").cast("double").alias("name_is_address"),
        name.rlike(r"\d").cast("double").alias("name_has_digit"),
        F.when(F.col("flagged") > 0, (F.col("any_bot") == 1).cast("double")).alias("label"),
    ).na.fill(0.0, subset=list(FEATURES))


def fit_bot_model(features: DataFrame) -> PipelineModel:
    """Fit the scorer on users with a label."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    return pipeline.fit(features.filter(F.col("label").isNotNull()))


def score_users(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``user, bot_probability`` for every user in ``features``."""
    return model.transform(features).select(
        "user", vector_to_array("probability")[1].cast("double").alias("bot_probability")
    )


def bot_flag_model(ev: DataFrame) -> DataFrame:
    """Fit on every labelled user and score all users, labelled or not."""
    features = user_features(ev).cache()
    model = fit_bot_model(features)
    return score_users(model, features)
