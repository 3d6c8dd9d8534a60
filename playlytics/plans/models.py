"""Learned models over the per-device activity: purchase propensity from the
first week of play, and behavioural clusters for marketing segments.

Event logs are first reduced to one row per device and date (per device, date
and story for currency events) with partial aggregation, so the heavy devices
(the emulator, the most active players) shrink to a few hundred rows before
they meet the device table; the joins then filter to each device's window.
Training and scoring are Spark ML estimators, distributed over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import parse_mdy_date
from playlytics.operators import attach_scalars
from playlytics.plans.distributions import segment_features
from playlytics.plans.prepare import distinct_users, prepare_users

# Days after the install day that make up the observed first week (0..6).
FIRST_WEEK_DAYS = 6
# One device in this many is held out from training, chosen by a hash of its id.
HOLDOUT_EVERY = 5
# One scored device in this many is left out of a sale, as it is likeliest to buy anyway.
OWN_BUYERS = 10
# One device in this many of the others gets no sale, for comparison.
CONTROL_EVERY = 10
# Partitions of the training table, which has one row per device.
TRAINING_PARTS = 32
# Categorical device attributes the propensity model one-hot encodes.
CATEGORICAL_FEATURES = ["hw_ever_type", "country", "lang", "os_major"]
NUMERIC_FEATURES = [
    "sessions_w1",
    "active_days_w1",
    "spend_events_w1",
    "gems_earned_w1",
    "gems_spent_w1",
    "premium_choices_w1",
    "max_chapter_w1",
    "stories_w1",
    "first_session_lag",
]


def is_held_out(udid_col="udid", every: int = HOLDOUT_EVERY):
    """A fixed fifth of devices, independent of any label: a hash of the id."""
    return F.pmod(F.xxhash64(udid_col), F.lit(every)) == 0


def first_week_features(users: DataFrame, sessions: DataFrame, iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """One row per device with a parsable install date and no purchase in its
    first week: first-week activity features, device attributes, ``label``
    (a purchase dated after the first week) and ``held_out``."""
    devices = (
        distinct_users(prepare_users(users))
        .filter(F.col("udid").isNotNull() & F.col("install_date").isNotNull())
        .select(
            "udid",
            "install_date",
            "hw_ever_type",
            "country",
            "lang",
            F.substring_index("os_ver", ".", 1).alias("os_major"),
        )
    )
    days = lambda events, *keys: (
        events.filter(F.col("udid").isNotNull()).withColumn("date", parse_mdy_date("date")).filter(F.col("date").isNotNull()).groupBy("udid", "date", *keys)
    )
    amount = F.col("amount")
    purchase_days = days(iaps).agg(F.count(F.lit(1)).alias("purchases"))
    session_days = days(sessions).agg(F.count(F.lit(1)).alias("sessions"))
    spend_days = days(spendevents, "story").agg(
        F.count(F.lit(1)).alias("spends"),
        F.sum(F.when(amount < 0, -amount)).alias("earned"),
        F.sum(F.when(amount > 0, amount)).alias("spent"),
        F.count_if(F.col("spendtype") == "premiumChoice").alias("premium"),
        F.max(F.when(F.col("chapter") <= 80, F.col("chapter"))).alias("max_chapter"),
    )
    # One join brings all events to their device: each further one would take its own memory in the same tasks.
    events = spend_days.unionByName(session_days, allowMissingColumns=True).unionByName(purchase_days, allowMissingColumns=True)
    age = F.datediff("date", "install_date")
    in_week = lambda value: F.when(age.between(0, FIRST_WEEK_DAYS), value)
    stories = devices.join(events, "udid", "left").groupBy(*devices.columns, "story").agg(
        F.count(in_week(F.col("purchases"))).alias("_bought_in_week"),
        F.count(F.when(age > FIRST_WEEK_DAYS, F.col("purchases"))).alias("_bought_later"),
        F.sum(in_week(F.col("sessions"))).alias("sessions_w1"),
        F.count(in_week(F.col("sessions"))).alias("active_days_w1"),
        F.min(in_week(F.when(F.col("sessions").isNotNull(), age))).alias("first_session_lag"),
        F.sum(in_week(F.col("spends"))).alias("spend_events_w1"),
        F.sum(in_week(F.col("earned"))).alias("gems_earned_w1"),
        F.sum(in_week(F.col("spent"))).alias("gems_spent_w1"),
        F.sum(in_week(F.col("premium"))).alias("premium_choices_w1"),
        F.max(in_week(F.col("max_chapter"))).alias("max_chapter_w1"),
    )
    summed = ["_bought_in_week", "_bought_later", "sessions_w1", "active_days_w1", "spend_events_w1", "gems_earned_w1", "gems_spent_w1", "premium_choices_w1"]
    table = stories.groupBy(*devices.columns).agg(
        *(F.sum(c).alias(c) for c in summed),
        F.min("first_session_lag").alias("first_session_lag"),
        F.max("max_chapter_w1").alias("max_chapter_w1"),
        F.count(F.when(F.col("spend_events_w1") > 0, F.col("story"))).alias("stories_w1"),
    ).filter(F.col("_bought_in_week") == 0)
    numeric = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0 if c != "first_session_lag" else -1.0))
               for c in NUMERIC_FEATURES}
    return table.select(
        "udid",
        *CATEGORICAL_FEATURES,
        *[numeric[c].alias(c) for c in NUMERIC_FEATURES],
        (F.col("_bought_later") > 0).alias("label"),
        is_held_out().alias("held_out"),
    )


def propensity_estimator(seed: int = 7) -> Pipeline:
    """Index and one-hot the device attributes, assemble them with the
    activity counts and fit gradient-boosted trees on the label."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    gbt = GBTClassifier(labelCol="label_num", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
                        subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


def fit_propensity(table: DataFrame, seed: int = 7):
    """Fit the propensity pipeline on the devices that are not held out.

    The boosting draws rows by partition and position, so both are fixed: equal
    tables give equal models."""
    train = table.filter(~F.col("held_out")).withColumn("label_num", F.col("label").cast("double"))
    train = train.repartition(TRAINING_PARTS, "udid").sortWithinPartitions("udid")
    return propensity_estimator(seed).fit(train)


def score_held_out(model, table: DataFrame) -> DataFrame:
    """Held-out devices with their label and the model's purchase probability."""
    held = table.filter(F.col("held_out")).withColumn("label_num", F.col("label").cast("double"))
    scored = model.transform(held)
    return scored.select("udid", "label", vector_to_array("probability")[1].alias("score"))


def score_non_payers(model, table: DataFrame, users: DataFrame, iaps: DataFrame) -> DataFrame:
    """Purchase probability of every device of ``users`` without a purchase;
    null for devices that aren't in the first-week ``table``."""
    rest = users.select("udid").distinct().join(iaps.select("udid").distinct(), "udid", "left_anti")
    scores = model.transform(table).select("udid", vector_to_array("probability")[1].alias("score"))
    return rest.join(scores, "udid", "left")


def sale_groups(ranked: DataFrame) -> DataFrame:
    """udid, score and sale_group of devices ranked by ``position``, likeliest buyer first.

    ``own`` is the likeliest tenth, which gets no sale.  Of the others a random tenth is
    ``control`` and the rest gets the ``offer``.  A hash of the id decides between
    these two, so a device never moves from one to the other."""
    scored = ranked.agg(F.ceil(F.count("score") / OWN_BUYERS).alias("_own"))
    control = F.crc32(F.concat(F.lit("control:"), F.col("udid")).cast("binary")) % CONTROL_EVERY == 0
    group = F.when(F.col("score").isNotNull() & (F.col("position") <= F.col("_own")), "own").when(control, "control").otherwise("offer")
    return attach_scalars(ranked, scored).select("udid", "score", group.alias("sale_group"))


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label_num", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn("label_num", F.col("label").cast("double")))


# Behavioural clusters ----------------------------------------------------------

CLUSTER_FEATURES = ["sessions_n", "spend_count", "sessions_day", "spend_day", "active_day", "gems_net", "total_rev"]


def cluster_inputs(features: DataFrame) -> DataFrame:
    """Potential and Converted devices with log-scaled activity features;
    missing activity counts as none."""
    f = segment_features(features)

    def log1p_abs(c):
        return F.log1p(F.abs(F.coalesce(F.col(c).cast("double"), F.lit(0.0))))

    return f.select(
        "udid",
        "status",
        log1p_abs("sessions_n").alias("sessions_n"),
        log1p_abs("spend_count").alias("spend_count"),
        log1p_abs("sessions_day").alias("sessions_day"),
        log1p_abs("spend_day").alias("spend_day"),
        log1p_abs("active_day").alias("active_day"),
        (F.signum(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))) * log1p_abs("total_amount")).alias(
            "gems_net"
        ),
        log1p_abs("total_rev").alias("total_rev"),
    )


def cluster_estimator(k: int = 5, seed: int = 11) -> Pipeline:
    """Standardize the log features and fit k-means."""
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40)
    return Pipeline(stages=[assembler, scaler, kmeans])


def assign_clusters(model, inputs: DataFrame) -> DataFrame:
    """Each device's cluster with the features it was placed by."""
    return model.transform(inputs).select("udid", "status", F.col("cluster").cast("int").alias("cluster"),
                                          *CLUSTER_FEATURES)
