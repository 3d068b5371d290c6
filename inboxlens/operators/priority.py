"""Reply priority: which incoming messages tend to get a reply soon.

Past dated incoming messages are labelled by whether an outgoing message to
the same number followed within ``reply_within_s`` seconds (the as-of reply
lookup used for reply latency). Messages too recent for the outcome to be
known are left out of training. Features are built-in column expressions:
time of day and week, text length and shape, whether the sender is a short
code or a saved contact, and the sender's smoothed past reply rate. A Spark
ML logistic regression (distributed gradient steps over the training rows)
learns the weights; the current truly new messages are scored by it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.operators.activity import reply_delays
from inboxlens.operators.common import contact_names
from inboxlens.operators.inbox import unread_candidates, with_contact_name
from inboxlens.session import checkpoint_root

REPLY_WITHIN_S = 3600
FEATURES = ["hour_sin", "hour_cos", "weekend", "log_length", "has_question", "is_blank",
            "short_code", "named", "sender_reply_rate"]
# Prior weight of the smoothed per-sender reply rate (pseudo-messages).
RATE_PRIOR = 5.0


def _features(rows: DataFrame, contacts: DataFrame, rates: DataFrame) -> DataFrame:
    hour = F.hour("received_at") + F.minute("received_at") / 60.0
    angle = hour * F.lit(2 * 3.141592653589793 / 24)
    text = F.coalesce(F.col("message"), F.lit(""))
    named = contact_names(contacts).select("phone_number", F.lit(1.0).alias("named"))
    return (rows.join(named, "phone_number", "left")
            .join(rates, "phone_number", "left")
            .select("*",
                    F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
                    F.dayofweek("received_at").isin(1, 7).cast("double").alias("weekend"),
                    F.log1p(F.char_length(text)).alias("log_length"),
                    F.col("message").contains("?").cast("double").alias("has_question"),
                    (F.trim(text) == "").cast("double").alias("is_blank"),
                    (~F.col("phone_number").startswith("+")).cast("double").alias("short_code"))
            .fillna(0.0, ["named", "has_question"])
            .withColumn("sender_reply_rate", F.coalesce(F.col("_rate"), F.col("_prior"))))


def _training_rows(messages: DataFrame, reply_within_s: int) -> DataFrame:
    """Dated incoming messages whose reply outcome is known, with a 0/1 label."""
    delays = reply_delays(messages, carry=("message",))
    horizon = messages.agg(F.max("received_at")).scalar()
    known = F.col("received_at") <= F.timestamp_add("SECOND", F.lit(-reply_within_s), horizon)
    return (delays.where(known)
            .withColumn("label", (F.coalesce(F.col("_reply_s"), F.lit(1e18))
                                  <= reply_within_s).cast("double")))


def _sender_rates(training: DataFrame) -> DataFrame:
    base = training.agg(F.avg("label").alias("_base")).scalar()
    return (training.groupBy("phone_number")
            .agg(((F.sum("label") + F.lit(RATE_PRIOR) * base)
                  / (F.count(F.lit(1)) + F.lit(RATE_PRIOR))).alias("_rate"),
                 (F.count(F.lit(1)) + F.lit(RATE_PRIOR)).alias("_weight"))
            .withColumn("_prior", base))


def _fit(training: DataFrame, contacts: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled rows; the feature table is checkpointed once, because the
    optimiser passes over it many times."""
    checkpoint_root(training.sparkSession)
    labelled = training.checkpoint(eager=True)
    rates = _sender_rates(labelled).checkpoint(eager=True)
    # A row's own outcome must not show in its sender's rate.
    others = (F.col("_rate") * F.col("_weight") - F.col("label")) / (F.col("_weight") - 1)
    featured = (_features(labelled, contacts, rates)
                .withColumn("sender_reply_rate", F.coalesce(others, "_prior")).fillna(0.0, FEATURES)
                .select("label", *FEATURES).checkpoint(eager=True))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    return pipeline.fit(featured), rates


def fit_reply_model(messages: DataFrame, contacts: DataFrame,
                    reply_within_s: int = REPLY_WITHIN_S) -> tuple[PipelineModel, DataFrame]:
    """Train the model; returns it with the per-sender reply rates it uses."""
    return _fit(_training_rows(messages, reply_within_s), contacts)


def held_out_auc(messages: DataFrame, contacts: DataFrame, train_until,
                 reply_within_s: int = REPLY_WITHIN_S) -> float:
    """Area under the ROC curve on messages after ``train_until``, training before it."""
    cutoff = F.to_timestamp_ntz(F.lit(str(train_until)))
    training = _training_rows(messages, reply_within_s)
    early, late = training.where(F.col("received_at") < cutoff), \
        training.where(F.col("received_at") >= cutoff)
    model, rates = _fit(early, contacts)
    scored = model.transform(_features(late, contacts, rates).fillna(0.0, ["sender_reply_rate"]))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def reply_priority_model(messages: DataFrame, contacts: DataFrame,
                         reply_within_s: int = REPLY_WITHIN_S) -> DataFrame:
    """The current truly new messages with ``reply_score``: the learned chance of a
    reply within ``reply_within_s`` seconds. Features that need a missing number or
    time count as 0."""
    model, rates = fit_reply_model(messages, contacts, reply_within_s)
    current = (unread_candidates(messages)
               .select("phone_number", "message_id", "message", "received_at"))
    prior = rates.select(F.first("_prior").alias("_p")).scalar()
    featured = (_features(current, contacts, rates)
                .withColumn("sender_reply_rate",
                            F.coalesce(F.col("sender_reply_rate"), prior, F.lit(0.0)))
                .fillna(0.0, FEATURES))
    scored = model.transform(featured).withColumn(
        "reply_score", vector_to_array("probability")[1])
    return with_contact_name(scored, contacts, by="received_at").select(
        "phone_number", "contact_name", "message_id", "received_at", "reply_score")
