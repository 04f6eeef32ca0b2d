"""Models that predict lead outcomes from features available at receipt.

Both models are logistic regressions with a time-based split: leads received before the split date are
used for training, and later leads are held out for testing.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    hour,
    lit,
    struct,
    to_json,
    weekday,
    when,
)

from followthrough.functions import rules
from followthrough.functions.common import first_match, alias_all
from followthrough.functions.contacts import is_dialable
from followthrough.functions.wallclock import (
    is_on_the_hour,
    is_outside_hours,
    timestamp_ntz_literal,
)
from followthrough.operators.activity import log_clock
from followthrough.operators.ledger import outcomes
from followthrough.operators.people import with_phone_key
from followthrough.operators.skew import broadcast_or_salted_join
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.scratch import materialize

HASHED_FEATURES = 1 << 14
PROFILES_PER_TASK = 200_000

# L2 (ridge) penalty, expressed as the precision of a normal prior on each coefficient. It shrinks
# partners with few leads toward the mean, and its effect decreases as the training set grows.
PRIOR_PRECISION = 4.0


def build_receipt_features(policy: Policy) -> dict[str, Column]:
    """Return the features available in a lead's row at receipt, excluding the ID, CRM status and attempt data."""
    return {
        "source": col("source"),
        "lead_type": col("lead_type"),
        "has_email": col("email").isNotNull(),
        "has_dialable_phone": is_dialable(),
        "sms_consent": rules.consent_label(),
        "consent_call": col("consent_call"),
        "came_off_hours": is_outside_hours(hour("received_at"), policy.staffed_hours),
        "came_on_weekend": weekday("received_at") >= 5,
        "came_on_the_hour": is_on_the_hour("received_at"),
    }


def predict_connects(
    leads: DataFrame,
    attempts: DataFrame,
    train_before: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Each lead's chance to connect if it is handled properly. Process failures say nothing about that."""
    label = when(~rules.is_process_failure(), rules.has_connected())
    lead_outcomes = outcomes(with_phone_key(leads), attempts, policy)
    return _fit_and_score(
        lead_outcomes, label, ("source", "lead_type", "has_email"), train_before, policy
    )


def predict_process_failures(
    leads: DataFrame,
    attempts: DataFrame,
    train_before: datetime,
    label_delay: timedelta,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each lead's probability of a process failure. Leads younger than `label_delay` have no label yet."""
    label = when(
        col("received_at") + label_delay <= log_clock(attempts),
        rules.is_process_failure(),
    )
    lead_outcomes = outcomes(with_phone_key(leads), attempts, policy)
    return _fit_and_score(
        lead_outcomes, label, ("source", "sms_consent"), train_before, policy
    )


def _fit_and_score(
    lead_outcomes: DataFrame,
    label: Column,
    interaction_cols: tuple[str, ...],
    train_before: datetime,
    policy: Policy,
) -> DataFrame:
    """Fit a model on the training split and predict a probability for every lead.

    All features are categorical, so leads with identical feature values are aggregated into one profile.
    Fitting and scoring run on these profiles, so the cost per iteration is independent of the lead count.
    """
    features = build_receipt_features(policy)
    is_before_cutoff = col("received_at") < timestamp_ntz_literal(train_before)
    split = first_match(
        (col("label").isNull(), "unlabelled"),
        (is_before_cutoff, "train"),
        otherwise="test",
    )
    dataset = materialize(
        lead_outcomes.withColumn("label", label).select(
            "lead_id", split.alias("split"), "label", *alias_all(features)
        )
    )

    training_label = when(col("split") == "train", col("label"))
    profiles = dataset.groupBy(*features).agg(
        count_if(training_label).alias("yes"), count_if(~training_label).alias("no")
    )
    profiles = materialize(
        profiles.withColumn("interaction", to_json(struct(*interaction_cols)))
    )
    num_profiles, num_positive, num_negative = (
        profiles.agg(count("*"), F.sum("yes"), F.sum("no")).fillna(0).first()
    )

    if num_positive and num_negative:
        # Deterministic partitioning and sorting fix the floating-point summation order, making runs reproducible.
        partitioned = profiles.repartition(
            num_profiles // PROFILES_PER_TASK + 1, *features
        ).sortWithinPartitions(*features)
        scored = _score_profiles(
            partitioned,
            [*features, "interaction"],
            training_leads=num_positive + num_negative,
        )
    else:
        scored = profiles.withColumn(
            "probability", lit((num_positive + 1) / (num_positive + num_negative + 2))
        )
    scores = scored.select(*features, F.round("probability", 6).alias("probability"))
    predictions = broadcast_or_salted_join(
        dataset, scores, num_profiles, list(features), ["lead_id"]
    )
    return predictions.select("lead_id", "split", "label", "probability")


def _score_profiles(
    profiles: DataFrame, input_cols: list[str], training_leads: int
) -> DataFrame:
    hashed = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=HASHED_FEATURES
    ).transform(profiles)
    weighted_examples = hashed.select(
        "features",
        explode(create_map(lit(1.0), "yes", lit(0.0), "no")).alias("label", "leads"),
    )
    estimator = LogisticRegression(
        weightCol="leads",
        regParam=PRIOR_PRECISION / training_leads,
        standardization=False,
        maxIter=100,
        tol=1e-4,
    )
    model = estimator.fit(weighted_examples.where(col("leads") > 0))
    return model.transform(hashed).withColumn(
        "probability", vector_to_array("probability")[1]
    )
