"""Tests that sketches stay within their error bounds and models beat a simple baseline on held-out leads."""

import pytest
from pyspark.sql.functions import lit

from followthrough.operators import models
from followthrough.plans.catalog import build_sql_statement
from followthrough.plans.estimates import queries
from followthrough.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    collect_dicts,
    run_sql,
    run_reference_sql,
)

ALL_INPUTS = [
    ("spark", "sample_dir"),
    ("strained_spark", "odd_dir"),
    ("spark", "empty_dir"),
]

# Model name -> (SQL label expression, grouping columns for the mean-label baseline).
MODELS = {
    "connect_propensity": (
        "CASE outcome WHEN 5 THEN true WHEN 4 THEN false END",
        ["source", "lead_type", "has_email"],
    ),
    "process_failure_risk": (
        f"CASE WHEN received_at + INTERVAL 24 HOUR <= ({build_sql_statement('log_clock')}) THEN outcome <= 3 END",
        ["source", "consent"],
    ),
}


@pytest.fixture(params=ALL_INPUTS, ids=lambda names: names[1])
def given(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_approx_percentiles_are_within_rank_error_bound(given):
    touched_pdf = (
        run_reference_sql(given[1], "lead_progress")
        .to_pandas()
        .dropna(subset="latency")
    )
    estimates = collect_dicts(queries.approx_first_touch_percentiles(*given))
    assert len(estimates) == 3 * touched_pdf["source"].nunique()
    for row in estimates:
        latencies = touched_pdf["latency"][touched_pdf["source"] == row["source"]]
        rank = row["percent"] / 100 * len(latencies)
        tolerance = 0.0005 * len(latencies) + 1
        assert (
            row["touched_leads"] == len(latencies)
            and row["minutes"] in latencies.values
        )
        assert (latencies < row["minutes"]).sum() <= rank + tolerance
        assert (latencies <= row["minutes"]).sum() >= rank - tolerance


def test_approx_people_contacted_is_within_three_percent(given):
    leads_sql = build_sql_statement("keyed_leads")
    sql = f"SELECT attempted_at::DATE AS day, phone_e164 FROM outreach_attempts JOIN ({leads_sql}) USING (lead_id)"
    contacts = collect_dicts(run_sql(given[1], sql))
    estimates = index_by_key(queries.approx_people_contacted(*given), "attempt_date")
    assert estimates.keys() == {contact["day"] for contact in contacts}
    for day, row in estimates.items():
        assert row["attempts"] == sum(contact["day"] == day for contact in contacts)
        for column, days in (("people", 1), ("people_30d", 30)):
            phones = {
                contact["phone_e164"]
                for contact in contacts
                if 0 <= (day - contact["day"]).days < days
            }
            assert row[column] == pytest.approx(len(phones), rel=0.03, abs=1)


def load_labelled_leads(data_dir, name):
    return run_sql(
        data_dir,
        f"""SELECT lead_id, if(label IS NULL, 'unlabelled', if(received_at < '2026-02-01', 'train', 'test')) AS split,
                   label, source, lead_type, email IS NOT NULL AS has_email, concat(consent_sms) AS consent
            FROM (SELECT *, {MODELS[name][0]} AS label FROM ({build_sql_statement("lead_progress")}))""",
    )


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("name", MODELS)
def test_every_lead_has_expected_label_and_valid_probability(given, name):
    predictions = getattr(queries, name)(*given).toArrow()
    columns = ["lead_id", "split", "label"]
    assert_same_rows(
        predictions.select(columns), load_labelled_leads(given[1], name).select(columns)
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_is_calibrated_and_beats_baseline_on_test_split(spark, sample_dir, name):
    predictions = (
        getattr(queries, name)(spark, sample_dir)
        .select("lead_id", "probability")
        .toPandas()
    )
    leads = (
        load_labelled_leads(sample_dir, name)
        .to_pandas()
        .dropna(subset="label")
        .astype({"label": bool})
        .merge(predictions)
    )
    train = leads[leads["split"] == "train"]
    test = leads[leads["split"] == "test"]
    group_columns = MODELS[name][1]
    positive_rates = train.groupby(group_columns)["label"].mean().rename("share")
    baseline = test.join(positive_rates, on=group_columns)["share"].fillna(
        train["label"].mean()
    )
    assert train["probability"].mean() == pytest.approx(
        train["label"].mean(), abs=0.005
    )
    assert area_under_roc(test["label"], test["probability"]) > area_under_roc(
        test["label"], baseline
    )


def test_scores_have_no_leakage_from_crm_status_or_test_split_outcomes(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    split_date = at("2026-02-01")
    train_attempts_df = tables.attempts.join(
        tables.leads.where("received_at < timestamp_ntz'2026-02-01'"),
        "lead_id",
        "left_semi",
    )
    expected_df = models.predict_connects(tables.leads, tables.attempts, split_date)
    actual_df = models.predict_connects(
        tables.leads.withColumn("status", lit("x")), train_attempts_df, split_date
    )
    assert_same_rows(
        actual_df.select("lead_id", "probability"),
        expected_df.select("lead_id", "probability"),
    )
