"""Tests for the command-line interface."""

from datetime import date

import pytest

from followthrough import Policy
from followthrough.cli import main, parse_settings
from followthrough.operators.views import LedgerFilter
from followthrough.plans.catalog import discover_queries
from followthrough.sources.store import Store
from followthrough.streaming.compliance import compliance_alerts
from tests.support import assert_same_rows, at, run_reference_sql

QUERIES = discover_queries()


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_settings_are_parsed_as_declared_parameter_types():
    raw_settings = [
        "cutoff=2026-01-02 03:04",
        'policy={"sla_minutes": 30, "cadence_with_sms": ["call", "sms"]}',
    ]
    assert parse_settings(QUERIES["ledger_at_cutoff"], raw_settings) == {
        "cutoff": at("2026-01-02 03:04"),
        "policy": Policy(sla_minutes=30, cadence_with_sms=("call", "sms")),
    }
    assert parse_settings(
        QUERIES["filtered_kpis"], ['selection={"received": ["2026-01-01", null]}']
    ) == {"selection": LedgerFilter(received=(date(2026, 1, 1), None))}
    for raw_setting in ("terms=9517", "terms=[9517]", 'terms=["9517"]'):
        assert parse_settings(QUERIES["lead_lookup"], [raw_setting]) == {
            "terms": ("9517",)
        }


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_journeys", "--data", "anywhere", "--set", "n=3"])
    assert "it has: k" in capsys.readouterr().err


def test_run_saves_the_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "top_journeys",
            "--data",
            odd_dir,
            "--set",
            "k=3",
            "--save",
            f"{tmp_path}/top",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_stream_processes_available_events(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/lead_events.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    path_args = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--output-dir",
        f"{tmp_path}/out",
        "--data",
        odd_dir,
    ]
    main(["stream", "compliance_alerts", *path_args])
    assert_same_rows(
        compliance_alerts(Store(spark, f"{tmp_path}/out").current),
        run_reference_sql(odd_dir, "stream_compliance_alerts"),
    )
