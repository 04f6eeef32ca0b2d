"""Data profiling for the source tables: null counts, value distributions, formats and null-rate drift."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    try_divide,
    when,
)

from followthrough.functions.common import alias_all, coalesce_zero
from followthrough.functions.contacts import is_dialable, phone_format
from followthrough.operators.activity import with_activity
from followthrough.operators.people import with_phone_key
from followthrough.operators.zones import ZoneMap
from followthrough.policy import DEFAULT_POLICY, Policy
from followthrough.sources.literals import create_literal_table
from followthrough.vocabulary import UNWORKED_CRM_STATUS


def _count_values(
    df: DataFrame, columns: Sequence[str], null_as: str | None = None
) -> DataFrame:
    """Count rows per column and value for all the given columns in a single scan."""
    stringified = df.select(
        *(
            coalesce(col(name).cast("string"), lit(null_as)).alias(name)
            for name in columns
        )
    )
    unpivoted = stringified.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, and the frequency of its most common value."""
    row_count = col("row_count")
    is_null = col("value").isNull()
    aggregates = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(is_null, row_count)),
        "distinct_count": count("value"),
        "top_count": F.max(when(~is_null, row_count)),
    }
    counts = _count_values(df, df.columns)
    zero_counts = create_literal_table(
        df.sparkSession, counts.schema, [(name, None, 0) for name in df.columns]
    )
    agg_exprs = (coalesce_zero(expr).alias(name) for name, expr in aggregates.items())
    return counts.union(zero_counts).groupBy("column_name").agg(*agg_exprs)


def list_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct raw value of the given columns with its row count and share of all rows."""
    share = col("row_count") / df.agg(count("*")).scalar()
    return _count_values(df, columns, null_as="null").withColumn("share", share)


def count_phone_formats(leads: DataFrame) -> DataFrame:
    """Count total leads and leads with undialable numbers per partner and phone format."""
    return (
        with_phone_key(leads)
        .groupBy("source", phone_format().alias("phone_format"))
        .agg(count("*").alias("leads"), count_if(~is_dialable()).alias("invalid_leads"))
    )


def flag_quality(
    leads: DataFrame,
    attempts: DataFrame,
    zip_timezones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each lead's phone key, time zone and four data-quality flags."""
    flags = {
        "flag_invalid_phone": ~is_dialable(),
        "flag_consent_unknown": col("consent_sms").isNull(),
        "flag_missing_email": col("email").isNull(),
        "flag_status_stale": (col("status") == UNWORKED_CRM_STATUS)
        & (col("attempts") > 0),
    }
    with_timezone = ZoneMap(zip_timezones, policy).locate(with_phone_key(leads))
    return with_activity(with_timezone, attempts).select(
        "lead_id", "phone_e164", "lead_timezone", *alias_all(flags)
    )


def track_null_rates(
    leads: DataFrame, columns: Sequence[str], min_leads: int, min_increase: float
) -> DataFrame:
    """Compare each partner's daily null rate per column with its cumulative rate over all prior days.

    A day is flagged as `drifted` if it has at least `min_leads` leads and its rate is up by at least `min_increase`.
    """
    null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
    daily = (
        leads.groupBy("source", to_date("received_at").alias("received_date"))
        .agg(count("*").alias("leads"), *null_counts)
        .unpivot(
            ["source", "received_date", "leads"], list(columns), "column_name", "nulls"
        )
    )
    prior_window = (
        Window.partitionBy("source", "column_name")
        .orderBy("received_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.withColumns(
        {f"prior_{name}": F.sum(name).over(prior_window) for name in ("leads", "nulls")}
    )

    # Cross-multiply so that floating-point error cannot hide an increase exactly at the threshold.
    total, nulls, prior_total, prior_nulls = (
        col(name).cast("decimal(15,0)")
        for name in ("leads", "nulls", "prior_leads", "prior_nulls")
    )
    threshold = Fraction(str(min_increase))
    meets_threshold = (
        nulls * prior_total - prior_nulls * total
    ) * threshold.denominator >= total * prior_total * threshold.numerator
    return daily.select(
        *("source", "received_date", "column_name", "leads"),
        try_divide("nulls", "leads").alias("null_rate"),
        try_divide("prior_nulls", "prior_leads").alias("prior_null_rate"),
        ((total >= min_leads) & prior_total.isNotNull() & meets_threshold).alias(
            "drifted"
        ),
    )
