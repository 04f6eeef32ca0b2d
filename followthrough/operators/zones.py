"""Assign time zones to leads and convert logged timestamps to the customer's local time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col

from followthrough.functions.common import all_matches, lookup_value
from followthrough.functions.timezones import (
    hour_of_day,
    local_to_utc,
    to_local_seconds,
)
from followthrough.functions.wallclock import is_outside_hours
from followthrough.operators.skew import broadcast_or_salted_join
from followthrough.policy import DEFAULT_POLICY, Policy


class ZoneMap:
    """A ZIP code to time zone lookup table and its distinct zones.

    IANA defines only a few hundred zones, so they are safe to collect to the driver.
    """

    def __init__(
        self, zip_timezones: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._policy = policy
        self._table = zip_timezones.select(
            "property_zip", col("time_zone").alias("lead_timezone")
        )
        zips_per_zone = dict(self._table.groupBy("lead_timezone").count().collect())
        self._size = sum(zips_per_zone.values())
        self.zones = sorted({*zips_per_zone, policy.default_lead_zone})

    def locate(self, leads: DataFrame) -> DataFrame:
        """Add `lead_timezone` from the property's ZIP code, falling back to the policy default."""
        joined = broadcast_or_salted_join(
            leads, self._table, self._size, ["property_zip"], ["lead_id"], "left"
        )
        return joined.fillna({"lead_timezone": self._policy.default_lead_zone})

    def with_local_second(
        self,
        df: DataFrame,
        output_col: str,
        timestamp_col: str,
        log_zone: str | None = None,
    ) -> DataFrame:
        """Add `output_col` with the logged timestamp converted to local time in `lead_timezone`, in whole seconds."""
        local_seconds = lookup_value(
            "lead_timezone",
            {zone: to_local_seconds("_instant", zone) for zone in self.zones},
        )
        utc_instant = local_to_utc(timestamp_col, log_zone or self._policy.log_zone)
        return (
            df.withColumn("_instant", utc_instant)
            .withColumn(output_col, local_seconds)
            .drop("_instant")
        )

    def with_local_hour(
        self,
        attempts: DataFrame,
        output_col: str = "lead_local_hour",
        log_zone: str | None = None,
    ) -> DataFrame:
        """Add the hour in `lead_timezone` at which each attempt was made."""
        return self.with_local_second(
            attempts, output_col, "attempted_at", log_zone
        ).withColumn(output_col, hour_of_day(output_col))

    def quiet_zones(self, instant_col: str) -> Column:
        """Return an aggregate expression listing the zones in which any instant falls outside the allowed hours.

        Evaluating every zone at once allows attempts to be aggregated before they are joined to leads.
        """
        local_hours = {
            zone: hour_of_day(to_local_seconds(instant_col, zone))
            for zone in self.zones
        }
        return all_matches(
            (
                bool_or(
                    is_outside_hours(local_hours[zone], self._policy.allowed_hours)
                ),
                zone,
            )
            for zone in local_hours
        )
