"""Parse raw text into typed columns and validate it against a table's constraints.

Validation errors are formatted as "rule:column". Rows are never dropped or repaired here: they keep their
values and gain a `reasons` array, so each job can decide how strict to be.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    btrim,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, TimestampNTZType

from followthrough.functions.common import (
    all_matches,
    first_match,
    is_true,
    alias_all,
    coalesce_zero,
)
from followthrough.functions.parsing import (
    parse_boolean,
    parse_timestamp,
    split_csv_line,
)
from followthrough.operators.skew import salted_join
from followthrough.sources.schemas import ATTEMPTS, LEADS, TableSpec
from followthrough.sources.scratch import materialize

# Uniquely identifies a line in an extract and defines the read order.
LINE_KEY = ("file_name", "line_no")
MALFORMED = "malformed:*"


def parse_typed_columns(
    spec: TableSpec, time_formats: Sequence[str] = ()
) -> dict[str, Column]:
    """Return expressions that parse the table's timestamp and boolean columns from raw columns of the same names."""
    parsers = {
        TimestampNTZType(): lambda column: parse_timestamp(column, time_formats),
        BooleanType(): parse_boolean,
    }
    return {
        field.name: parsers[field.dataType](field.name)
        for field in spec.schema
        if field.dataType in parsers
    }


def build_validation_errors(
    spec: TableSpec, time_formats: Sequence[str] = ()
) -> Column:
    """Build a sorted array of the type, not-null and domain errors in a row of raw text columns."""
    typed_cols = parse_typed_columns(spec, time_formats)
    checks = {
        f"not_null:{field.name}": col(field.name).isNull()
        for field in spec.schema
        if not field.nullable
    }
    checks |= {
        f"type:{name}": col(name).isNotNull() & value.isNull()
        for name, value in typed_cols.items()
    }
    checks |= {
        f"domain:{name}": ~col(name).isin(*allowed)
        for name, allowed in spec.allowed_values.items()
    }
    checks |= {
        f"domain:{name}": length(name) > max_length
        for name, max_length in spec.max_lengths.items()
    }
    return all_matches((checks[reason], reason) for reason in sorted(checks))


def is_clean() -> Column:
    """Return whether a validated row has no errors."""
    return size("reasons") == 0


def is_data_line() -> Column:
    """Return whether a line holds data. The first line of a file is always treated as the header."""
    return col("line_no") > 1


def split_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Split each data line into the table's raw text columns by position and add a `well_formed` flag.

    A blank line, invalid quoting or the wrong number of fields leaves all the table's columns null.
    """
    fields = col("fields")
    raw_cols = {
        name: when(col("well_formed"), fields[index])
        for index, name in enumerate(spec.columns)
    }
    return (
        lines.where(is_data_line())
        .withColumn("fields", split_csv_line("line_text"))
        .withColumn("well_formed", is_true(size(fields) == len(spec.columns)))
        .withColumns(raw_cols)
        .drop("fields")
    )


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each data line into a typed row with its file name and line number. Unparseable values become null."""
    return (
        split_lines(lines, spec)
        .withColumns(parse_typed_columns(spec))
        .select(*LINE_KEY, "well_formed", *spec.columns)
    )


def check_values(
    raw_df: DataFrame, spec: TableSpec, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse raw text columns and add row-level validation errors as `reasons`. Requires a `well_formed` column."""
    reasons = when(
        col("well_formed"), build_validation_errors(spec, time_formats)
    ).otherwise(lit([MALFORMED]))
    return raw_df.withColumns(
        {**parse_typed_columns(spec, time_formats), "reasons": reasons}
    )


def shared_keys(
    df: DataFrame, spec: TableSpec, *aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return the primary keys that occur in more than one row."""
    key_counts = (
        df.dropna(subset=[spec.key])
        .groupBy(*within, spec.key)
        .agg(count("*").alias("holders"), *aggs)
    )
    return key_counts.where(col("holders") > 1)


def find_duplicate_key_lines(
    lines: DataFrame, spec: TableSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Return the lines that duplicate the primary key of an earlier line in any file."""
    first_occurrences = shared_keys(
        lines, spec, F.min(struct(*LINE_KEY)).alias("first_holder"), within=within
    )
    occurrences = salted_join(lines, first_occurrences, [*within, spec.key], LINE_KEY)
    return occurrences.where(struct(*LINE_KEY) > col("first_holder")).select(*LINE_KEY)


def find_orphan_lines(
    attempt_lines: DataFrame, leads: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the attempt lines that reference a lead missing from `leads`."""
    keyed_lines = attempt_lines.dropna(subset=["lead_id"])
    join_keys = [*within, "lead_id"]
    return salted_join(
        keyed_lines,
        leads.select(*join_keys).distinct(),
        join_keys,
        LINE_KEY,
        "left_anti",
    ).select(*LINE_KEY)


def list_violations(
    lead_lines: DataFrame, attempt_lines: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per validated line and violated rule.

    Key checks include lines with other errors. They span all files, or each group defined by the `within` columns.
    """

    def find_table_violations(lines: DataFrame, spec: TableSpec) -> DataFrame:
        duplicates = find_duplicate_key_lines(lines, spec, within).withColumn(
            "reason", lit(f"primary_key:{spec.key}")
        )
        return lines.select(*LINE_KEY, explode("reasons").alias("reason")).union(
            duplicates
        )

    orphans = find_orphan_lines(attempt_lines, lead_lines, within).withColumn(
        "reason", lit("foreign_key:lead_id")
    )
    violations = union_table_results(
        find_table_violations(lead_lines, LEADS),
        find_table_violations(attempt_lines, ATTEMPTS).union(orphans),
    )
    parts = split("reason", ":")
    return violations.select(
        "table_name", *LINE_KEY, parts[0].alias("rule"), parts[1].alias("column_name")
    )


def collect_reasons_per_line(violations: DataFrame) -> DataFrame:
    """Aggregate violations into one row per line with a sorted `reasons` array."""
    reasons = sort_array(collect_list(concat_ws(":", "rule", "column_name")))
    return violations.groupBy("table_name", *LINE_KEY).agg(reasons.alias("reasons"))


def count_bad_rows(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each validated table's total rows and those with a validation error, a duplicate key or an unknown lead.

    A single aggregation of both tables by lead ID yields the row counts, duplicate lead IDs and orphan attempts.
    """

    def build_totals(spec: TableSpec, count_col: str, bad_count: Column) -> Column:
        counts = {
            "row_count": coalesce_zero(F.sum(count_col)),
            "bad_rows": coalesce_zero(F.sum(bad_count)),
        }
        return struct(lit(spec.name).alias("table_name"), *alias_all(counts))

    # Materialize the duplicate keys so Spark knows their size and shuffles the attempts only if there are many keys.
    joined_attempts = salted_join(
        attempts,
        materialize(shared_keys(attempts, ATTEMPTS)),
        [ATTEMPTS.key],
        LINE_KEY,
        "left",
    )
    flagged_rows = union_table_results(
        leads.select("lead_id", (~is_clean()).alias("is_bad")),
        joined_attempts.select(
            "lead_id", (~is_clean() | col("holders").isNotNull()).alias("is_bad")
        ),
    )
    is_lead = col("table_name") == LEADS.name
    is_bad = col("is_bad")
    per_lead = flagged_rows.groupBy("lead_id").agg(
        count_if(is_lead).alias("leads"),
        count_if(is_lead & is_bad).alias("bad_leads"),
        count_if(~is_lead).alias("attempts"),
        count_if(~is_lead & is_bad).alias("bad_attempts"),
    )
    lead_count = when(col("lead_id").isNotNull(), col("leads")).otherwise(0)
    bad_lead_count = when(lead_count > 1, col("leads")).otherwise(col("bad_leads"))
    bad_attempt_count = when(lead_count == 0, col("attempts")).otherwise(
        col("bad_attempts")
    )
    table_totals = array(
        build_totals(LEADS, "leads", bad_lead_count),
        build_totals(ATTEMPTS, "attempts", bad_attempt_count),
    )
    return per_lead.agg(table_totals.alias("totals")).select(inline("totals"))


def compare_headers(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Check each file's header for schema drift ("ok", "reordered" or "changed") and list missing and added columns."""
    header = F.max(when(col("line_no") == 1, col("line_text"))).alias("header")
    raw_names = when(col("header") != "", split("header", ",")).otherwise(array())
    actual = col("names")
    expected = lit(spec.columns)
    drift_cols = {
        "verdict": first_match(
            (actual == expected, "ok"),
            (sort_array(actual) == sort_array(expected), "reordered"),
            otherwise="changed",
        ),
        "missing_columns": array_except(expected, actual),
        "added_columns": F.filter(actual, lambda name: ~array_contains(expected, name)),
    }
    return (
        lines.groupBy("file_name")
        .agg(header)
        .withColumn(
            "names", transform(raw_names, lambda name: lower(btrim(name, lit(' "'))))
        )
        .select("file_name", *alias_all(drift_cols))
    )


def union_table_results(
    lead_results: DataFrame, attempt_results: DataFrame
) -> DataFrame:
    """Union the results for the leads and attempts tables, adding a leading `table_name` column."""
    return lead_results.select(lit(LEADS.name).alias("table_name"), "*").unionByName(
        attempt_results.select(lit(ATTEMPTS.name).alias("table_name"), "*")
    )
