"""Check that micro-batch lookups scan roughly the same number of rows as the stored history grows."""

import pytest
from pyspark.sql.functions import col, format_string

from followthrough.sources.store import Store
from followthrough.streaming.lookups import SortedLookupTable, key_bounds
from tests.support import make_df, sum_scan_metric


def make_shuffled_leads(spark, count):
    return spark.range(count).select(
        format_string("L-%07d", col("id") * 7919 % count).alias("lead_id")
    )


@pytest.mark.parametrize("numbers", [[5, 9000, 19_500], [5, *range(15_000, 16_000)]])
def test_lookup_scan_stays_bounded_as_history_grows(spark, tmp_path, numbers):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    bounds = key_bounds(
        make_df(
            session,
            [(None,), *((f"L-{number:07}",) for number in numbers)],
            "lead_id string",
        )
    )
    for count in (20_000, 200_000):
        with Store(session, tmp_path / str(count)).release() as draft:
            matched_df = draft.replace(
                "leads", make_shuffled_leads(session, count), sort_by="lead_id"
            ).where(bounds)
        assert (
            matched_df.count() == len(numbers)
            and sum_scan_metric(matched_df, "numOutputRows") <= 3000
        )


@pytest.mark.parametrize(
    "keys", [[], [f"{number}{'x' * 20}" for number in range(100)] + [""]]
)
def test_key_bounds_include_every_key(spark, keys):
    keys_df = make_df(spark, [(key,) for key in keys], "key string")
    assert keys_df.where(key_bounds(keys_df)).count() == len(keys)


def test_lookup_table_is_rewritten_only_when_source_changes(spark, store):
    folders = []
    for count in (10, 10, 11):
        with store.release() as draft:
            assert (
                SortedLookupTable("copy", make_shuffled_leads(spark, count), "lead_id")
                .read(draft)
                .count()
                == count
            )
        folders.append(store.current.folders("copy"))
    assert folders[0] == folders[1] != folders[2]
