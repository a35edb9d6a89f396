"""Tests for device inventory, contract history and approximate distinct counts."""

import random
from datetime import date

from coverdesk.plans.devices import census, inventory, queries
from coverdesk.reference_sql import load_sql
from coverdesk.sources.tables import read_table
from tests.builders import parse_timestamp, make_reading, collect_sorted_rows
from tests.comparison import assert_matches_sql


def test_upsert_is_order_independent_and_idempotent(spark, rough_dir, output):
    telemetry_df = read_table(spark, rough_dir, "telemetry")
    early_batch, late_batch = inventory.split_into_batches(
        telemetry_df, [date(2024, 2, 1)]
    )
    table = inventory.get_inventory_table(output)
    for batch in (late_batch, early_batch, early_batch):
        inventory.upsert_telemetry_batch(table, batch)
    assert_matches_sql(table.read(), load_sql("device_inventory_merge"), rough_dir)


def test_reverting_to_previous_state_starts_new_period(spark, inputs):
    states = [None, None, "ACTIVE", None]
    readings = [
        make_reading("A", f"2024-01-0{day}", state)
        for day, state in enumerate(states, start=1)
    ]
    updated_reading = make_reading(
        "A", "2024-01-03", "EXPIRED", updated_date=parse_timestamp("2024-02-01")
    )
    history_df = queries.device_contract_history(
        spark, inputs(telemetry=[*readings * 2, updated_reading])
    )
    assert collect_sorted_rows(history_df) == [
        (
            "A",
            parse_timestamp("2024-01-01"),
            parse_timestamp("2024-01-03"),
            None,
            None,
            2,
        ),
        (
            "A",
            parse_timestamp("2024-01-03"),
            parse_timestamp("2024-01-04"),
            None,
            "EXPIRED",
            1,
        ),
        ("A", parse_timestamp("2024-01-04"), None, None, None, 1),
    ]


def test_device_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, inputs, output
):
    serial_ranges = {
        "2024-01-31 23:59:59": range(20_000),
        "2024-02-01": range(19_990, 20_500),
    }
    readings = [
        make_reading(f"s{n}", t, product_family="F")
        for t, serials in serial_ranges.items()
        for n in serials
    ]
    invalid_readings = [
        make_reading("N/A", "2024-01-01", product_family="F"),
        make_reading("s1", "2024-01-01"),
    ]
    source_dir = inputs(telemetry=readings + invalid_readings)
    estimates_df = queries.approx_distinct_devices(
        spark, source_dir, output_dir=output.path
    )
    exact_counts = [
        (None, 20_510, 20_500),
        (date(2024, 1, 1), 20_000, 20_000),
        (date(2024, 2, 1), 510, 510),
    ]
    result = collect_sorted_rows(estimates_df)
    for (_, *actual, estimate), (*expected, device_count) in zip(
        result, exact_counts, strict=True
    ):
        assert (
            actual == expected and abs(estimate - device_count) <= 0.03 * device_count
        )
    assert (
        collect_sorted_rows(
            census.estimate_distinct_devices((output / "device_sketches").read())
        )
        == result
    )

    duplicated_readings = random.Random(0).sample(readings * 2, 2 * len(readings))
    rerun_df = queries.approx_distinct_devices(
        spark, inputs(telemetry=duplicated_readings)
    )
    assert collect_sorted_rows(rerun_df.drop("reading_count")) == collect_sorted_rows(
        estimates_df.drop("reading_count")
    )
