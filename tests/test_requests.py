"""Tests for ID lists, request screening and analyst assignment."""

from collections import Counter

import pytest

from coverdesk.defaults import LEAD_ANALYST
from coverdesk.plans.requests import queries
from coverdesk.plans.requests.workload import RESTRICTED_SEGMENT
from tests.builders import (
    parse_timestamp,
    request,
    collect_sorted_rows,
    read_stored_rows,
)


def assign_sequentially(requests, capacity):
    workloads = Counter(
        {row["assigned_da"]: 0 for row in requests if row.get("assigned_da")}
    )
    workloads.update({LEAD_ANALYST: 0})
    for row in requests:
        if row.get("assigned_da") and row["op_status"] == "In Process":
            workloads[row["assigned_da"]] += 1
    unassigned = [row for row in requests if not row.get("assigned_da")]
    queue = sorted(
        (row.get("lvl2") != RESTRICTED_SEGMENT, row["request_id"]) for row in unassigned
    )
    for is_unrestricted, request_id in queue:
        analyst = min(
            workloads if is_unrestricted else [LEAD_ANALYST],
            key=lambda name: (workloads[name], name),
        )
        has_capacity = workloads[analyst] < capacity
        workloads[analyst] += has_capacity
        yield request_id, not is_unrestricted, has_capacity, (
            analyst if has_capacity else ""
        )


@pytest.mark.parametrize("capacity", [15, 21, 60])
def test_assignment_matches_sequential_reference(spark, sample_dir, capacity):
    expected = sorted(
        assign_sequentially(read_stored_rows(sample_dir, "requests"), capacity)
    )
    assert (
        collect_sorted_rows(
            queries.assign_analysts(spark, sample_dir, capacity=capacity)
        )
        == expected
    )


def test_assignment_handles_dirty_analyst_and_segment_values(spark, rough_dir):
    expected = sorted(
        assign_sequentially(read_stored_rows(rough_dir, "requests"), capacity=3)
    )
    assert (
        collect_sorted_rows(queries.assign_analysts(spark, rough_dir, capacity=3))
        == expected
    )


def test_restricted_requests_stay_unassigned_when_lead_is_at_capacity(spark, inputs):
    restricted = [
        request(n, lvl2=RESTRICTED_SEGMENT, assigned_da="") for n in (7, 8, 9)
    ]
    requests = [request(1), request(2), request(3, assigned_da="bo"), *restricted]
    assignments_df = queries.assign_analysts(
        spark, inputs(requests=requests), capacity=2
    )
    expected = [(1, "bo"), (2, ""), (7, LEAD_ANALYST), (8, LEAD_ANALYST), (9, "")]
    assert collect_sorted_rows(assignments_df, "request_id", "analyst") == expected


def test_id_lists_keep_order_and_duplicates_while_pages_sort_and_deduplicate(
    spark, inputs
):
    requests = [
        request(10, "3, 1,", assigned_da="a"),
        request(9, "3,2", assigned_da="a"),
    ]
    input_dir = inputs(requests=requests)
    id_lists_df = queries.id_lists_by_type(spark, input_dir, separator="|")
    assert collect_sorted_rows(id_lists_df) == [("a", "SAV", "3|2|3|1", 4, 2)]
    pages_df = queries.pending_id_pages(spark, input_dir, page_size=2)
    assert collect_sorted_rows(pages_df) == [("SAV", 1, "1,2", 2), ("SAV", 2, "3", 1)]


def test_recent_requests_applies_custom_filter_and_limit(spark, inputs):
    input_dir = inputs(requests=[request(n) for n in range(6)])
    recent_df = queries.recent_requests(
        spark, input_dir, condition="request_id != 4", limit=2
    )
    assert collect_sorted_rows(recent_df, "place", "request_id") == [(1, 5), (2, 3)]


def test_duplicates_are_flagged_only_within_90_days_of_previous_request(spark, inputs):
    timestamps = ["2023-01-01", "2023-04-01", "2023-06-30 00:00:00.000001"]
    requests = [
        request(n, "5,5,TBD", date_created=parse_timestamp(ts))
        for n, ts in enumerate(timestamps)
    ]
    input_dir = inputs(requests=requests)
    assert collect_sorted_rows(queries.duplicate_requests(spark, input_dir)) == [
        (1, "5", "SAV", 0, 90, False)
    ]


def test_package_info_check_flags_header_overflow_at_12_entries(spark, inputs):
    requests = [
        request(1, contract_id="," * 10),
        request(2, contract_id="," * 11, appliance_id="," * 11),
    ]
    assert collect_sorted_rows(
        queries.package_info_check(spark, inputs(requests=requests))
    ) == [
        (1, 11, "contract_id", "Correct"),
        (2, 12, "contract_id", "QA Package Info"),
    ]
