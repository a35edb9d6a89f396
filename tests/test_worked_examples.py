"""Test jobs against results hand-calculated from the business rules, not from the code or SQL."""

from datetime import date

from coverdesk.cli import JOBS
from coverdesk.functions.lines import ANNUAL_AMOUNT, ANNUALIZED_AMOUNT
from tests.builders import (
    parse_timestamp,
    make_support_case,
    make_cell,
    make_asset_line,
    make_in_process_row,
    make_reading,
    request,
    collect_sorted_rows,
    make_sheet_row,
)

PRICES = {
    **{
        "sssnt": 1,
        "sssne": 2,
        "sssnp": 3,
        "sss2p": 4,
        "ssc2p": 5,
        "ssc4p": 6,
        "ssc4s": 7,
    },
    **{
        "sscs": 8,
        "ssdr5": 9,
        "ssdr7": 10,
        "sssnc": 11,
        "ssnco": 12,
        "sssw": 13,
        "ecmus": 14,
    },
}
PRICE_LIST = [
    {"product_sku": "all"} | PRICES,
    {"product_sku": "basic", "sssnt": 1},
    {"product_sku": "software", "sssw": 13},
]

# Offer group, contract types, and the expected uplift price for each of the three products above.
UPLIFTS = [
    ("Combined Services", "SNC", 11, 0, 0),
    ("Combined Services", "SNCO", 12, 1, 0),
    (None, "PSUP SNTP", 3, 1, 0),
    ("Combined Services", "PSRT PSUT LSNT", 1, 1, 0),
    ("SP Base", "SPAR1 SBAR1 SNT", 1, 1, 0),
    ("SP Base", "SPAR2", 2, 1, 0),
    ("SP Base", "SPAR3", 3, 1, 0),
    ("SP Base", "SPAR4", 4, 1, 0),
    ("SP Base", "SPC2P", 5, 1, 0),
    ("SP Base", "SPCS", 8, 1, 0),
    ("SP Base", "SPC4P", 6, 0, 0),
    ("TELEPRESENCE CUSTOMERS", "ECDN", 1, 1, 0),
    ("TELEPRESENCE CUSTOMERS", "ECDO", 8, 0, 0),
    ("Combined Services", "C2P OTHER", 10.5, 0, 0),
    (None, "C2P", 5, 1, 0),
    (None, "CS", 8, 1, 0),
    (None, "UCSD5", 9, 1, 0),
    (None, "UCSD7", 10, 1, 0),
    (None, "3C4P C4P C4S", 6, 1, 0),
    (None, "S2P", 4, 1, 0),
    (None, "SNTE", 2, 1, 0),
    (None, "3SNTP 5SNTP", 3, 0, 0),
    (None, "3SNT 5SNT SNT", 1, 1, 0),
    (None, "SW", 1, 1, 13),
    (None, "ECMU", 14, 0, 0),
    (None, "SPAR1 ECDN OTHER", 0, 0, 0),
]
LEVEL_PRICES = {
    **{
        "24x7x2": 4,
        "24x7x2OS": 5,
        "24x7x4": 3,
        "24x7x4OS": 6,
        "8x5x4": 2,
        "8x5x4OS": 7,
        "NBD": 1,
    },
    **{
        "8x5xNDBOS": 8,
        "DR 24x7x4OS": 10,
        "DR 8x5xNDBOS": 9,
        "SNTC NO RMA": 13,
        "nbd": 0,
    },
}
TERMS = {"service_level": "8x5x4OS", "multiplier": 1.5, "uplift": "50%"}


def test_calculates_uplift_price_for_each_rule(spark, inputs):
    expected = {
        (offer, contract_type, product, price)
        for offer, contract_types, *prices in UPLIFTS
        for contract_type in contract_types.split()
        for product, price in zip(["all", "basic", "software"], prices, strict=True)
    }
    columns = "sntc_sspt_offer_flag", "contract_type", "product_id"
    lines = [make_asset_line(**dict(zip(columns, row)), **TERMS) for row in expected]
    priced_df = JOBS["support_uplift"](
        spark, inputs(installed_base=lines, price_list=PRICE_LIST)
    )
    assert set(collect_sorted_rows(priced_df, *columns, "uplift_price")) == expected


def test_calculates_price_for_each_service_level(spark, inputs):
    base_line = make_asset_line(product_id="all", **TERMS)
    lines = [base_line | {"service_level": level} for level in LEVEL_PRICES]
    lines += [
        base_line | {column: None} for column in ("uplift", "multiplier", "product_id")
    ]
    priced_df = JOBS["service_level_price"](
        spark, inputs(installed_base=lines, price_list=PRICE_LIST)
    )
    expected = [(level, price, 1.5 * price) for level, price in LEVEL_PRICES.items()]
    assert set(
        collect_sorted_rows(priced_df, "service_level", "base_price", "level_price")
    ) == {
        *expected,
        ("8x5x4OS", 7, 0),
        ("8x5x4OS", None, 0),
    }


def test_aggregates_lines_by_display_class(spark, inputs):
    end_of_support_line = make_asset_line(
        coverage="NOT COVERED", eligible="Y", ldos="3/4/2024 0:00"
    )
    lines = [
        end_of_support_line,
        end_of_support_line | {"ldos": "junk"},
        end_of_support_line | {"ldos": "2024/03/05 00:00:00"},
        end_of_support_line | {"ldos": "NaT"},
        end_of_support_line | {"covered_line_status": "TERMINATED"},
        make_asset_line(eligible="Y"),
        make_asset_line(eligible="N"),
    ]
    priced_lines = [
        row | {"default_service_list_price_usd": 2**n} for n, row in enumerate(lines)
    ]
    assert collect_sorted_rows(
        JOBS["display_classes"](spark, inputs(installed_base=priced_lines))
    ) == [
        ("1", "SAV", "Covered Opportunity", 1, 32),
        ("1", "SAV", "Uncovered IB to be Excluded", 4, 92),
        ("1", "SAV", "Uncovered Opportunity", 2, 3),
    ]


def test_pending_requests_normalizes_fields_and_truncates_lists_to_499_characters(
    spark, inputs
):
    long_fields = {
        "inventory_name": "😀" * 500,
        "contract_id": "7" * 499,
        "gu_id": "8" * 600,
    }
    source = inputs(
        sheet_rows=[make_in_process_row(n, f"{n}.0") for n in (1, 2, 3)],
        requests=[
            request(
                1,
                sav_id=None,
                uploaded_time="",
                date_created=parse_timestamp("2024-01-10 02:00"),
                **long_fields,
            ),
            request(2, campaign_name="SAVM"),
            request(3, date_created=parse_timestamp("2021-08-01")),
        ],
    )
    columns = (
        "request_id",
        "found",
        "report_key",
        "date_created",
        "sav_id",
        "uploaded_time",
        *long_fields,
    )
    assert collect_sorted_rows(JOBS["pending_requests"](spark, source), *columns) == [
        (1, True, 4, date(2024, 1, 10), "0", None, "😀" * 499, "7" * 499, "8" * 600),
        (2, False, *[None] * 7),
        (3, False, *[None] * 7),
    ]


def test_publishes_cleaned_installed_base_and_telemetry(spark, inputs):
    source = inputs(
        requests=[request(5)],
        installed_base=[
            make_asset_line(sspt_pricing="1.1250"),
            make_asset_line(sspt_pricing="1.1350", ldos="nan"),
        ],
        telemetry=[
            make_reading(
                "A",
                "2024-01-02 03:04:05.6",
                equipment_type="3.75",
                sspt_yorn="N",
                party_id=9,
            ),
            make_reading(
                "B", None, equipment_type="other", last_date_of_support=date(2030, 1, 2)
            ),
            make_reading("C", None),
        ],
    )
    columns = (
        "report_key",
        "sspt_pricing",
        "ldos",
        "contract_number",
        "item_quantity",
        "product_id",
    )
    assert collect_sorted_rows(
        JOBS["publish_installed_base"](spark, source), *columns
    ) == [
        (20, 1.12, "3500-01-01", 0, 0, None),
        (20, 1.14, "nan", 0, 0, None),
    ]
    columns = "party_id active_yorn eligible equipment_type collection_date last_date_of_support snt"
    assert collect_sorted_rows(
        JOBS["publish_telemetry"](spark, source), "serial_number", *columns.split()
    ) == [
        ("A", 9, "Y", "N", 3, "2024-01-02 03:04:05", "3500-01-01", None),
        ("B", 0, "Y", None, None, "3500-01-01", "2030-01-02", None),
        ("C", 0, "Y", None, 0, "3500-01-01", "3500-01-01", None),
    ]


def test_publishes_lifecycle_stages_and_ea_tables(spark, inputs):
    stage = {
        "customer_id": "1",
        "customer_identifier": "SAV",
        "cx_usecase_name": "Campus",
    }
    product = {"account_id": "1", "account_identifier": "SAV", "sspt_list_price": 2.5}
    source = inputs(
        requests=[request(5)],
        lifecycle_stages=[stage, stage, stage | {"customer_identifier": "sav"}],
        ea_details=[product],
        ea_eligibility=[product | {"existing_ea_cust_id_flag": "Y"}],
    )
    assert (
        collect_sorted_rows(JOBS["publish_lifecycle"](spark, source))
        == [(20, 5, "Campus", None, None)] * 2
    )
    assert collect_sorted_rows(JOBS["publish_ea_details"](spark, source)) == [
        (20, 5, "1", *[None] * 6, 2.5, 0, 0, "SAV")
    ]
    assert collect_sorted_rows(JOBS["publish_ea_eligibility"](spark, source)) == [
        (20, 5, "1", None, None, "Y", None, None, None, 2.5, 0, "SAV")
    ]


def test_counts_rows_and_selects_lines_for_requested_accounts(spark, inputs):
    uncovered_line = make_asset_line(
        "7", "GU", "NOT COVERED", product_id="P", item_quantity=2
    )
    contract_line = make_asset_line(
        "7", "GU", contract_number=40, **{ANNUAL_AMOUNT: 9.5}
    )
    source = inputs(
        requests=[
            request(1, "7, 7.0", "GU ID"),
            request(2, "7", "GU ID"),
            request(3, "55", "CR Party ID"),
        ],
        installed_base=[
            uncovered_line,
            uncovered_line,
            contract_line,
            make_asset_line("7", "SAV", "NOT COVERED"),
        ],
        asset_coverage=[make_asset_line("7", "GU")] * 3,
        telemetry=[make_reading("A", None, id="55", account_identifier="CR")],
        support_cases=[
            make_support_case(1, flag="GU", id="7", party_id=55),
            make_support_case(2, flag="GU", id="8", party_id=55),
            make_support_case(3, flag="SAV", id="7", party_id=55),
        ],
    )
    assert collect_sorted_rows(JOBS["source_row_counts"](spark, source)) == [
        ("55", "CR", 0, 0, 0, 1, 2),
        ("7", "GU", 2, 1, 3, 0, 1),
        ("7.0", "GU", 0, 0, 0, 0, 0),
    ]
    counts = collect_sorted_rows(JOBS["case_row_counts"](spark, source))
    assert counts == [("55", "GU", "party_id", 2), ("7", "GU", "id", 1)]
    columns = "account_type", "product_id", "quantity"
    assert (
        collect_sorted_rows(JOBS["uncovered_lines"](spark, source), *columns)
        == [("GU", "P", 2)] * 2
    )
    columns = "contract_number", "annual_list_price"
    assert collect_sorted_rows(JOBS["contract_lines"](spark, source), *columns) == [
        (40, 9.5)
    ]


def test_builds_account_names_analyst_workload_and_tracker_post_bodies(spark, inputs):
    source = inputs(
        requests=[
            request(
                1,
                "1,2,3",
                "CAV ID",
                assigned_da="ana",
                date_created=parse_timestamp("2024-02-29"),
            ),
            request(2, assigned_da="ana", op_status="Done", oa_url="sent"),
        ],
        asset_coverage=[
            make_asset_line("1", "CAV", customer_name=name) for name in "BAB"
        ]
        + [make_asset_line("2", "CAV")],
        installed_base=[make_asset_line("1", "CAV")],
    )
    assert collect_sorted_rows(JOBS["account_names"](spark, source)) == [
        ("1", "B", 2),
        ("2", "", 0),
    ]
    assert collect_sorted_rows(JOBS["analyst_workload"](spark, source)) == [
        ("ana", 2, 1, 20, 3)
    ]
    assert collect_sorted_rows(
        JOBS["tracker_post_bodies"](spark, source, link_prefix="r/")
    ) == [(1, '{"opUrl":"r/4","oaPackageType":"Lite"}')]


def test_builds_sheet_row_map_column_map_and_tail_rows(spark, inputs):
    row_versions = [
        make_sheet_row(
            8, make_cell("Status", "old", 1), row_no=1, modified="2024-01-01"
        ),
        make_sheet_row(
            8, make_cell("Notes", "n", 20), make_cell("Status", "new", 21), row_no=90
        ),
        make_sheet_row(9, row_no=40, modified="2024-02-01"),
    ]
    source = inputs(sheet_rows=row_versions)
    assert collect_sorted_rows(JOBS["sheet_row_map"](spark, source)) == [
        (8, 90, 1),
        (9, 40, 0),
    ]
    column_map_df = JOBS["sheet_column_map"](spark, source)
    assert collect_sorted_rows(column_map_df, "title", "column_id") == [
        ("Notes", 20),
        ("Status", 21),
    ]
    tail_df = JOBS["sheet_tail_rows"](spark, source, row_count=1)
    assert collect_sorted_rows(tail_df, "row_id", "status") == [(8, "new")]


def test_related_account_reach_is_limited_to_three_hops(spark, inputs):
    chained_lines = [
        make_asset_line(str(n + offset), contract_number=n)
        for n in range(1, 6)
        for offset in (0, 1)
    ]
    zero_contract_lines = [
        make_asset_line(customer_id, contract_number=0) for customer_id in ("1", "9")
    ]
    source = inputs(
        requests=[request(1)], installed_base=chained_lines + zero_contract_lines
    )
    related_accounts = collect_sorted_rows(
        JOBS["related_account_reach"](spark, source), "customer_id", "distance"
    )
    assert related_accounts == [("2", 1), ("3", 2), ("4", 3)]


def test_dashboard_datasources_fill_numeric_nulls_and_add_bands(spark, inputs):
    source = inputs(
        asset_coverage=[make_asset_line(item_quantity=-2.75)],
        ea_details=[{"product_family": "F"}],
        price_list=[
            {"product_family": "F", "adjusted_category": band}
            for band in ("Mid", "Low", "Mid")
        ],
        installed_base=[make_asset_line(contract_type="SW")],
        software_contract_types=[
            {"contract_type": " sw", "software_list": name}
            for name in ("Standard", "Expert")
        ],
        combined_services=[{"contract_type": "SW", "bundle_name": "Care"}] * 2,
    )
    columns = "item_quantity", "asset_net_amount"
    assert collect_sorted_rows(
        JOBS["coverage_datasource"](spark, source), *columns
    ) == [(-2, 0)]
    columns = "item_qty", "family_band"
    assert collect_sorted_rows(
        JOBS["subscription_datasource"](spark, source), *columns
    ) == [(0, "Mid")]
    installed_base_df = JOBS["installed_base_datasource"](spark, source)
    assert collect_sorted_rows(installed_base_df, "software_list", "bundle_name") == [
        ("Expert/Standard", "Care")
    ]


def test_splits_account_ids_and_looks_up_requests(spark, inputs):
    calls = [
        {"call_id": n, "request_id": n % 2, "called_at": parse_timestamp("2024-03-01")}
        for n in range(4)
    ]
    source = inputs(
        requests=[request(1, " 12.0,,1;2 ", "CAV ID"), request(2, id_type="sav id")],
        tracker_calls=calls,
    )
    assert collect_sorted_rows(JOBS["request_account_ids"](spark, source)) == [
        (1, 0, 4, "CAV", " 12.0", "12.0"),
        (1, 1, 4, "CAV", "", ""),
        (1, 2, 4, "CAV", "1;2 ", "1;2"),
    ]
    lookup_rows = collect_sorted_rows(
        JOBS["request_lookup"](spark, source), "request_id", "found", "id_type"
    )
    assert lookup_rows == [(0, False, None), (1, True, "CAV ID")]


def test_sheet_lookback_windows_span_weekends(spark, inputs):
    friday = "2024-03-01 23:59:59"
    monday = "2024-03-04"
    row_versions = [make_sheet_row(1, modified=day) for day in (friday, friday, monday)]
    windows = collect_sorted_rows(
        JOBS["sheet_lookback_windows"](spark, inputs(sheet_rows=row_versions))
    )
    assert [
        (run_date.day, window_start.day, *counts)
        for run_date, window_start, *counts in windows
    ] == [
        (2, 1, 1, 1),
        (3, 2, 0, 0),
        (4, 29, 1, 1),
        (5, 1, 2, 1),
    ]


def test_joins_cases_to_contract_type_mapping_and_detects_line_drift(spark, inputs):
    source = inputs(
        contract_types=[
            {"contract_type": "SNT", "convertsto": target_type}
            for target_type in ("A", "B")
        ]
        + [{}],
        price_list=[{"product_sku": "P", "adjusted_category": "Low", "l2nbd": 4}],
        support_cases=[
            make_support_case(1, contract_type="SNT", sr_product_id="P"),
            make_support_case(2),
        ],
        installed_base=[
            make_asset_line(contract_type="SNT", convertsto=target_type)
            for target_type in "BCC"
        ],
    )
    columns = "incident_id", "convertsto", "product_band", "l2nbd"
    cases = collect_sorted_rows(JOBS["case_datasource"](spark, source), *columns)
    assert cases == [(1, "A", "Low", 4), (1, "B", "Low", 4), (2, None, None, None)]
    drift_rows = collect_sorted_rows(JOBS["contract_type_drift"](spark, source))
    assert drift_rows == [("SNT", "convertsto", "C", "differs", 2)]


def test_reports_only_unrenewed_contracts_expiring_within_90_days(spark, inputs):
    def make_covered_reading(serial_number, collection_date, end_date):
        contract_fields = {
            "contract_number": 7,
            "contract_line_end_date": date.fromisoformat(end_date),
            "snt": 2,
        }
        return make_reading(serial_number, collection_date, "ACTIVE", **contract_fields)

    readings = [
        make_covered_reading("today", "2024-01-01", "2024-03-05"),
        make_covered_reading("day 90", "2024-01-01", "2024-06-03"),
        make_covered_reading("day 91", "2024-01-01", "2024-06-04"),
        make_covered_reading("renewed", "2024-01-01", "2024-04-01"),
        make_covered_reading("renewed", "2024-02-01", "2025-04-01"),
    ]
    expiring_contracts = collect_sorted_rows(
        JOBS["expiring_device_contracts"](spark, inputs(telemetry=readings))
    )
    assert expiring_contracts == [("1", "SAV", 7, 2, date(2024, 3, 5), 4)]


def test_calculates_baseline_support_and_track_opportunities_per_request(spark, inputs):
    offer = {
        "contract_type": "SNT",
        "sntc_sspt_offer_flag": "SP Base",
        "convertsto": "SSSNT",
    }
    product = {"product_id": "P", "eligible": "Y", "adjusted_category": "High"}
    covered_line = make_asset_line("1", **offer, **product, **{ANNUALIZED_AMOUNT: 10})
    source = inputs(
        requests=[request(1, "1,2")],
        installed_base=[
            covered_line,
            covered_line,
            make_asset_line("2", coverage="NOT COVERED", **product),
        ],
        price_list=[
            {"product_sku": "P", "snt": 5, "sssnt": 13, "l2nbd": 20, "l2swt": 1}
        ],
    )
    columns = "request_id", "baseline_usd", "support_usd", "track_usd"
    assert collect_sorted_rows(
        JOBS["request_opportunities"](spark, source), *columns
    ) == [(1, 5, 6, 22)]
