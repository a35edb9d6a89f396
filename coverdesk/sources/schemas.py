"""Schema definitions for all source tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return `schema` with `columns` appended, overriding the type of any that already exist."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


# Request tracker: one row per report requested by a seller.
REQUESTS_SCHEMA = build_schema(
    request_id=BIGINT,
    date_created=TIMESTAMP,
    assigned_da=TEXT,
    campaign_name=TEXT,
    customer_name=TEXT,
    input_file_url=TEXT,
    id_type=TEXT,
    sav_id=TEXT,
    cav_id=TEXT,
    cav_bu_id=TEXT,
    gu_id=TEXT,
    lvl1=TEXT,
    lvl2=TEXT,
    contract_id=TEXT,
    inventory_name=TEXT,
    appliance_id=TEXT,
    cr_party_name=TEXT,
    cr_party_id=TEXT,
    comments=TEXT,
    da_comments=TEXT,
    status=TEXT,
    requester_name=TEXT,
    poc_after_completion_of_analysis=TEXT,
    op_status=TEXT,
    da_assigned_date=TEXT,
    op_complete_date=TEXT,
    uploaded_time=TEXT,
    oa_package_type=TEXT,
    oa_url=TEXT,
    arrival_date=DATE,
    modified=TIMESTAMP,
    rejected_reason=TEXT,
    sub_status=TEXT,
)

CELL_SCHEMA = build_schema(column_id=BIGINT, title=TEXT, type=TEXT, value=TEXT)

# Intake sheet row versions. The latest modified_at identifies a row's current version.
SHEET_ROWS_SCHEMA = build_schema(
    row_id=BIGINT,
    row_no=BIGINT,
    modified_at=TIMESTAMP,
    cells=ArrayType(CELL_SCHEMA),
)

# Attempts to post a finished report to the tracker. Rows with the same call_id are duplicates.
TRACKER_CALLS_SCHEMA = build_schema(
    call_id=BIGINT,
    request_id=BIGINT,
    called_at=TIMESTAMP,
    caller=TEXT,
    http_status=INT,
    error_text=TEXT,
)

# Installed products and their contract lines. This is the largest table and has no primary key.
INSTALLED_BASE_SCHEMA = build_schema(
    customer_id=TEXT,
    customer_name=TEXT,
    sales_level_2=TEXT,
    coverage=TEXT,
    contract_number=BIGINT,
    covered_line_status=TEXT,
    contract_type=TEXT,
    contract_line_end_quarter=TEXT,
    contract_line_end_fiscal_year=INT,
    instance_shipped_fiscal_year=INT,
    service_brand_code=TEXT,
    offer_type_name=TEXT,
    asset_type=TEXT,
    ldos=TEXT,
    ldos_fiscal_quarter=TEXT,
    ldos_fy=INT,
    business_entity_name=TEXT,
    sub_business_entity_name=TEXT,
    product_family=TEXT,
    product_id=TEXT,
    product_type=TEXT,
    default_service_list_price_usd=AMOUNT,
    item_quantity=AMOUNT,
    annual_extended_contract_line_list_usd_amount=AMOUNT,
    annual_contract_line_net_usd_amount=AMOUNT,
    annualized_extended_contract_line_list_usd_amount=AMOUNT,
    annualized_contract_line_net_usd_amount=AMOUNT,
    contract_line_list_price_usd=AMOUNT,
    contract_line_net_price_usd=AMOUNT,
    asset_list_amount=AMOUNT,
    part_number_example=TEXT,
    description=TEXT,
    convertsto=TEXT,
    sntc_sspt_offer_flag=TEXT,
    current_sspt_flag=TEXT,
    comments=TEXT,
    eligible=TEXT,
    offer_category_l1=TEXT,
    service_level=TEXT,
    spm_equivalent=TEXT,
    sntc_sspt=TEXT,
    multiplier=AMOUNT,
    uplift=TEXT,
    adjusted_category=TEXT,
    account_identifier=TEXT,
    channel_partner_name=TEXT,
    sntc_pricing=AMOUNT,
    success_tracks_pricing_l1=AMOUNT,
    success_tracks_pricing_l2=AMOUNT,
    success_track_yorn=TEXT,
    sspt_pricing=DecimalType(18, 4),
)

# Asset values by coverage. This is a separate view that does not reconcile to the installed base.
ASSET_COVERAGE_SCHEMA = build_schema(
    customer_id=TEXT,
    customer_name=TEXT,
    coverage=TEXT,
    item_quantity=AMOUNT,
    asset_list_amount=AMOUNT,
    asset_net_amount=AMOUNT,
    annual_contract_line_net_usd_amount=AMOUNT,
    contract_line_net_price_usd=AMOUNT,
    annualized_extended_contract_line_list_usd_amount=AMOUNT,
    account_identifier=TEXT,
)

# One row per incident, account view (flag) and extract.
SUPPORT_CASES_SCHEMA = build_schema(
    incident_id=BIGINT,
    incident_number=TEXT,
    current_severity_int=BIGINT,
    max_severity_int=BIGINT,
    incdt_creation_date=TIMESTAMP,
    sr_creation_fy_quarter=TEXT,
    closed_date=TIMESTAMP,
    incdt_closed_fiscal_qtr_nm=TEXT,
    sr_time_to_close_days_cnt=DOUBLE,
    current_serial_number=TEXT,
    complexity_descr=TEXT,
    initial_problem_code=TEXT,
    outage_flag=TEXT,
    entry_channel_name=TEXT,
    bug_cnt=TEXT,
    incident_status=TEXT,
    contract_number=BIGINT,
    contract_type=TEXT,
    resolution_code=TEXT,
    part_number=TEXT,
    tech_name=TEXT,
    hybrid_product_family=TEXT,
    sub_tech_name=TEXT,
    sr_product_id=TEXT,
    underlying_cause_description=TEXT,
    case_number=TEXT,
    sw_version_name=TEXT,
    initial_time_to_resolution=DOUBLE,
    final_time_to_resolution=DOUBLE,
    customer_ownership_time=DOUBLE,
    delivery_ownership_time=DOUBLE,
    customer_name=TEXT,
    party_id=BIGINT,
    party_name=TEXT,
    be_int=TEXT,
    ru_bk_product_family_id=TEXT,
    adjusted_category=TEXT,
    product_sku=TEXT,
    id=TEXT,
    flag=TEXT,
    data_extracted_date=TIMESTAMP,
)

# Readings from collectors at customer sites: one row per device and collection.
TELEMETRY_SCHEMA = build_schema(
    id=TEXT,
    account_identifier=TEXT,
    party_id=BIGINT,
    customer=TEXT,
    equipment_type_description=TEXT,
    appliance_id=TEXT,
    inventory=TEXT,
    collection_date=TIMESTAMP,
    imported_by=TEXT,
    product_id=TEXT,
    product_family=TEXT,
    business_entity=TEXT,
    sub_business_entity=TEXT,
    equipment_type=TEXT,
    product_type=TEXT,
    serial_number=TEXT,
    last_date_of_support=DATE,
    alert_url=TEXT,
    contract_number=BIGINT,
    contract_lines_status=TEXT,
    contract_line_end_date=DATE,
    updated_date=TIMESTAMP,
    sspt_yorn=TEXT,
    snt=AMOUNT,
    adjusted_category=TEXT,
)

# Adoption stage per account and use case.
LIFECYCLE_STAGES_SCHEMA = build_schema(
    customer_id=TEXT,
    cx_usecase_name=TEXT,
    max_lifecycle_stage_name=TEXT,
    customer_max_life_cycle_stage=TEXT,
    customer_identifier=TEXT,
    stage=INT,
)

# Products that an enterprise agreement would cover.
EA_DETAILS_SCHEMA = build_schema(
    account_id=TEXT,
    account_name=TEXT,
    architecture=TEXT,
    sub_architecture=TEXT,
    product_id=TEXT,
    product_family=TEXT,
    product_category=TEXT,
    sspt_list_price=AMOUNT,
    item_qty=BIGINT,
    list_price=AMOUNT,
    account_identifier=TEXT,
)

# Enterprise agreement status per account and architecture.
EA_ELIGIBILITY_SCHEMA = build_schema(
    account_id=TEXT,
    account_name=TEXT,
    architecture=TEXT,
    existing_ea_cust_id_flag=TEXT,
    existing_ea_cust_name_flag=TEXT,
    ea_mig_elig_cust_id_flag=TEXT,
    ea_mig_elig_cust_name_flag=TEXT,
    sspt_list_price=AMOUNT,
    item_qty=BIGINT,
    account_identifier=TEXT,
)

# Service codes in the price list: basic service, the support upgrade and the two tracks.
BASIC_CODES = "snt snte sntp s2p c2p c4p c4s cs snc sw".split()
SUPPORT_CODES = """
    sssnt sssne sssnp sss2p ssc2p ssc4p ssc4s sscs ssdr5 ssdr7 sssnc ssnco sssw ecmus
""".split()
TRACK_CODES = "l1nbd l1swt l2nbd l2swt".split()
SERVICE_CODES = BASIC_CODES + SUPPORT_CODES + TRACK_CODES

# Annual unit prices, one column per service code. Manually maintained, so products may be duplicated.
PRICE_LIST_SCHEMA = build_schema(
    product_sku=TEXT,
    product_family=TEXT,
    adjusted_category=TEXT,
    sspt_yorn=TEXT,
    **dict.fromkeys(SERVICE_CODES, AMOUNT),
)

# Contract type definitions. Manually maintained, so types may be duplicated.
CONTRACT_TYPES_SCHEMA = build_schema(
    contract_type=TEXT,
    part_number_example=TEXT,
    description=TEXT,
    convertsto=TEXT,
    sntc_sspt_offer_flag=TEXT,
    current_sspt_flag=TEXT,
    comments=TEXT,
    offer_category_l1=TEXT,
    service_level=TEXT,
    spm_equivalent=TEXT,
    sntc_sspt=TEXT,
    multiplier=AMOUNT,
    uplift=TEXT,
)

# Contract types that cover software. Manually maintained in two lists, so a type may appear in both.
SOFTWARE_CONTRACT_TYPES_SCHEMA = build_schema(
    contract_type=TEXT, software_list=TEXT, software_program=TEXT, term_months=INT
)

# Terms of each combined service contract type. Manually maintained, so types may be duplicated.
COMBINED_SERVICES_SCHEMA = build_schema(
    contract_type=TEXT,
    bundle_name=TEXT,
    service_level=TEXT,
    multiplier=AMOUNT,
    uplift=TEXT,
)

# Expert care rates as a fraction of a line's contract value. A row with no family is its band's default.
EXPERT_CARE_RATES_SCHEMA = build_schema(
    product_family=TEXT, adjusted_category=TEXT, rate=DecimalType(18, 4)
)

SCHEMAS = {
    "requests": REQUESTS_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "tracker_calls": TRACKER_CALLS_SCHEMA,
    "installed_base": INSTALLED_BASE_SCHEMA,
    "asset_coverage": ASSET_COVERAGE_SCHEMA,
    "support_cases": SUPPORT_CASES_SCHEMA,
    "telemetry": TELEMETRY_SCHEMA,
    "lifecycle_stages": LIFECYCLE_STAGES_SCHEMA,
    "ea_details": EA_DETAILS_SCHEMA,
    "ea_eligibility": EA_ELIGIBILITY_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
    "contract_types": CONTRACT_TYPES_SCHEMA,
    "software_contract_types": SOFTWARE_CONTRACT_TYPES_SCHEMA,
    "combined_services": COMBINED_SERVICES_SCHEMA,
    "expert_care_rates": EXPERT_CARE_RATES_SCHEMA,
}
