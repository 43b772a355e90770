"""Declared schemas of the source tables and of the published report tables.

Sources are read with these schemas, bound by column name, so a table that
drifts from its declaration fails at read time instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"

REQUESTS = (
    "request_id bigint, date_created timestamp_ntz, modified timestamp_ntz, assigned_da string, "
    "campaign_name string, customer_name string, id_type string, sav_id string, gu_id string, "
    "cav_id string, cr_party_id string, cr_party_name string, lvl1 string, lvl2 string, "
    "contract_id string, inventory_name string, appliance_id string, "
    "poc_after_completion_of_analysis string, status string, op_status string, "
    "da_assigned_date date, op_complete_date date, uploaded_time timestamp_ntz, "
    "oa_package_type string, oa_url string, rejected_reason string, arrival_date date, "
    "comments string"
)

ACKNOWLEDGEMENTS = (
    "request_id bigint, replied_at timestamp_ntz, ok boolean, status_code int, message string"
)

INTAKE_COLUMNS = "column_id bigint, position int, title string, type string"

INTAKE_ROWS = (
    "row_id bigint, position bigint, modified timestamp_ntz, created_by string, "
    "cells array<struct<column_id:bigint,value:string>>"
)

ASSETS = (
    "account_id string, id_type string, customer_name string, sales_level_2 string, "
    "coverage string, contract_number string, covered_line_status string, contract_type string, "
    "contract_line_end_quarter int, contract_line_end_fiscal_year int, "
    "instance_shipped_fiscal_year int, service_brand_code string, offer_type_name string, "
    "asset_type string, ldos string, business_entity_name string, "
    "sub_business_entity_name string, product_family string, product_id string, "
    "product_type string, default_service_list_price_usd decimal(18,2), item_quantity double, "
    "annual_extended_contract_line_list_usd_amount decimal(18,2), "
    "annual_contract_line_net_usd_amount decimal(18,2), "
    "annualized_extended_contract_line_list_usd_amount decimal(18,2), "
    "annualized_contract_line_net_usd_amount decimal(18,2), "
    "contract_line_list_price_usd decimal(18,2), contract_line_net_price_usd decimal(18,2), "
    "asset_list_amount decimal(18,2), description string, convertsto string, "
    "sntc_sspt_offer_flag string, current_sspt_flag string, eligible string, "
    "offer_category_l1 string, service_level string, multiplier decimal(9,4), uplift string, "
    "adjusted_category string, channel_partner_name string, sntc_pricing decimal(18,2), "
    "sspt_pricing decimal(18,2), success_tracks_pricing_l1 decimal(18,2), "
    "success_tracks_pricing_l2 decimal(18,2), success_track_yorn string"
)

SUPPORT_CASES = (
    "incident_id string, incident_number string, current_severity_int int, "
    "max_severity_int int, creation_date timestamp_ntz, closed_date timestamp_ntz, "
    "sr_creation_fy_quarter string, incdt_closed_fiscal_qtr_nm string, "
    "sr_time_to_close_days_cnt double, current_serial_number string, bug_cnt string, "
    "incident_status string, contract_number string, contract_type string, "
    "resolution_code string, part_number string, hybrid_product_family string, "
    "ru_bk_product_family_id string, sub_tech_name string, sr_product_id string, "
    "case_number string, party_id string, party_name string, account_id string, flag string, "
    "be_int string, data_extracted_date timestamp_ntz, adjusted_category string, "
    "initial_time_to_resolution double, final_time_to_resolution double, "
    "customer_ownership_time double, delivery_ownership_time double, st_product_sku string, "
    "problem_description string"
)

TELEMETRY = (
    "party_id bigint, customer string, equipment_type_description string, appliance_id string, "
    "inventory string, collection_date date, imported_by string, product_id string, "
    "product_family string, business_entity string, sub_business_entity string, "
    "equipment_type string, product_type string, serial_number string, "
    "last_date_of_support date, contract_number string, contract_status string, "
    "contract_lines_status string, updated_date date, account_id string, id_type string, "
    "eligible string, adjusted_category string, snt decimal(18,2)"
)

ADOPTION = (
    "account_id string, id_type string, cx_usecase_name string, "
    "max_lifecycle_stage_name string, customer_max_life_cycle_stage string, stage int"
)

AGREEMENT_DETAILS = (
    "account_id string, id_type string, account_name string, architecture string, "
    "sub_architecture string, product_id string, product_family string, "
    "product_category string, sspt_list_price decimal(18,2), item_qty bigint, "
    "list_price decimal(18,2)"
)

AGREEMENT_ELIGIBILITY = (
    "account_id string, id_type string, account_name string, architecture string, "
    "existing_ea_cust_id_flag string, existing_ea_cust_name_flag string, "
    "ea_mig_elig_cust_id_flag string, ea_mig_elig_cust_name_flag string, "
    "sspt_list_price decimal(18,2), item_qty bigint"
)

# Price columns of the wide price list, one per service code.
PRICE_CODES = [
    "snt", "l2nbd", "l2swt", "sssnt", "ssc2p", "ssc4p", "ssc4s", "sscs", "ssdr5", "ssdr7",
    "sss2p", "sssne", "sssnp", "sssw", "ecmus", "sssnc", "ssnco",
]

PRICE_LIST = (
    "product_sku string, "
    + ", ".join(f"{code} decimal(18,2)" for code in PRICE_CODES)
    + ", price_list_name string, effective_date date"
)

ANALYSTS = "analyst string, current_load int, reserved_segment string, active boolean"

CONTRACT_TYPES = (
    "contract_type string, description string, convertsto string, sntc_sspt_offer_flag string, "
    "current_sspt_flag string, service_level string, multiplier decimal(9,4), uplift string"
)
PRODUCT_BANDING = "product_family string, adjusted_category string"
SSPT_ELIGIBILITY = "product_sku string, eligible string"

CONTRACTS = (
    "contract_key bigint, contract_number string, account_id string, id_type string, "
    "customer_name string, architecture string, contract_type string, contract_status string, "
    "start_date date, end_date date, current_sspt_flag string, success_track_yorn string"
)

TABLES: dict[str, str] = {
    "requests": REQUESTS,
    "acknowledgements": ACKNOWLEDGEMENTS,
    "intake_columns": INTAKE_COLUMNS,
    "intake_rows": INTAKE_ROWS,
    "assets": ASSETS,
    "contracts": CONTRACTS,
    "support_cases": SUPPORT_CASES,
    "telemetry": TELEMETRY,
    "adoption": ADOPTION,
    "agreement_details": AGREEMENT_DETAILS,
    "agreement_eligibility": AGREEMENT_ELIGIBILITY,
    "price_list": PRICE_LIST,
    "analysts": ANALYSTS,
    "contract_types": CONTRACT_TYPES,
    "product_banding": PRODUCT_BANDING,
    "sspt_eligibility": SSPT_ELIGIBILITY,
}


def struct(name: str) -> StructType:
    """The declared StructType of a source table."""
    return StructType.fromDDL(TABLES[name])


def ddl_names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order (needs no Spark session)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def columns(name: str) -> list[str]:
    """Column names of a source table in declared order."""
    return ddl_names(TABLES[name])


# Published report tables: column order of each report table.
PUBLISHED_ASSETS = [
    "report_key", "request_id", "coverage", "contract_number", "covered_line_status",
    "contract_type", "contract_line_end_quarter", "contract_line_end_fiscal_year",
    "instance_shipped_fiscal_year", "offer_type_name", "asset_type", "ldos",
    "business_entity_name", "sub_business_entity_name", "product_family", "product_id",
    "product_type", "default_service_list_price_usd", "item_quantity",
    "annual_extended_contract_line_list_usd_amount", "annual_contract_line_net_usd_amount",
    "annualized_extended_contract_line_list_usd_amount",
    "annualized_contract_line_net_usd_amount", "contract_line_list_price_usd",
    "contract_line_net_price_usd", "asset_list_amount", "convertsto", "sntc_sspt_offer_flag",
    "current_sspt_flag", "offer_category_l1", "service_level", "multiplier", "uplift",
    "adjusted_category", "sntc_pricing", "sspt_pricing", "success_tracks_pricing_l1",
    "success_tracks_pricing_l2", "eligible", "channel_partner_name", "service_brand_code",
    "success_track_yorn", "sales_level_2",
]

PUBLISHED_COVERAGE = [
    "report_key", "request_id", "coverage", "asset_list_amount",
    "annual_contract_line_net_usd_amount", "contract_line_net_price_usd",
]

PUBLISHED_SUPPORT_CASES = [
    "report_key", "request_id", "max_severity_int", "sr_creation_fy_quarter",
    "incdt_closed_fiscal_qtr_nm", "current_serial_number", "bug_cnt", "contract_number",
    "contract_type", "resolution_code", "part_number", "hybrid_product_family", "sub_tech_name",
    "sr_product_id", "case_number", "party_id", "party_name", "id", "be_int",
    "data_extracted_date", "adjusted_category", "initial_time_to_resolution",
    "final_time_to_resolution", "customer_ownership_time", "delivery_ownership_time",
    "incident_number", "st_product_sku", "creation_date",
]

PUBLISHED_TELEMETRY = [
    "report_key", "request_id", "party_id", "active_yorn", "equipment_type_description",
    "appliance_id", "inventory", "collection_date", "product_id", "product_family",
    "business_entity", "sub_business_entity", "equipment_type", "product_type",
    "last_date_of_support", "contract_number", "contract_lines_status", "updated_date",
    "eligible", "adjusted_category", "serial_number", "snt",
]

PUBLISHED_ADOPTION = [
    "report_key", "request_id", "cx_usecase_name", "max_lifecycle_stage_name",
    "customer_max_life_cycle_stage",
]

PUBLISHED_AGREEMENT_DETAILS = [
    "report_key", "request_id", "account_id", "account_name", "architecture",
    "sub_architecture", "product_id", "product_family", "product_category", "sspt_list_price",
    "item_qty", "list_price", "account_identifier",
]

PUBLISHED_AGREEMENT_ELIGIBILITY = [
    "report_key", "request_id", "account_id", "account_name", "architecture",
    "existing_ea_cust_id_flag", "existing_ea_cust_name_flag", "ea_mig_elig_cust_id_flag",
    "ea_mig_elig_cust_name_flag", "sspt_list_price", "item_qty", "account_identifier",
]
