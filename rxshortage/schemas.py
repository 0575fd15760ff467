"""Declared schemas of every input table; nothing is inferred."""

from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _fields(spec: str) -> list[StructField]:
    types = {"long": LongType(), "string": StringType(), "boolean": BooleanType(),
             "timestamp": TimestampType()}
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, types[kind], True))
    return out


# The sixteen report fields in export order.
REPORT_COLUMNS = [
    "id", "din", "en_drug_brand_name", "company_name", "atc_number", "atc_description",
    "type", "status", "shortage_reason", "anticipated_start_date", "actual_start_date",
    "actual_end_date", "resolved", "avoided", "tier_3", "updated_date",
]

SHORTAGE_REPORTS = StructType(_fields(
    "id long, din string, en_drug_brand_name string, company_name string, "
    "atc_number string, atc_description string, type string, status string, "
    "shortage_reason string, anticipated_start_date string, actual_start_date string, "
    "actual_end_date string, resolved boolean, avoided boolean, tier_3 boolean, "
    "updated_date string"))

REPORT_TYPE = StructType(_fields("id long, label string, fr_label string"))
SHORTAGE_REASON = StructType(_fields("en_reason string, fr_reason string"))

# One record of a landed page: the report fields with nested type and reason.
PAGE_RECORD = StructType([
    StructField(f.name, REPORT_TYPE if f.name == "type"
                else SHORTAGE_REASON if f.name == "shortage_reason" else f.dataType, True)
    for f in SHORTAGE_REPORTS.fields
])

REPORT_PAGES = StructType(_fields(
    "page_file string, fetched_at timestamp, request_offset long, total long, "
    "limit long, total_pages long, remaining long")
    + [StructField("data", ArrayType(PAGE_RECORD, True), True)])

DRUG_PRODUCTS = StructType(_fields(
    "drug_code long, drug_identification_number string, brand_name string, "
    "company_name string, class_name string, number_of_ais long, "
    "last_update_date string, ai_group_no string, src_seq long"))

ACTIVE_INGREDIENTS = StructType(_fields(
    "drug_code long, active_ingredient_code long, ingredient_name string, "
    "strength string, strength_unit string, src_seq long"))

EXPLORER_REQUESTS = StructType(_fields(
    "request_id long, requested_at timestamp, session_id string, search_text string, "
    "therapeutic_class string, min_risk_pct long"))

CATALOGUE_HISTORY = StructType(_fields(
    "state_id long, drug_code long, recorded_at timestamp, drug_identification_number string, "
    "company_name string, class_name string, on_market boolean")
    + [StructField("ingredient_names", ArrayType(StringType()), True)])

REPORT_FILINGS = StructType(_fields("report_id long, filed_at timestamp, tier_3_at timestamp"))

TABLES = {
    "shortage_reports": SHORTAGE_REPORTS,
    "report_pages": REPORT_PAGES,
    "drug_products": DRUG_PRODUCTS,
    "active_ingredients": ACTIVE_INGREDIENTS,
    "explorer_requests": EXPLORER_REQUESTS,
    "catalogue_history": CATALOGUE_HISTORY,
    "report_filings": REPORT_FILINGS,
}
