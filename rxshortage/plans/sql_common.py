"""Shared DuckDB SQL building blocks for the reference SQL of the jobs.

The reference SQL states, in plain SQL over the input tables, what several jobs
return; the tests run it in DuckDB and compare it with the Spark jobs. The pieces
below are the common cleaning steps written as SQL expressions and common table
expressions.
"""

from __future__ import annotations


def instant(col: str) -> str:
    """SQL for a date / date-time text read as a UTC timestamp (null when invalid)."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pat = r"'^(\d{4}-\d{2}-\d{2})(?:[T ]((?:[01]\d|2[0-3]):\d{2})(:\d{2})?(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$'"

    def g(i: int) -> str:
        return f"regexp_extract({t}, {pat}, {i})"
    canonical = (f"{g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00:00') || coalesce(nullif({g(3)}, ''), ':00')"
                 f" || CASE WHEN {g(4)} = '' THEN '' ELSE '.' || left({g(4)}, 6) END"
                 f" || CASE WHEN {g(5)} IN ('', 'Z') THEN '+00:00' ELSE {g(5)} END")
    return (f"(CASE WHEN regexp_matches({t}, {pat}) "
            f"THEN timezone('UTC', TRY_CAST({canonical} AS TIMESTAMPTZ)) END)")


def din_key(col: str) -> str:
    """SQL for a DIN text as its whole-number key (null when not a whole number).

    Wholeness is decided exactly from the digits and the exponent.
    """
    t = f"regexp_replace({col}, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')"
    parts = r"'^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$'"

    def g(i: int) -> str:
        return f"regexp_extract({t}, {parts}, {i})"
    frac = f"regexp_replace({g(2)}, '0+$', '')"
    exp = f"(CASE WHEN {g(3)} = '' THEN 0 ELSE TRY_CAST({g(3)} AS INTEGER) END)"
    trailing = f"(length({g(1)}) - length(regexp_replace({g(1)}, '0+$', '')))"
    zero = f"(regexp_replace({g(1)}, '0', '', 'g') = '' AND {frac} = '')"
    whole = (f"({zero} OR (CASE WHEN {exp} >= 0 THEN length({frac}) <= {exp} "
             f"ELSE {frac} = '' AND {trailing} >= -{exp} END))")
    value = f"(CASE WHEN {zero} THEN 0 ELSE TRY_CAST(TRY_CAST({t} AS DECIMAL(38,9)) AS BIGINT) END)"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND {whole} THEN {value} END)")


def literal_label(col: str, key: str) -> str:
    """SQL for the string under ``key`` of a Python dictionary literal cell.

    Matches a top-level ``'key': '...'`` or ``'key': "..."`` entry of a cell that
    starts with '{' and ends with '}', and decodes the escapes Python writes.
    """
    single = f"'[{{,]\\s*''{key}'':\\s*''((?:[^''\\\\]|\\\\.)*)''\\s*[,}}]'"
    double = f"'[{{,]\\s*''{key}'':\\s*\"((?:[^\"\\\\]|\\\\.)*)\"\\s*[,}}]'"
    is_dict = f"regexp_matches({col}, '^\\{{.*\\}}$', 's')"
    raw = (f"CASE WHEN regexp_matches({col}, {single}, 's') THEN regexp_extract({col}, {single}, 1, 's') "
           f"WHEN regexp_matches({col}, {double}, 's') THEN regexp_extract({col}, {double}, 1, 's') END")
    decoded = f"replace(replace(replace({raw}, '\\''', ''''), '\\\"', '\"'), '\\xa0', chr(160))"
    return f"(CASE WHEN {is_dict} THEN {decoded} END)"


REPORT_COLUMNS = ("id, din, en_drug_brand_name, company_name, atc_number, atc_description, type, "
                  "status, shortage_reason, anticipated_start_date, actual_start_date, actual_end_date, "
                  "resolved, avoided, tier_3, updated_date")

# Versions with the same instant are ranked by these columns, in this order.
TIE_ORDER = ["actual_start_date", "anticipated_start_date", "din", "type", "tier_3", "resolved",
             "atc_description", "en_drug_brand_name", "company_name", "atc_number", "status",
             "actual_end_date", "avoided", "updated_date", "shortage_reason"]

CURRENT_CTE = f"""current AS (
  SELECT {REPORT_COLUMNS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY {instant('updated_date')} DESC NULLS LAST,
      {", ".join(c + " DESC NULLS LAST" for c in TIE_ORDER)}) AS rn
    FROM shortage_reports) WHERE rn = 1)"""

PRIMARY_CTE = """primary_ing AS (
  SELECT drug_code, arg_min(ingredient_name, src_seq) FILTER (WHERE ingredient_name IS NOT NULL)
         AS primary_ingredient
  FROM active_ingredients GROUP BY drug_code)"""

MAKERS_CTE = """makers AS (
  SELECT a.ingredient_name, count(DISTINCT p.company_name) AS manufacturer_count
  FROM active_ingredients a LEFT JOIN drug_products p USING (drug_code)
  WHERE a.ingredient_name IS NOT NULL GROUP BY a.ingredient_name)"""

DIMENSION_CTE = f"""{PRIMARY_CTE},
{MAKERS_CTE},
kept AS (
  SELECT din, k.drug_code, k.class_name FROM (
    SELECT din, arg_min({{'drug_code': drug_code, 'class_name': class_name}}, src_seq) AS k
    FROM (SELECT *, {din_key('drug_identification_number')} AS din FROM drug_products)
    WHERE din IS NOT NULL GROUP BY din)),
dimension AS (
  SELECT k.din, k.drug_code, k.class_name, pi.primary_ingredient, mk.manufacturer_count
  FROM kept k LEFT JOIN primary_ing pi USING (drug_code)
  LEFT JOIN makers mk ON mk.ingredient_name = pi.primary_ingredient)"""

COMBINED_CTE = f"""{CURRENT_CTE},
{DIMENSION_CTE},
combined AS (
  SELECT c.id, {din_key('c.din')} AS din, c.en_drug_brand_name, c.company_name, c.atc_number,
         c.atc_description, {literal_label('c.type', 'label')} AS report_type, c.status,
         {literal_label('c.shortage_reason', 'en_reason')} AS shortage_reason_label,
         c.anticipated_start_date, c.actual_start_date, c.actual_end_date, c.resolved, c.avoided,
         c.tier_3, d.primary_ingredient, d.manufacturer_count, d.class_name AS drug_class,
         coalesce({instant('c.actual_start_date')}, {instant('c.anticipated_start_date')}) AS start_date
  FROM current c LEFT JOIN dimension d ON d.din = {din_key('c.din')})"""

CUTOFF = "TIMESTAMP '2024-01-01 00:00:00'"
