"""Landed JSON readers: files written from the tables read back to the same rows."""

import json

import pytest
from pyspark.sql import functions as F
from rxshortage import jobs, schemas
from rxshortage.plans import landing
from rxshortage.sources import csv_files
from rxshortage.sources.landed_json import read_record_files
from rxshortage.sources.tables import read_table


def test_record_files_keep_file_order(spark, small_dir, tmp_path):
    products = read_table(spark, small_dir, "drug_products").orderBy("src_seq")
    rows = [r.asDict() for r in products.drop("src_seq").collect()]
    folder = tmp_path / "catalogue"
    folder.mkdir()
    half = len(rows) // 2
    (folder / "part_a.json").write_text(json.dumps(rows[:half]))
    (folder / "part_b.json").write_text(json.dumps(rows[half:]))
    back = read_record_files(spark, str(folder), schemas.DRUG_PRODUCTS)
    got = [r.drug_code for r in back.orderBy("src_seq").collect()]
    assert got == [r["drug_code"] for r in rows]
    assert back.select(F.count_distinct("src_seq")).first()[0] == len(rows)


def test_unreadable_record_file_fails_and_is_named(spark, tmp_path):
    good = [{"drug_code": i, "brand_name": f"B{i}"} for i in range(5)]
    (tmp_path / "a.json").write_text(json.dumps(good))
    assert read_record_files(spark, str(tmp_path), schemas.DRUG_PRODUCTS).count() == 5
    # Cut off on purpose, as by a broken download.
    (tmp_path / "b.json").write_text(json.dumps(good)[:-30])
    with pytest.raises(Exception, match="b.json"):
        read_record_files(spark, str(tmp_path), schemas.DRUG_PRODUCTS).collect()


def _land(folder, files):
    """Made-up download files, written as they are or as indented JSON."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(content if isinstance(content, str) else json.dumps(content, indent=1))


PRODUCTS = [{"drug_code": 7, "drug_identification_number": "01", "company_name": "NA", "class_name": "Human", "src_seq": 5},
            {"drug_code": 8, "drug_identification_number": "1.0", "company_name": "B", "class_name": "n/a", "src_seq": 4}]
INGREDIENTS = [{"drug_code": 8, "ingredient_name": "null", "src_seq": 1}, {"drug_code": 8, "ingredient_name": "ZINC", "src_seq": 2}]


def test_combined_reports_from_files(spark, tmp_path):
    report = {"id": 1, "din": "1", "en_drug_brand_name": " NA", "status": "N/A", "company_name": 'A "quoted"\nname',
              "type": {"id": 1, "label": "NA"}, "shortage_reason": {"en_reason": ""}, "updated_date": "2024-05-01"}
    older = {**report, "status": "old", "updated_date": "2024-04-30"}
    _land(tmp_path, {
        "report_pages/a.json": {"total": 2, "data": [older, report]}, "report_pages/b.json": {"total": 2, "data": None},
        "report_pages/c.json": json.dumps({"data": [{**report, "id": 2}]})[:-9], "report_pages/d.json": {"data": [older]},
        "report_pages/e.json": "", "drug_products/a.json": PRODUCTS, "drug_products/b.json": json.dumps(PRODUCTS)[:-1],
        "active_ingredients/a.json": INGREDIENTS})
    row, = jobs.combined_from_landed_files(spark, str(tmp_path)).collect()
    assert (row["id"], row["din"], row["en_drug_brand_name"], row["company_name"]) == (1, 1, " NA", 'A "quoted"\nname')
    assert (row["status"], row["report_type"], row["shortage_reason_label"]) == (None, "NA", "")
    assert (row["drug_class"], row["primary_ingredient"], row["manufacturer_count"]) == (None, "ZINC", 1)
    assert landing.set_aside_unreadable(spark, str(tmp_path), str(tmp_path / "unreadable")) == 2
    names = spark.read.parquet(str(tmp_path / "unreadable")).select(F.regexp_extract("path", "[^/]*/[^/]*$", 0)).collect()
    assert {n for n, in names} == {"report_pages/c.json", "drug_products/b.json"}


def test_only_broken_files_give_an_empty_table(spark, tmp_path):
    _land(tmp_path, {f"{name}/a.json": "[{" for name in ("report_pages", "drug_products", "active_ingredients")})
    assert jobs.combined_from_landed_files(spark, str(tmp_path)).isEmpty()


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    rows = spark.range(0, 95, 1, 1).selectExpr("id", "concat('line ', id, '\n\"second\"') AS text")
    csv_files.write_csv(rows, str(tmp_path / "csv"), rows_per_file=10)
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 10
    back = csv_files.read_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
