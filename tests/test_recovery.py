"""Reports without a DIN against a made-up catalogue."""

from rxshortage.plans.recovery import recover_missing_dins


def test_longest_brand_of_the_same_company_counts(spark):
    products = spark.createDataFrame([
        ("Acme  Inc.", "RATOVEX", "01"), ("ACME INC.", "Ratovex", "1.0"), ("ACME INC.", "RATOVEX 20", "02"),
        ("OTHER", "RATOVEX", "03"), ("ACME INC.", "DUO", "04"), ("ACME INC.", "DUO", "05"), ("ACME INC.", "DUO FORTE", "n/a"),
        ("ACME INC.", " ", "06"), (None, "SOLO", "07")], "company_name string, brand_name string, drug_identification_number string")
    cases = [("Ratovex", "acme inc.", 1, 1), (" ratovex  10 mg ", "Acme Inc. ", 1, 1), ("Ratovex 20 mg", "Acme Inc.", 1, 2),
             ("RATOVEXIN", "Acme Inc.", 0, None), ("Ratovex", "other", 1, 3), ("DUO FORTE", "Acme Inc.", 2, None),
             ("Solo", None, 0, None), ("", "Acme Inc.", 0, None), (None, "Acme Inc.", 0, None)]
    rows = [(i, None if i % 2 else "n/a", name, company) for i, (name, company, _, _) in enumerate(cases)]
    current = spark.createDataFrame(rows + [(99, "01", "Ratovex", "Acme Inc.")],
                                    "id long, din string, en_drug_brand_name string, company_name string")
    found = recover_missing_dins(current, products).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(i, *case) for i, case in enumerate(cases)]
    assert recover_missing_dins(current, products.where("false")).where("candidates > 0").isEmpty()
