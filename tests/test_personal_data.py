"""Personal data planted in tables; all names, addresses and numbers are made up for the test."""

from ladenbuch.operators.quality import gdpr_pii_scan


def test_scan_finds_every_kind_where_it_was_planted(spark):
    rows = [
        ("DE-CUST-12", "call +49 170 1234", "Ada Beispiel"),
        ("DE-CUST-12\n", "mail to ada@example.org", "ada beispiel"),
        (None, "", None),
        ("x DE-CUST-1", "ada @ example", "Ada Beispiel"),
    ]
    table = spark.createDataFrame(rows, "ref string, note string, who string")
    managers = spark.createDataFrame([("Ada Beispiel",), (None,), ("Ada Beispiel",)], "Regional_Manager string")
    numbers = spark.range(3)
    found = {tuple(r) for r in gdpr_pii_scan({"planted": table, "numbers": numbers}, managers).collect()}
    assert found == {
        ("planted", "ref", "customer_ref", 1), ("planted", "note", "phone", 1),
        ("planted", "note", "email", 1), ("planted", "who", "manager_name", 2),
    }
