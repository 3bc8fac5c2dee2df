import json

from pyspark.sql import functions as F

from fraudscope.sources import read_fraud_labels, read_mcc_codes, read_transactions, write_table


def test_csv_nulls_and_doubled_quotes(spark, tmp_path):
    path = tmp_path / "tx.csv"
    path.write_text(
        "id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors\n"
        '1,2015-01-01 10:00:00,7,3,"$1,234.56",Chip Transaction,5,"x,""y""",NA,,5411,\n'
    )
    row = read_transactions(spark, str(path), fmt="csv").first()
    assert row["amount"] == "$1,234.56"
    assert row["merchant_city"] == 'x,"y"'
    assert row["merchant_state"] is None and row["zip"] is None and row["errors"] is None


def test_label_object_file_is_split_across_tasks(spark, tmp_path):
    # A made-up label file in the single-object layout.
    entries = {str(i): ("Yes" if i % 10 == 0 else " no\t") for i in range(1, 2001)}
    path = tmp_path / "labels.json"
    path.write_text(json.dumps({"target": entries}))
    df = read_fraud_labels(spark, str(path), fmt="json")
    rows = {r["id"]: r["is_fraud"] for r in df.collect()}
    assert len(rows) == 2000
    assert rows[10] == 1 and rows[11] == 0


def test_mcc_object_file_and_non_numeric_codes(spark, tmp_path):
    path = tmp_path / "mcc.json"
    path.write_text(json.dumps({"5411": 'Grocery, "Super" Stores', "x1": "junk", "0742": "Vets"}))
    rows = {r["mcc"]: r["mcc_description"] for r in read_mcc_codes(spark, str(path), fmt="json").collect()}
    assert rows == {5411: 'Grocery, "Super" Stores', 742: "Vets"}


def test_parquet_round_trip(spark, tmp_path):
    df = spark.range(50).select("id", (F.col("id") * 1.5).alias("x"))
    path = write_table(df, str(tmp_path / "t"))
    back = spark.read.parquet(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    csv = write_table(df, str(tmp_path / "c"), fmt="csv")
    assert spark.read.option("header", True).csv(csv).count() == 50


def test_write_refuses_to_replace_existing_folder(spark, tmp_path):
    df = spark.range(5)
    path = write_table(df, str(tmp_path / "kept"))
    try:
        write_table(spark.range(1), path)
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path_already_exists" in str(exc).lower()
    else:
        raise AssertionError("an existing folder was replaced")
    assert spark.read.parquet(path).count() == 5
