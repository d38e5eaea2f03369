"""Results follow the input, also when its files change within a session, and nothing stays cached."""

from cardwatch.jobs import fraud
from cardwatch.schemas import RAW_TABLES
from cardwatch.session import new_run_dir


def test_new_rows_give_new_results(spark, sf001):
    folder = new_run_dir(spark, "changed")
    for name in RAW_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = fraud.card_operation_sequence(spark, folder).count()
    third = spark.read.parquet(f"{sf001}/card_transactions.parquet").where("pmod(hash(trans_id), 3) = 0")
    third.write.mode("overwrite").parquet(f"{folder}/card_transactions.parquet")
    after = fraud.card_operation_sequence(spark, folder).count()
    assert after < before
    assert after == fraud.collapse_operations(spark, folder).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
