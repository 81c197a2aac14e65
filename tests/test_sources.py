import pytest
from pyspark.sql import functions as F

from circulo.operators import dashboard
from circulo.sources.jdbc import read_jdbc_table
from circulo.sources.tables import SchemaMismatch, read_table, read_tables
from tests.oracle import rows_of_spark


def test_jdbc_read_is_partitioned_and_typed(spark, sf0001):
    t = read_tables(spark, sf0001)
    url = "jdbc:derby:memory:circulo_loans;create=true"
    # Embedded in-memory database inside this JVM: no server, no port.
    t.loans.write.format("jdbc").option("url", url).option("dbtable", "LOANS").mode("overwrite").save()
    got = read_jdbc_table(
        spark,
        url,
        "loans",
        partition_column="issued_at",
        lower_bound="2023-03-01 00:00:00",
        upper_bound="2025-03-15 00:00:00",
        num_partitions=4,
        dbtable="LOANS",
    )
    assert got.rdd.getNumPartitions() == 4
    assert got.schema == t.loans.schema
    assert rows_of_spark(got) == rows_of_spark(t.loans)


def test_strict_read_rejects_a_missing_column(spark, sf0001, tmp_path):
    t = read_tables(spark, sf0001)
    t.loans.drop("returned_at").write.parquet(str(tmp_path / "loans"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "loans", strict=True)


def test_fines_counted_once_per_payment_or_once(spark, sf001):
    t = read_tables(spark, sf001)
    joined = dashboard.circulation_summary(t).first()
    once = dashboard.circulation_summary(t, dedupe_fines=True).first()
    unpaid_once = (
        t.fines.filter(F.col("fine_status") != "PAID")
        .join(t.loans.select("transaction_id", "copy_id"), "transaction_id")
        .join(t.book_copies.select("copy_id"), "copy_id")
        .agg(F.sum("amount"))
        .first()[0]
    )
    assert once["outstanding_fines"] == unpaid_once
    assert joined["outstanding_fines"] >= once["outstanding_fines"]
    assert joined["fine_collection_total"] == once["fine_collection_total"]
