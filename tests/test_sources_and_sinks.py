"""Round trips through CSV, parquet, the catalog and a JDBC database; partial exports."""

from __future__ import annotations

import os
import tempfile
import uuid

from conftest import same_rows, sample
from mercato import jobs
from mercato.plans import batch
from mercato.plans.tables import Marketplace
from mercato.functions.columns import parse_timestamp
from mercato.sources.raw import read_csv, read_raw_tables
from mercato.sources.sinks import publish_tables, write_csv


def test_csv_reader_handles_bom_quotes_newlines_and_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('a,b\n"x ""q"", y\nz",1\n,NA\nnull,None\nnan,2\n')
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert rows == [('x "q", y\nz', "1"), (None, None), (None, None), (None, "2")]
    assert read_csv(spark, path).columns == ["a", "b"]


def test_csv_writer_round_trip_keeps_text_and_times(spark):
    folder = sample("odd")
    final = Marketplace(spark, folder).final["orders"]
    out = tempfile.mkdtemp(prefix="csv-out-") + "/orders"
    write_csv(final, out)
    back = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .schema(final.schema).csv(out)
    )
    assert same_rows(back.collect(), final.collect())


def test_long_fractions_parse_and_survive_the_csv_files(spark):
    texts = ["2022-01-31 10:00:00.1234567", "2022-01-31T10:00:00.123456789", "2022-01-31 10:00:00.5", "2022-01-31 10:00:00", "2022-01-31 10:00:00."]
    times = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", parse_timestamp("t").alias("t"))
    micros = [t and t.microsecond for _, t in sorted(times.collect())]
    assert micros == [123456, 123456, 500000, 0, None]
    out = tempfile.mkdtemp(prefix="csv-times-") + "/times"
    write_csv(times, out)
    back = spark.read.option("header", True).schema("n int, t timestamp_ntz").csv(out)
    assert same_rows(back.collect(), times.collect())


def test_a_rerun_on_fewer_tables_leaves_only_these(spark):
    out = tempfile.mkdtemp(prefix="rerun-")
    batch.clean_all_tables(spark, sample("odd"), out, csv=False)
    assert len(batch.read_final_tables(spark, out)) == 9
    folder = tempfile.mkdtemp(prefix="two-tables-")
    for name in ("order_headers", "order_lines"):
        spark.read.parquet(f"{sample('odd')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    batch.clean_all_tables(spark, folder, out, csv=False)
    assert sorted(batch.read_final_tables(spark, out)) == ["items", "orders"]


def test_absent_tables_are_skipped(spark):
    folder = tempfile.mkdtemp(prefix="partial-")
    for name in ("order_headers", "order_lines"):
        spark.read.parquet(f"{sample('odd')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    tables = read_raw_tables(spark, folder)
    assert sorted(tables) == ["items", "orders"]
    out = tempfile.mkdtemp(prefix="partial-out-")
    counts = {r.table_name: r for r in batch.clean_all_tables(spark, folder, out, csv=False).collect()}
    assert sorted(counts) == ["items", "orders"]
    # Without sellers the items-orders pair is the last one left for both tables.
    m = Marketplace(spark, folder)
    items, orders = m.cleaned["items"], m.cleaned["orders"]
    assert counts["items"].final_rows == items.join(orders.select("order_id"), "order_id", "left_semi").count()
    assert counts["orders"].final_rows == orders.join(items.select("order_id"), "order_id", "left_semi").count()


def test_main_job_writes_final_tables_and_rerun_is_identical(spark):
    folder = sample("odd")
    out = tempfile.mkdtemp(prefix="main-")
    first = sorted(map(tuple, batch.clean_all_tables(spark, folder, out).collect()))
    final = batch.read_final_tables(spark, out)
    expected = jobs.final_items(spark, folder)
    assert same_rows(final["items"].collect(), expected.collect())
    assert os.path.isdir(f"{out}/final_csv/items")
    second = sorted(map(tuple, batch.clean_all_tables(spark, folder, out).collect()))
    assert first == second
    assert same_rows(batch.read_final_tables(spark, out)["items"].collect(), expected.collect())


def test_publish_to_catalog_replaces_tables_and_describes_them(spark):
    folder = sample("odd")
    db = f"pub_{uuid.uuid4().hex[:8]}"
    loc = tempfile.mkdtemp(prefix="published-")
    final = Marketplace(spark, folder).final
    status = {r.table_name: r for r in batch.publish_final_tables(spark, final, database=db, location=loc).collect()}
    assert all(r.status == "loaded" for r in status.values())
    assert status["items"].row_count == final["items"].count()
    again = {r.table_name: r for r in batch.publish_final_tables(spark, final, database=db, location=loc).collect()}
    assert again["items"].row_count == status["items"].row_count
    described = {(r.table_name, r.column_name): r for r in batch.describe_final_tables(spark, db).collect()}
    assert described[("orders", "order_purchase_timestamp")].data_type == "timestamp_ntz"
    assert described[("items", "price")].data_type == "decimal(12,2)"
    assert described[("orders", "order_id")].ordinal == 1
    assert sum(1 for t, _ in described if t == "orders") == 8


def test_publish_reports_a_failure_and_continues(spark):
    good = spark.createDataFrame([(1,)], "a int")
    status = {
        r.table_name: r
        for r in publish_tables(spark, {"bad name!": good, "fine": good}, database=f"pub_{uuid.uuid4().hex[:8]}",
                                location=tempfile.mkdtemp(prefix="published-")).collect()
    }
    assert status["bad name!"].status == "failed" and status["bad name!"].row_count is None
    assert status["fine"].status == "loaded" and status["fine"].row_count == 1


def test_publish_to_an_embedded_database(spark):
    folder = sample("odd")
    final = Marketplace(spark, folder).final
    url = f"jdbc:derby:memory:m{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    tables = {"payments": final["payments"], "sellers": final["sellers"]}
    status = {r.table_name: r for r in batch.publish_final_tables(spark, tables, "jdbc", url=url, properties=props).collect()}
    assert status["payments"].status == "loaded"
    assert status["payments"].row_count == final["payments"].count()
    status = {r.table_name: r for r in batch.publish_final_tables(spark, tables, "jdbc", url=url, properties=props).collect()}
    assert status["sellers"].row_count == final["sellers"].count()


def test_csv_exports_give_the_same_final_tables(spark):
    """Raw tables exported to headed CSV files clean to the same final tables as the parquet ones."""
    folder = sample("odd")
    csv_folder = tempfile.mkdtemp(prefix="csv-export-")
    for raw_name in ("order_headers", "order_lines", "sellers", "reviews"):
        df = spark.read.parquet(f"{folder}/{raw_name}.parquet")
        out = f"{csv_folder}/{raw_name}.csv"
        # Spark writes a folder of part files; the reader takes the folder like a file.
        (df.coalesce(1).write.option("header", True).option("escape", '"')
         .option("nullValue", "").option("emptyValue", "").csv(out))
    from_csv = Marketplace(spark, csv_folder, fmt="csv")
    from_parquet = Marketplace(spark, folder)
    for name in ("items", "sellers"):
        assert same_rows(from_csv.final[name].collect(), from_parquet.final[name].collect()), name
    assert from_csv.cleaned["orders"].count() == from_parquet.cleaned["orders"].count()
