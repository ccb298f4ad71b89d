"""Questions answered from saved tables only."""

from __future__ import annotations

import shutil

from conftest import same_rows, sample
from mercato import jobs
from mercato.functions.columns import pack_ids, unpack_ids
from mercato.plans import analytics as A
from mercato.plans.questions import QUESTIONS, answer_questions


def test_answers_come_from_the_saved_tables(spark, tmp_path):
    raw, output = tmp_path / "raw", str(tmp_path / "out")
    shutil.copytree(sample("sf0.001"), raw)
    first = jobs.answer_all_questions(spark, str(raw), output, as_of="2024-01-01").collect()
    assert [r.question for r in first] == list(QUESTIONS) and len(first) == 31
    raw.rename(tmp_path / "gone")
    assert same_rows(answer_questions(spark, output, as_of="2024-01-01").collect(), first)
    for name in ("monthly_sales", "top_customers", "customer_category_purchases", "payment_types"):
        direct = getattr(jobs, name)(spark, sample("sf0.001")).collect()
        assert same_rows(spark.read.parquet(f"{output}/answers/{name}").collect(), direct)
    totals = {r.question: r for r in first}
    assert totals["purchase_date_range"].control_total is None
    top = jobs.top_products(spark, sample("sf0.001")).collect()
    assert totals["top_products"].row_count == 10 and abs(totals["top_products"].control_total - sum(r.total_sold + r.total_revenue for r in top)) < 1e-6


def test_answers_are_not_read_again_for_their_totals(spark, tmp_path):
    raw, output = tmp_path / "raw", str(tmp_path / "out")
    raw.mkdir()
    # One payment is valid; neither of the made-up lines is, so their answers hold no row.
    spark.createDataFrame([("o", 1, "voucher", 1, 2.5), (None, 2, None, 0, 3.0)], "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double").write.parquet(f"{raw}/payments.parquet")
    spark.createDataFrame([("o", 1, 0.0), (None, 2, None)], "order_id string, order_item_id long, price double").write.parquet(f"{raw}/order_lines.parquet")
    jobs.saved_final_tables(spark, str(raw), output)
    answers = answer_questions(spark, output)
    assert not answers.inputFiles()
    totals = {r.question: (r.row_count, r.control_total) for r in answers.collect()}
    assert totals["payment_types"] == (1, 3.5) and totals["payment_installments"] == (1, 2.0)
    assert totals["multi_item_orders"] == totals["product_price_freight"] == (0, None) and totals["price_range"] == (1, None)


def test_questions_on_customers_lines_share_one_join(spark):
    # Made-up ids: "0a" packs shorter than "0-", so packed ids would break the tie the other way.
    customers = pack_ids(spark.createDataFrame([("0a", "SP"), ("0-", "SP"), (None, "RJ")], "customer_id string, customer_state string"))
    orders = pack_ids(spark.createDataFrame([("a", "0a", None), ("b", "0-", None), ("c", None, None)], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"))
    items = pack_ids(spark.createDataFrame([("a", "p", 2), ("b", "p", 2), ("c", "p", 9)], "order_id string, product_id string, price int"))
    products = pack_ids(spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string"))
    lines = A.customer_lines(customers, orders, items).persist()
    top = A.top_customers(customers, orders, items)
    for answer in (top, A.state_order_value(customers, orders, items), A.customer_category_purchases(customers, orders, items, products)):
        assert "InMemoryRelation" in answer._jdf.queryExecution().withCachedData().toString()
    assert [tuple(r) for r in top.collect()] == [("0-", 2.0), ("0a", 2.0)]
    lines.unpersist()


def test_packed_ids_are_shorter_and_come_back(spark):
    ids = ["0d8be7d9a8c5af1ec1c0f1e0f4ac159f", "0D8BE7D9", "0d8be7d9", "abc", "0abc", "", " ", "é", "order-1", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "n int, order_id string")
    packed = pack_ids(df)
    assert [r.order_id for r in unpack_ids(packed).orderBy("n").collect()] == ids
    assert packed.select("order_id").distinct().count() == len(ids)
    assert len(packed.orderBy("n").first().order_id) == 17
