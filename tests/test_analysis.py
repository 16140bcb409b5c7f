"""Reports on orders, products and customers on hand-made lines with known results."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest

from bazaarflow.operators import assortment, customers, demand, order_reports
from bazaarflow.operators.staging import stage_marketplace
from bazaarflow.plans import analysis
from bazaarflow.plans.storage import replace_stored

MARKETPLACE = ("line_id long, order_id string, date string, status string, style string, sku string, category string, size string, "
               "qty string, currency string, amount string, promotion_ids string")
INTERNATIONAL = "line_id long, date string, months string, customer string, style string, sku string, size string, pcs string, rate string, gross_amt string"
STOCK = "row_no long, sku_code string, design_no string, stock string, category string, size string, report_date date"
PRICES = "price_row long, sku string, style_id string, category string"


def orders(spark, *rows: dict):
    """Marketplace lines; cells not given are those of a plain sale."""
    plain = {"order_id": "o1", "date": "05-01-24", "status": "Shipped", "style": None, "sku": "A", "category": None, "size": None, "qty": "1",
             "currency": "INR", "amount": "10", "promotion_ids": None}
    names = [c.split()[0] for c in MARKETPLACE.split(", ")]
    return spark.createDataFrame([tuple({"line_id": i, **plain, **r}[n] for n in names) for i, r in enumerate(rows)], MARKETPLACE)


@pytest.fixture()
def store(scratch):
    numbers = itertools.count()
    return lambda df: replace_stored(df, f"{scratch}/{next(numbers)}")


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_order_fact(spark):
    lines = [{"order_id": "o1", "sku": " a ", "qty": "2", "amount": "20.50"}, {"order_id": "o1", "sku": "A", "status": "Cancelled ", "date": "04-30-24"},
             {"order_id": "o1", "sku": "NA", "date": "TBD", "amount": "x"}, {"order_id": "o2", "status": "CANCELLED", "date": None, "sku": None}]
    want = {("o1", dt.date(2024, 4, 30), 3, 1, 4, 1, 3, 30.5, 10.0, 20.5, False), ("o2", None, 1, 0, 1, 1, 0, 10.0, 10.0, 0.0, True)}
    table = orders(spark, *lines)
    assert rows(order_reports.build_order_fact(table)) == want
    assert rows(order_reports.build_order_fact(table.union(table))) == want  # every line delivered again


def test_stored_order_fact_joins_without_a_shuffle(spark, small_dir):
    built = analysis.build_order_fact(spark, small_dir)
    again = analysis.stored_order_fact(spark, small_dir)
    assert again.count() == built.count() > 0
    spark.sql(f"DROP TABLE {analysis._order_table(small_dir)}")  # as in a new session; the files stay
    again = analysis.stored_order_fact(spark, small_dir)
    assert again.count() > 0
    plan = again.hint("merge").join(again.withColumnRenamed("lines", "n"), "order_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_products_bought_together_with_a_huge_order(spark, store):
    rng = random.Random(2)
    contents = {("huge", f"P{i}") for i in range(1500)} | {(f"o{o}", f"P{rng.randint(0, 40)}") for o in range(300) for _ in range(4)}
    contents |= {("again", f"P{i}") for i in range(900, 1100)}
    table = store(spark.createDataFrame(sorted(contents), "order_id string, sku string"))
    by_order, uses = collections.defaultdict(list), collections.Counter(sku for _, sku in contents)
    for order, sku in sorted(contents):
        by_order[order].append(sku)
    pairs = collections.Counter(p for basket in by_order.values() for p in itertools.combinations(basket, 2))
    want = {(a, b, n, uses[a], uses[b]): n * len(by_order) / (uses[a] * uses[b]) for (a, b), n in pairs.items() if n >= 2}
    got = {r[:5]: r[5] for r in rows(order_reports.products_bought_together(table))}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_baskets_leave_out_cancelled_and_unknown_products(spark):
    table = orders(spark, {"sku": "b "}, {"sku": "B"}, {"sku": "null"}, {"sku": "C", "status": "cancelled"}, {"sku": "D", "date": "junk"})
    assert rows(order_reports.baskets(table)) == {("o1", "B"), ("o1", "D")}


def test_promotion_performance(spark):
    table = orders(spark, {"promotion_ids": "X, X ,y,,NA", "qty": "2"}, {"promotion_ids": "X", "status": "Cancelled"},
                   {"promotion_ids": " , ", "order_id": "o2"}, {"promotion_ids": "y", "date": "TBD"}, {"amount": None})
    assert rows(order_reports.promotion_performance(table)) == {("X", 2, 1, 1, 2, 10.0), ("y", 1, 1, 0, 2, 10.0), (None, 2, 2, 0, 2, 10.0)}


def test_promotions_of_repeated_orders_make_no_pairs_of_order_and_code(spark):
    table = orders(spark, {"promotion_ids": "a,b"}, {"promotion_ids": "b,a"}, {"promotion_ids": "b,c"}, {"promotion_ids": "b", "order_id": "o2"}, {})
    result = order_reports.promotion_performance(table)
    assert {(r.promotion, r.lines, r.orders) for r in result.collect()} == {("a", 2, 1), ("b", 4, 2), ("c", 1, 1), (None, 1, 1)}
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("Aggregate [", 1)[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert keys and not any("order_id" in k and "promotion" in k for k in keys)
    assert "distinct" not in plan.replace("array_distinct", "")



def master(spark):
    prices = spark.createDataFrame([(1, "A", "old", "Kurta"), (2, "a ", "st-1", " N/A"), (3, "P", None, "Top")], PRICES)
    stock = spark.createDataFrame([(1, "A", "other", "1", "SET", None, None), (2, "S", "d1", "1", "", "#N/A", None), (3, None, "x", "1", "x", "x", None)], STOCK)
    market = orders(spark, {"sku": "a", "style": "m", "category": "m", "size": "xl"}, {"sku": "A", "size": " "}, {"sku": "U", "date": "TBD", "size": "S"})
    world = spark.createDataFrame([(1, "05-02-24", None, "Buyer", None, "W", "M", "3", "5", "15")], INTERNATIONAL)
    return assortment.build_product_master(prices, stock, market, world), market, world


def test_product_master_takes_fields_from_three_tables(spark):
    stock_category = spark.createDataFrame([(1, "B", "st", " "), (2, "B", None, None)], PRICES)
    stock = spark.createDataFrame([(1, "B", None, "1", "Saree", None, None)], STOCK)
    none = spark.createDataFrame([], INTERNATIONAL)
    assert rows(assortment.build_product_master(stock_category, stock, orders(spark, {"sku": "b", "size": "l", "style": "m"}), none)) == {
        ("B", "ST", "saree", "L", True, True, True)}
    assert rows(master(spark)[0]) == {("A", "ST-1", "kurta", "XL", True, True, True), ("P", None, "top", None, False, False, True),
                                      ("S", "D1", None, None, False, True, False), ("W", None, None, None, True, False, False)}


def test_category_sales_cube(spark):
    products, market, world = master(spark)
    staged = stage_marketplace(market.union(orders(spark, {"sku": "A", "date": "06-01-24"}, {"sku": "W", "status": "Cancelled"})))
    assert rows(assortment.category_sales_cube(staged, products)) == {
        ("month_category", "2024-05", "kurta", 2, 20.0, 1), ("month_category", "2024-06", "kurta", 1, 10.0, 1),
        ("month_category", "2024-05", "UNKNOWN", 0, 0.0, 1), ("month", "2024-05", None, 2, 20.0, 2), ("month", "2024-06", None, 1, 10.0, 1),
        ("category", None, "kurta", 3, 30.0, 1), ("category", None, "UNKNOWN", 0, 0.0, 1), ("total", None, None, 3, 30.0, 2)}
    assert rows(assortment.category_sales_cube(staged.limit(0), products)) == set()


def test_stock_movement_skips_periods_without_a_count(spark):
    march, april, may = dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31)
    earlier = spark.createDataFrame([(1, "A", None, "10", None, None, march), (2, "a ", None, "-1", None, None, march), (3, "B", None, "5", None, None, march),
                                     (4, "A", None, "4", None, None, april), (5, "C", None, "many", None, None, april)], STOCK)
    latest = spark.createDataFrame([(1, "A", None, "4.5", None, None, may), (2, "B", None, "5", None, None, may), (3, "C", None, "5", None, None, may)], STOCK)
    sales = orders(spark, {"date": "03-31-24"}, {"date": "04-01-24", "qty": "3"}, {"date": "04-30-24", "qty": "2"}, {"date": "04-30-24", "status": "Cancelled"})
    assert rows(assortment.reconcile_stock_movement([earlier, latest], stage_marketplace(sales))) == {
        ("A", march, april, 9.0, 4.0, 5, 0.0), ("A", april, may, 4.0, 4.5, 0, 0.5)}


def test_implausible_prices(spark, store):
    rng = random.Random(3)
    prices = {"HOT": [round(rng.uniform(1, 60), 2) for _ in range(1001)], "EVEN": [1.0, 10.0, 20.0, 200.0], "ONE": [5.0], "SAME": [7.0, 7.0, 36.0]}
    lines = [{"sku": sku, "amount": str(p)} for sku, ps in prices.items() for p in ps]
    table = orders(spark, *lines)
    world = spark.createDataFrame([(0, "05-02-24", None, None, None, "SAME", None, "1", None, "1")] * 2, INTERNATIONAL)
    got = rows(assortment.find_implausible_prices(table.union(table.limit(500)), world, store))
    want = {("marketplace", i, r["sku"], 1, float(r["amount"]), float(r["amount"]), statistics.median(prices[r["sku"]])) for i, r in enumerate(lines)}
    want = {r for r in want if r[2] != "SAME"} | {("marketplace", i, "SAME", 1, 36.0, 36.0, 7.0) for i, r in enumerate(lines) if r["amount"] == "36.0"}
    want |= {("international", 0, "SAME", 1, 1.0, 1.0, 7.0)}
    assert got == {r for r in want if r[5] > 5 * r[6] or 5 * r[5] < r[6]} and {r[2] for r in got} == {"HOT", "EVEN", "SAME"}


def test_wholesale_segments_share_scores(spark, store):
    sales = [("05-01-24", "ann", "10"), ("05-02-24", "Ann ", "20"), ("05-02-24", "bo", "30"), ("05-02-24", "BO", "0.50"), ("05-03-24", "cy", "1"),
             ("05-03-24", "di", "1"), ("05-03-24", "", "9"), ("05-09-24", "eve", None)]
    lines = [(i, d, None, c, None, "S", None, "1", None, a) for i, (d, c, a) in enumerate(sales)]
    lines.append((99, "Fay Ltd", "05-04-24", None, None, "S", "2", "50", "100", None))  # a shifted line
    found = customers.segment_wholesale_customers(spark.createDataFrame(lines, INTERNATIONAL), store)
    day = [dt.date(2024, 5, n) for n in range(6)[1:]]
    assert rows(found) == {("ANN", day[1], 2, 30.0, 1, 5, 3), ("BO", day[1], 1, 30.5, 1, 1, 4), ("CY", day[2], 1, 1.0, 3, 1, 1),
                           ("DI", day[2], 1, 1.0, 3, 1, 1), ("FAY LTD", day[3], 1, 100.0, 5, 1, 5)}
    assert "SinglePartition" not in found._jdf.queryExecution().executedPlan().toString()


def test_forecast_beats_last_week(spark, data_root):
    """On four held-out weeks, the mean error must be well below that of expecting last week's units again."""
    sales = analysis.aggregate_measures(analysis.line_values(analysis._staged(spark, f"{data_root}/sf0.01")))
    history = demand.weekly_units(sales).toPandas()
    units = np.stack(history["units"])
    past, future = units[:, :-4], units[:, -4:]
    ours = np.abs(future - demand.smoothed_demand(past)[:, None]).mean()
    last_week = np.abs(future - past[:, -1:]).mean()
    print(f"mean error {ours:.3f}, as last week {last_week:.3f}")
    assert ours < 0.9 * last_week


def test_forecast_weeks(spark):
    days = [(sku, dt.date(2024, 5, 6) + dt.timedelta(d), 7) for sku in "AB" for d in range(0, 42, 7)] + [("B", dt.date(2024, 6, 18), 500), ("C", dt.date(2024, 6, 18), 1)]
    found = demand.forecast_sku_demand(spark.createDataFrame(days, "sku string, sale_date date, net_quantity long"), 2)
    weeks = dt.date(2024, 6, 17), dt.date(2024, 6, 24)  # the week of 17 June isn't complete
    assert rows(found) == {(sku, week, 7.0) for sku in "AB" for week in weeks}
    assert demand.forecast_sku_demand(spark.createDataFrame([], "sku string, sale_date date, net_quantity long")).collect() == []
