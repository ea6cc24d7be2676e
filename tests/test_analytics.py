import glob
import os
from collections import defaultdict

import pytest

from ledgerline.plans import jobs
from tests.salescheck import Shop
from tests.sqlcheck import duckdb_rows, rows, same_rows

ORDERED = {"revenue_per_day", "revenue_per_minute", "orders_over_time", "cumulative_revenue_by_day", "top_10_products_by_revenue"}
WITH_SQL = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(
    os.path.dirname(jobs.__file__), "*.sql")))


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_its_sql(spark, small, name):
    got = rows(getattr(jobs, name)(spark, small).collect())
    expected = duckdb_rows(small, jobs.statement_sql(name))
    assert same_rows(got, expected, ordered=name in ORDERED)


def test_city_and_category_figures_match_python(spark, small):
    shop = Shop.read(small)
    cities = defaultdict(set)
    for customer, _, city in shop.customers:
        cities[customer].add(city)
    rows_of = defaultdict(int)
    for customer, _, city in shop.customers:
        rows_of[customer, city] += 1
    amounts = defaultdict(list)
    for _, order, _, quantity, price in shop.items:
        amounts[order].append(quantity * price)
    ids, revenue = defaultdict(set), defaultdict(int)
    for order, customer, _ in shop.orders:
        for city in cities[customer] if amounts[order] else ():
            ids[city].add(order)
            revenue[city] += sum(amounts[order]) * rows_of[customer, city]
    got = rows(jobs.revenue_by_city(spark, small).collect())
    assert sorted(got) == sorted((c, len(ids[c]), revenue[c]) for c in ids)
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True)
    averages = rows(jobs.average_order_value_by_city(spark, small).collect())
    assert sorted(averages) == sorted((c, len(ids[c]), revenue[c], round(revenue[c] / len(ids[c]), 9)) for c in ids)
    per_category = {c: r for c, r, _ in shop.revenue_by_category()}
    shares = rows(jobs.category_revenue_share(spark, small).collect())
    assert sorted(shares) == sorted((c, r, round(r / sum(per_category.values()), 9)) for c, r in per_category.items())


def test_the_example_question_matches_python(spark, small):
    groups = defaultdict(list)
    for _, _, product, quantity, price in Shop.read(small).items:
        if quantity >= 2:
            groups[quantity].append((product, price))
    assert rows(jobs.adhoc_sql(spark, small).collect()) == [
        (q, len(found), len({p for p, _ in found}), min(p for _, p in found), max(p for _, p in found))
        for q, found in sorted(groups.items())]
