"""The sales reports worked out row by row in plain Python, to compare the jobs with."""

from __future__ import annotations

from collections import defaultdict

import duckdb


class Shop:
    """Rows of the four tables: customers (id, name, city), products (id, name, category, price),
    orders (id, customer, time) and items (id, order, product, quantity, price)."""

    def __init__(self, customers, products, orders, items):
        self.customers, self.products, self.orders, self.items = customers, products, orders, items

    @classmethod
    def read(cls, folder: str) -> Shop:
        con = duckdb.connect()
        columns = {"customers": "customer_id, customer_name, city",
                   "products": "product_id, product_name, category, price",
                   "orders": "order_id, customer_id, order_date",
                   "order_items": "order_item_id, order_id, product_id, quantity, price"}
        return cls(*(con.execute(f"SELECT {c} FROM read_parquet('{folder}/shop_{t}.parquet')").fetchall()
                     for t, c in columns.items()))

    def _per_customer(self, outer: bool):
        """(name, city) to order ids, units and revenue; with ``outer``, customers and orders without items too."""
        orders, lines = defaultdict(list), defaultdict(list)
        for order, customer, _ in self.orders:
            orders[customer].append(order)
        for _, order, _, quantity, price in self.items:
            lines[order].append((quantity, quantity * price))
        out = {}
        for customer, name, city in self.customers:
            if outer:
                out.setdefault((name, city), (set(), []))
            for order in orders[customer]:
                if outer or lines[order]:
                    ids, found = out.setdefault((name, city), (set(), []))
                    ids.add(order)
                    found += lines[order]
        return {k: (len(ids), sum(q for q, _ in found) if found else None, sum(r for _, r in found) if found else None)
                for k, (ids, found) in out.items()}

    def _per_product(self, *columns: int):
        products, out = defaultdict(list), defaultdict(lambda: [0, 0])
        for row in self.products:
            products[row[0]].append(tuple(row[c] for c in columns))
        for _, _, product, quantity, price in self.items:
            for key in products[product]:
                out[key][0] += quantity
                out[key][1] += quantity * price
        return out

    def total_revenue(self):
        return [(sum(q * p for *_, q, p in self.items) if self.items else None,)]

    def revenue_by_customer(self):
        return [(*k, n, revenue) for k, (n, _, revenue) in self._per_customer(False).items()]

    def customer_order_summary(self):
        return [(*k, *v) for k, v in self._per_customer(True).items()]

    def top_products(self):
        return [(*k, units, revenue) for k, (units, revenue) in self._per_product(1, 2).items()]

    def revenue_by_category(self):
        return [(*k, revenue, units) for k, (units, revenue) in self._per_product(2).items()]

    def top_customers_per_city(self):
        cities = defaultdict(list)
        for name, city, n, revenue in self.revenue_by_customer():
            cities[city].append((-revenue, name, n))
        return [(city, rank, name, n, -less) for city, rows in cities.items()
                for rank, (less, name, n) in enumerate(sorted(rows)[:3], 1)]


#: The column by which a report is sorted, highest first and nulls last.
SORTED_BY = {"revenue_by_customer": 3, "customer_order_summary": 4, "top_products": 2, "revenue_by_category": 1}


def agrees(name: str, got: list[tuple], shop: Shop) -> bool:
    """Whether a report has exactly the expected rows, in the right order."""
    order = [-float("inf") if r[SORTED_BY[name]] is None else r[SORTED_BY[name]] for r in got] if name in SORTED_BY else []
    return (sorted(map(repr, got)) == sorted(map(repr, getattr(shop, name)()))
            and order == sorted(order, reverse=True))
