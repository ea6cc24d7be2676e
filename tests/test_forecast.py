import datetime

import pytest

from ledgerline.plans.forecast import daily_order_forecast


@pytest.mark.parametrize("days", [1, 7, 14, 28, 60])
def test_a_steady_series_keeps_its_level(spark, days):
    first = datetime.date(2026, 1, 5)
    rows = [(k, 1, f"{first + datetime.timedelta(k % days)}T08:00:00") for k in range(days * 10)]
    got = daily_order_forecast(spark.createDataFrame(rows, "order_id int, customer_id int, order_date string")).collect()
    assert [r.forecast_orders for r in got] == [10.0] * 7
    assert got[0].forecast_day == first + datetime.timedelta(days)
