"""Jobs started from the command line do what their functions do."""

from __future__ import annotations

import pytest

from ledgerlake.__main__ import run


def test_landing_and_cleaning_orders(spark, scratch):
    # Made up for the test: one valid order and one without a quantity.
    header = "order_id,customer_id,order_date,product_id,quantity,unit_price,discount_pct,shipping_address,status"
    lines = [header, "O1,C1,2024-05-01 10:00:00,P1,2,3.50,,Road 1,done", "O2,C1,2024-05-01 11:00:00,P1,,3.50,,Road 1,done"]
    with open(f"{scratch}/orders_20240501.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    landed = run(spark, ["land-orders", "--lake", f"{scratch}/lake", "--orders", f"{scratch}/*.csv"])
    assert (landed["read"], landed["valid"], landed["rejected"]) == (2, 1, 1)
    run(spark, ["clean-orders", "--lake", f"{scratch}/lake"])
    with pytest.raises(SystemExit):
        run(spark, ["land-orders", "--lake", f"{scratch}/lake"])
