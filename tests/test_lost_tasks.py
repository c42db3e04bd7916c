"""Tests that results stay correct when tasks fail after producing output and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext
from orderlens.plans.store import OrderStore
from tests.compare import assert_same_rows
from tests.samples import NINE_ORDERS


@pytest.fixture
def unreliable_orders(nine_orders):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost by the test")

    return nine_orders.coalesce(2).mapInArrow(fail_first_attempt, nine_orders.schema)


def test_append_writes_each_order_exactly_once_despite_task_retries(
    spark, unreliable_orders, tmp_path
):
    store = OrderStore(spark, tmp_path)
    store.orders.append(unreliable_orders)
    assert_same_rows(store.orders.read(), NINE_ORDERS)
