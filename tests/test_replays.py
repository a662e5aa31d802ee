"""Jobs that SQL cannot state, against a plain sequential replay of their rule; with and without small buckets."""

import pytest

from compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from tidemark.operators import patterns
from tidemark.operators.scan import ROWS_PER_BUCKET_CONF
from tidemark.plans import logins, orders
from tidemark.sources.tables import read_table


@pytest.fixture(params=[None, "41"])
def bucketed(spark, request):
    if request.param:
        spark.conf.set(ROWS_PER_BUCKET_CONF, request.param)
    yield spark
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_order_transition_audit(bucketed, folder):
    base = data_dir(folder)
    moves = {(state, event): reached for state, event, reached in orders.ORDER_TRANSITIONS}
    states, expected = {}, []
    for eid, oid, kind, ts in duck_rows(duck(base), "SELECT event_id, order_id, event_type, ts FROM order_events ORDER BY ts, event_id"):
        state = states.get(oid, "new")
        states[oid] = moves.get((state, kind), state)
        if (state, kind) not in moves:
            expected.append((eid, oid, state, kind, ts))
    assert_same_rows(spark_rows(orders.order_transition_audit(bucketed, base)), expected)


def test_a_login_machine_as_a_transition_table(bucketed):
    """The login alert written as a table: a failure met in its last state raises it."""
    base = data_dir("sf0.001")
    rows = read_table(bucketed, base, "login_events").selectExpr(
        "user_id", "login_id", "ts", "CASE WHEN status = 'fail' THEN 'fail' ELSE 'other' END AS kind", "login_id AS arrival")
    table = [("start", "fail", "one"), ("one", "fail", "two"), ("two", "fail", "two"), ("one", "other", "start"), ("two", "other", "start")]
    # The alert goes by arrival, so the arrival number stands in for the time here.
    met = patterns.replay_transitions(rows.selectExpr("user_id", "login_id", "timestamp_micros(arrival) AS at", "kind"),
                                      ["user_id"], "at", "login_id", "kind", table, "start")
    got = met.where("state = 'two' AND kind = 'fail'").select("user_id", "login_id")
    expected = [r[:2] for r in duck_rows(duck(base), logins.LOGIN_STATE_MACHINE_SQL)]
    assert_same_rows(spark_rows(got), expected)
