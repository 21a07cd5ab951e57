"""Properties of the merges on generated inputs: batch boundaries, replays
and partitioning never change results, and lookups never multiply rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.relational import join_lookup_one
from starloom.plans import star
from starloom.plans.staging import stage_events
from starloom.streaming.user_state import merge_user_state
from tests.rows import log_rows, play

DAY = 1543622400000

events = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 50), st.sampled_from(["free", "paid"]),
              st.sampled_from(["Ann", "Bo", None]), st.sampled_from(["X", "Y"])),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _plays(spark, rows):
    return stage_events(log_rows(spark, *[
        play(DAY + t * 1000, str(u), "S", "A", 1.0, sessionId=u, itemInSession=t, level=lv, firstName=fn,
             lastName=ln) for u, t, lv, fn, ln in rows]))


@SETTINGS
@given(rows=events, cut=st.integers(0, 40), replay=st.booleans())
def test_users_merge_ignores_batch_boundaries_and_replays(spark, rows, cut, replay):
    whole = star.users_first_last(star.plays(_plays(spark, rows)))
    first, second = rows[:cut], rows[cut:]
    state = None
    batches = [second, first] + ([first] if replay else [])
    for batch in batches:
        if batch:
            state = merge_user_state(state, star.users_first_last(star.plays(_plays(spark, batch))))
    cols = star.USER_COLUMNS
    assert sorted(map(tuple, state.select(*cols).collect())) == sorted(map(tuple, whole.select(*cols).collect()))


@SETTINGS
@given(left=st.lists(st.sampled_from(["a", "b", "c", None]), max_size=30),
       right=st.lists(st.tuples(st.sampled_from(["a", "b", "d"]), st.integers(0, 9)), max_size=30))
def test_lookup_one_never_changes_the_row_count(spark, left, right):
    lf = spark.createDataFrame([(k,) for k in left], "k string")
    rf = spark.createDataFrame(right, "rk string, v int")
    out = join_lookup_one(lf, rf, [("k", "rk")], order=["v"], take=["v"])
    assert out.count() == len(left)
    smallest = {}
    for k, v in right:
        smallest[k] = min(v, smallest.get(k, v))
    assert sorted((r.k or "", r.v if r.v is not None else -1) for r in out.collect()) == \
        sorted((k or "", smallest.get(k, -1) if k is not None else -1) for k in left)


@SETTINGS
@given(rows=events, parts=st.integers(1, 7))
def test_dimensions_do_not_depend_on_partitioning(spark, rows, parts):
    staged = _plays(spark, rows)
    a = star.dim_users_current(staged).collect()
    b = star.dim_users_current(staged.repartition(parts)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
