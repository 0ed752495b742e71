"""Property tests: operators against brute force on random small inputs.

The rows are generated at random for the tests.
"""

import datetime as dt
import itertools
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators.current import latest_versions
from tablewright.plans import messages

T0 = dt.datetime(2025, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

delivery = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),             # key, sometimes NULL
        st.one_of(st.none(), st.sampled_from(["a", "b"])),   # value, sometimes NULL
        st.integers(0, 3),                                    # load time step
        st.integers(0, 2),                                    # batch
    ),
    max_size=30,
)


@SETTINGS
@given(delivery)
def test_latest_versions_property(spark, rows):
    data = [(k, v, T0 + dt.timedelta(minutes=m), b) for k, v, m, b in rows]
    df = spark.createDataFrame(data, "id long, v string, ts timestamp_ntz, b long")
    got = {tuple(r) for r in latest_versions(df, "id", "ts", "b").kept.collect()}
    by_key = defaultdict(set)
    for r in data:
        if r[0] is not None:
            by_key[r[0]].add(r)
    want = set()
    for versions in by_key.values():
        top = max((r[2], r[3]) for r in versions)
        cands = {r for r in versions if (r[2], r[3]) == top}
        if len(cands) == 1:
            want |= cands
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(1, 25)), max_size=40))
def test_sequence_gaps_property(spark, pairs):
    data = [(r, s, T0, 0, None, "m") for r, s in pairs]
    df = spark.createDataFrame(data, "run_id long, seq long, logged_at timestamp_ntz, severity int, code int, "
                                     "message string")
    got = Counter(tuple(r) for r in messages.sequence_gaps(df).collect())
    present = defaultdict(set)
    for r, s in pairs:
        present[r].add(s)
    want = Counter()
    for run, seqs in present.items():
        missing = [s for s in range(1, max(seqs) + 1) if s not in seqs]
        for _, grp in itertools.groupby(enumerate(missing), key=lambda p: p[1] - p[0]):
            g = [s for _, s in grp]
            want[(run, g[0], g[-1], g[-1] - g[0] + 1)] += 1
    assert got == want
