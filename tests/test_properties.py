"""Cleansing, quarantine and merges against a plain-Python version on generated readings."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.operators import cleanse

RAW = "CO2_level bigint, device string, humidity bigint, temperature bigint, timestamp string, received date"

BASE = dt.datetime(2024, 3, 30, 22, 0)


def spellings(instant: dt.datetime):
    """Ways a gateway may write one UTC instant, plus text that is not one."""
    plus2 = instant + dt.timedelta(hours=2)
    return [
        instant.strftime("%Y-%m-%dT%H:%M:%S.") + f"{instant.microsecond // 1000:03d}Z",
        plus2.strftime("%Y-%m-%dT%H:%M:%S.") + f"{instant.microsecond // 1000:03d}+02:00",
        instant.strftime("%Y-%m-%d %H:%M:%S.") + f"{instant.microsecond // 1000:03d}",
    ]


instants = st.builds(lambda m: BASE + dt.timedelta(minutes=37 * m), st.integers(0, 200))
texts = st.one_of(
    st.tuples(instants, st.integers(0, 2)).map(lambda p: (p[0], spellings(p[0])[p[1]])),
    st.sampled_from([(None, "n/a"), (None, ""), (None, "2024-02-30T00:00:00Z"), (None, None)]),
)
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from([0, 400, 900])),
        st.sampled_from(["a", "b", "B", None]),
        st.one_of(st.none(), st.integers(20, 22)),
        st.sampled_from([-999, 20]),
        texts,
        st.integers(-3, 4),
    ),
    min_size=1,
    max_size=40,
)


def expected(generated):
    """Plain-Python cleansing: on-time rows, then the smallest copy per key."""
    kept, late, unreadable = {}, 0, 0
    for co2, device, hum, temp, (instant, _), shift in generated:
        if instant is None:
            unreadable += 1
            continue
        received = instant.date() + dt.timedelta(days=shift)
        if (received - instant.date()).days > 1:
            late += 1
            continue
        key = (device, instant)
        rank = (received, co2 is not None, co2 or 0, hum is not None, hum or 0, temp)
        if key not in kept or rank < kept[key][0]:
            kept[key] = (rank, (co2, device, hum, temp, instant, received))
    return Counter(v[1] for v in kept.values()), late, unreadable


def to_frame(spark, generated):
    data = []
    for co2, device, hum, temp, (instant, text), shift in generated:
        day = (instant.date() if instant else BASE.date()) + dt.timedelta(days=shift)
        data.append((co2, device, hum, temp, text, day))
    return spark.createDataFrame(data, RAW)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_cleansing_matches_plain_python(spark, generated):
    df = to_frame(spark, generated)
    want, late, unreadable = expected(generated)
    got = Counter(tuple(r) for r in cleanse.cleanse_readings(df).collect())
    assert got == want
    reasons = Counter(r.reason for r in cleanse.rejected_readings(df).collect())
    assert reasons["late"] == late
    assert reasons["unreadable_time"] == unreadable
    assert reasons["duplicate"] == len(generated) - late - unreadable - sum(want.values())
