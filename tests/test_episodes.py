"""Outages and sessions of devices on small hand-made ping tables."""

import datetime as dt
import random

from conftest import table, utc
from schoolpulse.plans import episodes
from schoolpulse.streaming import ping_sessions as stream


def ping(n, device, at, up, **more):
    return {"id": n, "browser_id": device, "timestamp": at, "created_at": at, "is_connected": up, **more}


def test_outages_by_hand(spark):
    at = lambda day, hour, minute=0: utc(2024, 3, day, hour, minute)
    down = {"error_message": " DNS failed \nat line 1"}
    pings = [
        ping(1, "a", at(1, 23), False, **down, global_school_id="s1"), ping(2, "a", at(2, 1), None), ping(3, "a", at(3, 5), False, error_message="Timeout", global_school_id="s2"),
        ping(4, "a", at(3, 5, 30), False, error_message="dns FAILED"), ping(5, "a", at(5, 0), True), ping(5, "a", at(5, 0), True),
        ping(6, "a", at(5, 1), False), ping(7, "a", at(5, 1), True), ping(8, "a", at(6, 9), False, error_message="b"), ping(9, "a", at(6, 10), False, error_message="a"),
        ping(10, None, at(1, 1), False), ping(11, "b", at(1, 1), True), ping(12, "c", at(1, 1), False)]
    random.Random(3).shuffle(pings)
    got = {(r.device_id, r.started_at): tuple(r)[2:] for r in episodes.outage_episodes(table(spark, "pings", pings)).collect()}
    assert got == {
        ("a", at(1, 23)): (at(3, 5, 30), at(5, 0), 73 * 60.0, 3, "s2", "dns failed"),
        ("a", at(5, 1)): (at(5, 1), at(5, 1), 0.0, 1, None, None),
        ("a", at(6, 9)): (at(6, 10), None, None, 2, None, "a"),
        ("c", at(1, 1)): (at(1, 1), None, None, 1, None, None)}


def test_sessions_end_after_more_than_half_an_hour(spark):
    night = utc(2024, 3, 1, 23, 45)
    minutes = [0, 30, 60, 60, 90, 121, 600]  # from before midnight on; 31 minutes pass before the sixth
    pings = [ping(n, "a", night + dt.timedelta(minutes=m), [True, False, None][n % 3], global_school_id=f"s{n}") for n, m in enumerate(minutes)]
    pings += [ping(20, "a", night + dt.timedelta(minutes=630, microseconds=1), True), ping(21, None, night, True)]
    got = sorted(tuple(r)[1:6] for r in episodes.ping_sessions(table(spark, "pings", pings)).collect())
    after = lambda m, us=0: night + dt.timedelta(minutes=m, microseconds=us)
    assert got == [(after(0), after(90), 5, 2, 2), (after(121), after(121), 1, 0, 0), (after(600), after(600), 1, 1, 0), (after(630, 1), after(630, 1), 1, 1, 0)]


def test_sessions_as_a_stream_equal_the_batch(spark, tmp_path):
    """Late pings join sessions of earlier batches; a batch that is run again changes nothing."""
    rng = random.Random(8)
    start, pings = utc(2024, 1, 1), []
    for n in range(1500):
        arrival = start + dt.timedelta(minutes=n * 45)
        late = dt.timedelta(days=rng.choice([0, 0, 0, 1, 11]), minutes=rng.randrange(40))
        pings.append(ping(n, f"d{rng.randrange(4)}", arrival - late, rng.random() < 0.6) | {"created_at": arrival})
    source, target, state = (str(tmp_path / name) for name in ("pings", "sessions", "state"))
    for part in range(5):
        again = pings[max(0, part * 300 - 20) : part * 300]  # sent once more
        table(spark, "pings", pings[part * 300 : part * 300 + 300] + again).coalesce(1).write.mode("append").parquet(source)
        found = stream.run_ping_sessions_stream(spark, source, target, state)
    whole = episodes.ping_sessions(table(spark, "pings", pings))
    order = lambda df: sorted(map(tuple, df.collect()))
    assert order(found) == order(whole)
    assert not spark.read.parquet(f"{target}/final").isEmpty()
    assert order(stream.run_ping_sessions_stream(spark, source, target, state)) == order(whole)
    merge, other = stream._merge_batch(str(tmp_path / "other"), "13 days"), str(tmp_path / "other")
    merge(table(spark, "pings", pings[:700]), 0)
    for _ in range(2):  # stopped after its tables were written, and run again
        merge(table(spark, "pings", pings[700:]), 1)
        assert order(stream.stored_sessions(spark, other)) == order(whole)
