"""States of the coordinate table over time."""

import datetime as dt
import random
from collections import Counter

from metrotally.plans import history, uploads


def test_runs_equal_a_replay_of_all_requests(spark):
    draw = random.Random(4)
    day = dt.datetime(2020, 1, 1)
    requests = [(n, day + dt.timedelta(days=(n * 7) % 10 // 2)) for n in range(10)]  # some at the same time
    pool = [(1, "a", 1.0, 2.0), (1, "a", 1.0, 2.5), (2, None, None, 3.0), (None, None, None, None), (3, "c", 0.5, 0.5)]
    loads = {n: draw.choices(pool, k=draw.choice([0, 3, 6])) for n, _ in requests}
    expected, current = [], {}
    for n, at in sorted(requests, key=lambda r: (r[1], r[0])):
        for row in set(current) - set(loads[n]):
            expected.append((*row, *current.pop(row), at))
        for row in loads[n]:
            current.setdefault(row, (n, at))
    expected += [(*row, *start, None) for row, start in current.items()]
    columns = "request_id long, station_no long, station_name string, latitude double, longitude double"
    rows = spark.createDataFrame([(n, *row) for n, load in loads.items() for row in [*load, pool[0]] if row in load], columns)
    found = history.row_history(rows, spark.createDataFrame(requests, "request_id long, requested_at timestamp"))
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_open_rows_are_those_of_the_table(spark, small_dir):
    found = history.coordinate_history(spark, small_dir)
    now = {tuple(r) for r in uploads.coordinate_upload(spark, small_dir).collect()}
    still = Counter(tuple(r) for r in found.where("valid_to is null").select(*uploads.PREVIEW_ORDER).collect())
    assert still == Counter(now) and found.where("valid_to <= valid_from").count() == 0
    again = history.coordinate_history(spark, small_dir)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found.collect()))
