import random
from collections import defaultdict

from spokehouse.operators.intervals import overlapping_pairs
from spokehouse.operators.ordered import positions, running


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        seg = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((seg, rnd.randint(0, 50), i, rnd.choice([None, rnd.randint(-20, 100)])))
    return rows


def _brute(rows, how, inclusive):
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    out = {}
    for seg, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        acc = None
        for r in rs:
            before = acc
            v = r[3]
            if v is not None:
                acc = v if acc is None else (max(acc, v) if how == "max" else acc + v)
            shown = acc if inclusive else before
            out[r[2]] = (shown if shown is not None else (0 if how == "sum" else None))
    return out


def test_running_max_and_sum_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seg string, t int, id int, v int")
    for how in ("max", "sum"):
        for inclusive in (False, True):
            got = {r.id: r._running for r in running(df, ["seg"], ["t", "id"], "v", how, inclusive,
                                                     partitions=5).collect()}
            assert got == _brute(rows, how, inclusive), (how, inclusive)


def test_positions_without_segment(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "seg string, t int, id int, v int")
    got = {r.id: r._pos for r in positions(df, [], ["t", "id"], partitions=3).collect()}
    expected = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == expected


def test_overlapping_pairs_match_brute_force(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(150):
        s = base + dt.timedelta(minutes=rnd.randint(0, 4 * 24 * 60))
        length = rnd.choice([0, 5, 30, 90, 60 * 30, 60 * 24 * 2])
        rows.append((rnd.randint(1, 4), i, s, s + dt.timedelta(minutes=length)))
    df = spark.createDataFrame(rows, "bike int, id int, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.id_a, r.id_b) for r in overlapping_pairs(df, "bike", "id", "s", "e").collect())
    want = sorted((a[1], b[1]) for a in rows for b in rows
                  if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3] and a[3] > a[2] and b[3] > b[2])
    assert got == want


def test_first_per_key_with_a_hot_key(spark):
    from pyspark.sql import functions as F

    from spokehouse.operators.dedup import flag_first

    # Made-up rows: key 0 holds a third of them; positions are the file order.
    n = 3000
    rows = [((0 if i % 3 == 0 else i), i * 7 % n, f"v{i}") for i in range(n)]
    df = spark.createDataFrame(rows, "k long, _src_pos long, v string").repartition(6)
    flagged = flag_first(df, ["k"], "_first")
    got = {r.k: r.v for r in flagged.filter(F.col("_first")).collect()}
    want = {}
    for k, pos, v in sorted(rows, key=lambda r: r[1]):
        want.setdefault(k, v)
    assert got == want
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "partial_min" in plan
