"""The block-wise running aggregate equals a plain ordered scan."""

import random

import pandas as pd
import pytest

from tidewater.operators.ordering import running_aggregate


def model(pdf, how, keys, inclusive):
    out = {}
    groups = pdf.groupby(keys, dropna=False) if keys else [((), pdf)]
    for _, g in groups:
        acc = None
        for seq, v in zip(g["seq"], g["v"]):
            if not inclusive:
                out[seq] = acc
            if v is not None and not pd.isna(v):
                v = int(v)
                acc = v if acc is None else (max(acc, v) if how == "max" else min(acc, v) if how == "min" else acc + v)
            if inclusive:
                out[seq] = acc
    return out


@pytest.mark.parametrize("how", ["max", "sum", "min"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("block,max_hot", [(37, 10_000), (100, 10_000), (10_000, 10_000), (37, 0)])
def test_running_aggregate_matches_scan(spark, monkeypatch, how, inclusive, keyed, block, max_hot):
    from tidewater.operators import ordering
    monkeypatch.setattr(ordering, "MAX_HOT_KEYS", max_hot)
    rnd = random.Random(hash((how, inclusive, keyed)) & 0xFFFF)
    rows = []
    seqs = rnd.sample(range(0, 100_000, 7), 400)
    for s in seqs:
        key = rnd.choice(["hot"] * 6 + ["a", "b", None, "c"])
        v = rnd.choice([None, rnd.randint(-50, 50), rnd.randint(-50, 50), rnd.randint(0, 10**6)])
        rows.append((s, key, v))
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint").repartition(5)
    keys = ["k"] if keyed else []
    got = {r.seq: r.running for r in running_aggregate(df, "v", how, ["seq"], keys, inclusive=inclusive,
                                                         rows_per_block=block).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v"]).sort_values("seq")
    pdf["v"] = pdf["v"].astype(object)
    assert got == model(pdf, how, keys, inclusive)


def test_big_key_crowded_in_time_is_still_split(spark):
    from tidewater.operators import ordering
    # Made-up rows: 300 rows of one key crowded into a narrow stretch of a wide order range.
    rows = [(i, "hot", 1) for i in range(1_000_000, 1_000_300)]
    rows += [(i * 10_000 + 7, f"k{i % 7}", 1) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    n_hot, hot = ordering.find_hot_keys(df, ["k"], rows_per_block=50, order_col="seq")
    assert n_hot == 1
    width = hot.first()["_tw_width"]
    assert width <= 60
    got = {r.seq: r.running for r in ordering.running_aggregate(df, "v", "sum", ["seq"], ["k"],
                                                                 rows_per_block=50).collect()}
    assert [got[i] for i in range(1_000_000, 1_000_300, 50)] == list(range(1, 301, 50))
