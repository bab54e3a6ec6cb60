"""The run pipeline against brute-force versions written in plain Python."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from barwise.plans import runs


@pytest.fixture(scope="module")
def bt(spark):
    from tests.conftest import data_root
    return runs.Backtests(spark, os.path.join(data_root(), "sf0.1"))


def _spans(params: str) -> tuple[int, int, int]:
    out = []
    try:
        obj = json.loads(params)
        obj = obj if isinstance(obj, dict) else {}
    except (TypeError, ValueError):
        obj = {}
    for key, default in (("short", 10), ("long", 21), ("signal", 9)):
        try:
            v = float(obj.get(key))
            out.append(int(v) if v >= 1 and v == int(v) else default)
        except (TypeError, ValueError):
            out.append(default)
    return tuple(out)


def _ema(xs, n):
    a, e, out = 2.0 / (n + 1), None, []
    for x in xs:
        e = x if e is None else e + a * (x - e)
        out.append(e)
    return out


def test_macd_matches_recursion(bt):
    pulled = bt.pulled.toPandas()
    params = bt.runs.select("run_id", "strategy", "params").toPandas()
    got = bt.macd_rows.toPandas().sort_values(["run_id", "ts"])
    macd_runs = params[params.strategy == "MACD"]
    assert set(got.run_id) == set(macd_runs.run_id) & set(pulled.run_id)
    for run_id, g in got.groupby("run_id"):
        s, lg, sg = _spans(macd_runs.set_index("run_id").loc[run_id, "params"])
        close = pulled[pulled.run_id == run_id].sort_values("ts")["close"].tolist()
        line = [a - b for a, b in zip(_ema(close, s), _ema(close, lg))]
        sig = _ema(line, sg)
        assert g["macd"].tolist() == pytest.approx(line, rel=1e-9, abs=1e-12)
        assert g["hist"].tolist() == pytest.approx([m - q for m, q in zip(line, sig)], rel=1e-9, abs=1e-12)


def test_trades_ledger_and_roundtrips_match_brute_force(bt):
    advice = bt.advice.toPandas()
    trimmed = bt.trimmed.toPandas()
    settings = bt.settings.toPandas().set_index("run_id")
    ledger = bt.ledger.toPandas().sort_values(["run_id", "ts"])
    rts = bt.roundtrips.toPandas()
    want_trades, want_rts = [], []
    for run_id, g in trimmed.merge(advice, on=["run_id", "ts"]).sort_values("ts").groupby("run_id"):
        s = settings.loc[run_id]
        fee = s.fee_taker if s.fee_using == "taker" else s.fee_maker
        fee = 0.25 if pd.isna(fee) else fee
        slip = 0.05 if pd.isna(s.slippage) else s.slippage
        k = 1 - (fee + slip) / 100
        a0 = 1.0 if pd.isna(s.asset0) else s.asset0
        c0 = 100.0 if pd.isna(s.currency0) else s.currency0
        prev, h, rows = None, None, []
        for r in g.itertuples():
            if r.advice not in ("long", "short") or r.advice == prev:
                continue
            prev = r.advice
            if pd.isna(r.next_ts):
                continue
            buy = r.advice == "long"
            if h is None:
                sold = a0
                h = a0 + c0 * k / r.close if buy else c0 + a0 * r.close * k
            else:
                sold = h
                h = h * (k / r.close if buy else r.close * k)
            rows.append((run_id, r.next_ts, "buy" if buy else "sell", h if buy else sold, h * r.close if buy else h))
        want_trades += rows
        for x, y in zip(rows, rows[1:]):
            if x[2] == "buy" and y[2] == "sell":
                want_rts.append((run_id, x[1], y[1], x[4], y[4]))
    assert len(ledger) == len(want_trades)
    for got, want in zip(ledger.itertuples(index=False), sorted(want_trades, key=lambda t: (t[0], t[1]))):
        assert (got.run_id, got.ts, got.action) == want[:3]
        assert (got.amount, got.balance) == pytest.approx(want[3:], rel=1e-12)
    assert len(rts) == len(want_rts)


def test_actions_alternate(bt):
    ledger = bt.ledger.toPandas().sort_values(["run_id", "ts"])
    for _, g in ledger.groupby("run_id"):
        acts = g["action"].tolist()
        assert all(a != b for a, b in zip(acts, acts[1:]))


def test_report_identities_hold(bt):
    rep = bt.report().toPandas()
    assert len(rep) > 0
    for r in rep.itertuples():
        assert r.profit == pytest.approx(r.balance - r.startBalance)
        if r.trades == 0:
            assert r.profit == 0 and pd.isna(r.sharpe)
