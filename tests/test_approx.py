"""Estimated distinct senders stay within the stated error of the exact count."""

from __future__ import annotations

from ledgerline.plans.mart import approx_daily_senders, approx_global_metrics, global_metrics


def test_estimates_within_error(spark, sf_mid):
    exact = {(r.date_update, r.currency_from): r for r in global_metrics(spark, sf_mid).collect()}
    est = {(r.date_update, r.currency_from): r.approx_senders for r in approx_daily_senders(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k].cnt_accounts_make_transactions) / exact[k].cnt_accounts_make_transactions for k in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
    assert min(est.values()) >= 1


def test_estimated_mart_keeps_exact_totals(spark, sf_small):
    exact = {(r.date_update, r.currency_from): r for r in global_metrics(spark, sf_small).collect()}
    for r in approx_global_metrics(spark, sf_small).collect():
        e = exact[(r.date_update, r.currency_from)]
        assert (r.amount_total, r.cnt_transactions) == (e.amount_total, e.cnt_transactions)
        assert r.cnt_accounts_make_transactions >= 1
