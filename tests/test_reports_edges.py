import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starhouse.plans import reports as rpt
from starhouse.plans.warehouse import load_warehouse
from tests.builders import make_feeds

AS_OF = dt.date(2026, 2, 10)


def _gift(run, gid, donor, date, amount, campaign="Spring"):
    return {"run": run, "donation_id": gid, "donor_id": donor, "donation_date": date,
            "amount": amount, "campaign": campaign, "payment_method": "ach",
            "is_recurring": "False"}


@pytest.fixture(scope="module")
def wh(spark):
    # made-up donors and gifts covering the report boundaries
    donors = [{"run": "run1", "donor_id": d, "donor_name": n, "region": r}
              for d, n, r in [("DON1", "Active, Ann", "MA"), ("DON2", "Edge 366", "MA"),
                              ("DON3", "Edge 730", "NY"), ("DON4", "Edge 731", None),
                              ("DON5", "Never", "NY")]]
    gifts = [
        _gift("run1", "D1", "DON1", (AS_OF - dt.timedelta(days=365)).isoformat(), "10.00"),
        _gift("run1", "D2", "DON2", (AS_OF - dt.timedelta(days=366)).isoformat(), "20.00"),
        _gift("run1", "D3", "DON3", (AS_OF - dt.timedelta(days=730)).isoformat(), "30.00"),
        _gift("run1", "D4", "DON4", (AS_OF - dt.timedelta(days=731)).isoformat(), "40.00"),
        _gift("run1", "D5", "DON1", "2024-06-30", "100000.00"),
        _gift("run1", "D6", "DON1", "2024-07-01", "100000.01"),
        _gift("run1", "D7", "DON1", "2014-12-31", "5.00"),
        _gift("run1", "D8", "DON1", "2024-02-30", "6.00"),
        _gift("run1", "D9", "DON9", "2024-07-02", "7.00"),
        _gift("run1", "D10", "DON8", "2024-07-03", "8.00"),
        _gift("run1", "D11", "DON1", "2024-07-04", "abc"),
        _gift("run1", "D11", "DON1", "2024-07-04", "11.00"),
    ]
    return load_warehouse(spark, make_feeds(spark, donors=donors, gifts=gifts))


def test_lifecycle_boundaries_and_unknown_dates(wh):
    summary = {r.donor_id: r for r in rpt.donor_giving_summary(wh, AS_OF).collect()}
    assert summary["DON2"].lifecycle_stage == "lapsing"
    assert summary["DON3"].lifecycle_stage == "lapsing"
    assert summary["DON4"].lifecycle_stage == "lapsed"
    assert summary["DON5"].lifecycle_stage == "never_gave"
    assert summary["DON5"].lifetime_giving == Decimal("0.00")
    ann = summary["DON1"]
    assert ann.lifecycle_stage == "active"
    assert ann.first_gift_date == dt.date(1900, 1, 1)   # unknown-date gifts count as 1900
    assert ann.lifetime_gift_count == 6                  # D1, D5, D6, D7, D8, D11


def test_fiscal_years_cap_and_unknown_donors(wh):
    years = {r.fiscal_year: r for r in rpt.donations_by_fiscal_year(wh).collect()}
    # FY2024 (to 2024-06-30): D3, D4 and D5; FY2025: D1, D2, D6, D9, D10, D11
    assert (years[2024].gift_count, years[2024].total_raised) == (3, Decimal("100070.00"))
    assert years[2024].avg_gift_size == Decimal("33356.67")
    fy25 = years[2025]
    assert fy25.raised_from_unknown_donors == Decimal("15.00")
    assert fy25.unique_donor_count == 3          # DON1, DON2 and all unknown donors as one
    assert sorted(years) == [2024, 2025]         # 2014 and impossible dates are left out
    clean = {r.fiscal_year: r for r in rpt.donations_by_fiscal_year_clean(wh).collect()}
    assert clean[2024].gift_count == 3           # exactly 100000.00 is kept
    assert clean[2025].total_raised == fy25.total_raised - Decimal("100000.01")
    excl = rpt.donation_exclusions(wh).collect()
    assert [(r.donation_id, r.exclusion_reason) for r in excl] == [("D6", "amount_over_100k")]
    rec = rpt.donation_reconciliation(wh).first()
    assert rec.reconciliation_delta == Decimal("0.00")


def test_reconciliation_is_null_without_outliers(wh):
    small = SimpleNamespace(fact_donation=wh.fact_donation.filter(F.col("amount") <= 100000))
    rec = rpt.donation_reconciliation(small).first()
    assert rec.excluded_total is None and rec.reconciliation_delta is None


def test_broken_amount_row_loses_to_the_valid_duplicate(wh):
    fact = wh.fact_donation.filter(F.col("donation_id") == "D11").collect()
    assert [r.amount for r in fact] == [Decimal("11.00")]


def test_top_donors_ties_break_on_donor_id(wh):
    top = rpt.top_donors(wh, k=3, as_of=AS_OF).collect()
    assert [r.rank for r in top] == [1, 2, 3]
    assert top[0].donor_id == "DON1"


def test_donor_retention_counts_new_retained_reactivated_and_lapsed(spark):
    # made-up giving histories by fiscal year (July starts the next year)
    donors = [{"run": "run1", "donor_id": d} for d in ("DON1", "DON2", "DON3")]
    gifts = [_gift("run1", gid, donor, date, "10.00") for gid, donor, date in [
        ("G1", "DON1", "2022-08-01"), ("G2", "DON1", "2023-08-01"),   # FY2023, FY2024
        ("G3", "DON2", "2021-08-01"), ("G4", "DON2", "2023-09-01"),   # FY2022, FY2024
        ("G5", "DON3", "2022-09-01"),                                 # FY2023 only
        ("G6", "DON9", "2023-10-01")]]                                # unknown donor
    wh = load_warehouse(spark, make_feeds(spark, donors=donors, gifts=gifts))
    rows = {r.fiscal_year: r for r in rpt.donor_retention_by_fiscal_year(wh).collect()}
    fy24 = rows[2024]
    assert (fy24.donors, fy24.new_donors, fy24.retained_donors, fy24.reactivated_donors,
            fy24.lapsed_donors) == (2, 0, 1, 1, 1)
    assert fy24.retention_rate_pct == Decimal("50.00")
    assert rows[2022].retention_rate_pct is None
