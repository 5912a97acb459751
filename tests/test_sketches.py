"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from riskweir.plans import investigation, monitoring, sql
from riskweir.plans.inputs import DEMO_SALT
from tests.builders import timestamp_at, make_payment, write_feeds
from tests.comparing import rows_of, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a feed with enough distinct accounts and payees to exceed every sketch's capacity."""
    payments = [
        make_payment(
            i,
            account_id=f"ACC-{i % 25_000}",
            device_id=f"DEV-{i.bit_length()}",
            counterparty_iban=f"ZZ{i if i % 3 else (i & -i)}",
            event_timestamp=timestamp_at(days=i % 45, seconds=-(i % 997)),
            enqueued_time=timestamp_at(days=i % 45),
        )
        for i in range(40_000)
    ]
    return write_feeds(tmp_path_factory.mktemp("crowded"), payments=payments)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir: str, query: str) -> dict[tuple, list]:
    """Run the query and group the last column's values by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in rows_of(run_sql(data_dir, sql.expand_sql_includes(query))):
        groups[tuple(key)].append(value)
    return groups


def test_approx_delay_percentiles_are_within_error_bounds(spark, data_dir):
    delays_by_type = query_grouped_values(
        data_dir,
        "SELECT transaction_type, (epoch_us(enqueued_time) - epoch_us(event_timestamp)) / 1e6 AS delay FROM payments"
        " WHERE transaction_type IS NOT NULL AND delay IS NOT NULL",
    )
    for transaction_type, count, max_delay, *estimates in rows_of(
        monitoring.lateness_percentiles_approx(spark, data_dir)
    ):
        exact_delays = sorted(delays_by_type.pop((transaction_type,)))
        assert (count, max_delay) == (len(exact_delays), exact_delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99, 0.992), estimates, strict=True):
            min_rank = math.floor((quantile - 0.001) * count) - 1
            max_rank = math.ceil((quantile + 0.001) * count)
            assert (
                exact_delays[max(min_rank, 0)]
                <= estimate
                <= exact_delays[min(max_rank, count - 1)]
            )
    assert not delays_by_type


def test_approx_accounts_per_device_are_within_error_bounds(spark, data_dir):
    query = "SELECT device_id, account_id FROM payments WHERE device_id <> '' AND account_id NOT NULL"
    accounts_by_device = query_grouped_values(data_dir, query)
    for device, row_count, estimate in rows_of(
        investigation.shared_device_approx(spark, data_dir)
    ):
        accounts = accounts_by_device.pop((device,))
        assert row_count == len(accounts) and estimate == pytest.approx(
            len(set(accounts)), rel=0.1
        )
    assert not accounts_by_device


def test_approx_active_accounts_are_within_error_bounds(spark, data_dir):
    active_accounts = query_grouped_values(
        data_dir,
        "SELECT event_date, risk_label, account_id_hash FROM (${current_payments})",
    )
    estimates = rows_of(investigation.active_accounts_sketch(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(accounts) for key, accounts in active_accounts.items()
    }
    for day, label, _, estimate_1d, estimate_30d in estimates:
        accounts_30d = {
            account
            for days_ago in range(30)
            for account in active_accounts[day - timedelta(days_ago), label]
        }
        assert (estimate_1d, estimate_30d) == pytest.approx(
            (len(set(active_accounts[day, label])), len(accounts_30d)), rel=0.05
        )


def test_approx_heavy_hitter_payees_are_within_error_bounds(spark, data_dir):
    payees = query_grouped_values(
        data_dir, "SELECT counterparty_iban FROM payments WHERE counterparty_iban <> ''"
    )[()]
    exact_counts = Counter(map(DEMO_SALT.digest, payees))
    total = len(payees)
    estimates = rows_of(investigation.heavy_counterparties_approx(spark, data_dir))
    heavy_hitters = {
        payee for payee, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[0] for row in estimates}
    for payee, estimate, total_rows in estimates:
        assert (
            total_rows == total
            and exact_counts[payee] >= 0.004 * total
            and abs(estimate - exact_counts[payee]) <= 0.001 * total
        )
