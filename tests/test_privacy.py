"""Tests for PII hashing, salt secrecy and salt rotation. All salts are dummy values."""

import hashlib
from pathlib import Path

import pytest

from riskweir.functions.salt import Salt
from riskweir.operators.privacy import pseudonymise, rotate_salt, build_hash_mapping
from riskweir.schemas import PII_FIELDS
from tests.builders import SALT, SALT_TEXT, make_feed_df, make_df, make_payment
from tests.comparing import sort_rows, get_query_plan, rows_of

HASH_COLUMNS = [f"{name}_hash" for name in PII_FIELDS]


@pytest.mark.parametrize("secret", ["plain", "it's \\ ${odd} ? é"])
def test_hash_is_sha256_of_value_followed_by_salt(spark, secret):
    hashed_df = pseudonymise(
        make_feed_df(spark, "payments", [make_payment(1, account_id="Zoë 1", iban="")]),
        Salt(secret),
    )
    expected = [
        hashlib.sha256((value + secret).encode()).hexdigest() for value in ("Zoë 1", "")
    ]
    assert rows_of(hashed_df.select(*HASH_COLUMNS)) == [(*expected, None)]
    assert not set(PII_FIELDS) & set(hashed_df.columns)


def test_salt_does_not_leak_into_query_plan_or_repr(spark):
    hashed_df = pseudonymise(make_feed_df(spark, "payments", [make_payment(1)]), SALT)
    hashed_df.collect()
    debug_output = f"{get_query_plan(hashed_df)} {SALT!r} {SALT}".lower()
    assert (
        SALT_TEXT not in debug_output and SALT_TEXT.encode().hex() not in debug_output
    )


def test_empty_salt_is_rejected(monkeypatch):
    monkeypatch.setenv("TEST_SALT", "")
    with pytest.raises(ValueError, match="TEST_SALT"):
        Salt.from_environment("TEST_SALT")
    with pytest.raises(ValueError):
        Salt("")


def test_rotation_rehashes_stored_hash_when_raw_value_has_expired(spark):
    retained = make_payment(1, account_id="KEPT")
    expired = make_payment(2, account_id="GONE")
    new_salt = Salt("another")
    stored_df = pseudonymise(make_feed_df(spark, "payments", [retained, expired]), SALT)
    rotated_df = rotate_salt(
        stored_df,
        build_hash_mapping(
            make_feed_df(spark, "payments", [retained, retained]), SALT, new_salt
        ),
        new_salt,
    )
    assert rotated_df.columns == stored_df.columns
    assert rows_of(
        rotated_df.select("receipt_id", "account_id_hash", "counterparty_iban_hash")
    ) == [
        (1, new_salt.digest("KEPT"), None),
        (2, new_salt.digest(SALT.digest("GONE")), None),
    ]


def test_rotation_uses_compact_join_keys_and_encodes_other_strings_losslessly(spark):
    new_salt = Salt("another")
    mapped_hash = SALT.digest("ACC-1")
    mapping_df = build_hash_mapping(
        make_feed_df(spark, "payments", [make_payment(1)]), SALT, new_salt
    )
    assert {len(value) for row in mapping_df.collect() for value in row} == {33}
    unmapped_values = [
        "",
        "abc",
        "0abc",
        "not hex é",
        mapped_hash.upper(),
        SALT.digest("GONE"),
    ]
    expected = {None: None, mapped_hash: new_salt.digest("ACC-1")} | {
        value: new_salt.digest(value) for value in unmapped_values
    }
    rows = [(payer, payee) for payer in expected for payee in expected] * 2
    rotated_df = rotate_salt(
        make_df(spark, "iban_hash string, counterparty_iban_hash string", rows),
        mapping_df,
        new_salt,
    )
    assert rows_of(rotated_df) == sort_rows(
        (expected[payer], expected[payee]) for payer, payee in rows
    )


def test_stored_hashes_average_under_40_bytes(spark, lake):
    lake.quarantine.append(
        pseudonymise(
            spark.range(0, 5000, 1, 1).selectExpr("string(id) AS account_id"), SALT
        )
    )
    assert (
        sum(
            path.stat().st_size
            for path in Path(lake.quarantine.path).rglob("*.parquet")
        )
        < 40 * 5000
    )
