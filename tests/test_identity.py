"""Test identity resolution against a brute-force pairwise comparison. All customer data is synthetic."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from martwright.entities import CUSTOMERS
from martwright.models import identity
from martwright.models.identity import _is_match_sql, _spellings, resolve_identities
from martwright.session import materialized
from tests.support import customer, raw, sql_settings, values


def add_random_typo(rng, word):
    i, j = sorted(rng.sample(range(len(word)), 2))
    swapped = word[:i] + word[j] + word[i + 1 : j] + word[i] + word[j + 1 :]
    return rng.choice(
        [word, word[0], swapped, word[:i] + word[i + 1 :], f"{word[:i]}x{word[i:]}"]
    )


def test_identities_match_brute_force_regardless_of_sort_adjacency(spark):
    rng = random.Random(0)
    accounts = [
        ("Mira", last_name, "home") for last_name in ("Doanvik", "Dorsey", "Dovanvik")
    ]
    accounts += [
        ("Lena", "Holt", mailbox) for mailbox in ("abcdez", "mmmmmm", "zbcdea")
    ]
    accounts += [("Ola", letter * 5, "desk") for letter in "aabcdefghijkl"]
    for _ in range(300):
        first_name, last_name, n = (
            rng.choice(["mira", "jonas"]),
            rng.choice(["stone", "van dijk"]),
            rng.randrange(12),
        )
        first_name = add_random_typo(rng, first_name) if rng.random() < 0.8 else None
        accounts.append(
            (
                first_name,
                add_random_typo(rng, last_name),
                f"{add_random_typo(rng, 'mirastone')}{n}",
            )
        )
    rows = [
        customer(
            key,
            first_name=first_name,
            last_name=last_name,
            email=f"{mailbox}@example.invalid",
        )
        for key, (first_name, last_name, mailbox) in enumerate(
            accounts + accounts[-40:]
        )
    ]
    customers_df = raw(spark, CUSTOMERS, rows)
    spellings_df = _spellings(customers_df)
    pairs_df = spellings_df.selectExpr("struct(*) AS a").crossJoin(
        spellings_df.selectExpr("struct(*) AS b")
    )
    clusters = {key: {key} for key in range(len(rows))}
    for left_id, right_id in (
        pairs_df.filter(_is_match_sql())
        .select("a.customer_id", "b.customer_id")
        .collect()
    ):
        merged = clusters[left_id] | clusters[right_id]
        clusters |= dict.fromkeys(merged, merged)
    assert (clusters[0], clusters[3], clusters[6]) == ({0, 2}, {3, 5}, {6, 7})
    expected = [
        (key, min(cluster), len(cluster))
        for key, cluster in clusters.items()
        if len(cluster) > 1
    ]
    assert (
        values(
            resolve_identities(customers_df),
            "customer_id",
            "person_id",
            "account_count",
        )
        == expected
    )


def test_same_name_with_different_email_digits_skips_variant_expansion(
    spark, monkeypatch
):
    rows = [
        customer(key, email=f"mira.stone.{key % 100}@example.invalid")
        for key in range(101)
    ]
    captured_dfs = []
    monkeypatch.setattr(
        identity,
        "materialized",
        lambda df: captured_dfs.append(materialized(df)) or captured_dfs[-1],
    )
    signups_df = identity.match_signups(
        raw(spark, CUSTOMERS, rows[99:]), raw(spark, CUSTOMERS, rows[:99])
    )
    assert values(signups_df, "customer_id", "person_id", "is_known") == [
        (99, 99, False),
        (100, 0, True),
    ]
    assert max(df.count() for df in captured_dfs) <= len(rows)


def test_matches_typos_in_same_name_block_without_materializing_singleton_variants(
    spark, monkeypatch
):
    mailboxes = [
        "abcdef",
        "abdef",
        "ghijkl",
        "lhijkg",
        "mnopqr",
        "mnoxqr",
        *(letter * 6 for letter in "stuvwxyz"),
    ]
    rows = [
        customer(key, email=f"{mailbox}@example.invalid")
        for key, mailbox in enumerate(mailboxes)
    ]
    captured_dfs = []
    monkeypatch.setattr(
        identity,
        "materialized",
        lambda df: captured_dfs.append(materialized(df)) or captured_dfs[-1],
    )
    identities_df = resolve_identities(raw(spark, CUSTOMERS, rows))
    assert values(identities_df, "customer_id", "person_id") == [
        (key, key - key % 2) for key in range(6)
    ]
    assert max(df.count() for df in captured_dfs) <= len(rows)


def test_accounts_without_match_candidates_are_materialized_only_once(
    spark, monkeypatch
):
    rows = [
        customer(key, email=f"mira.stone.{key % 100}@example.invalid")
        for key in range(101)
    ]
    rows = [row | {"last_name": "s" * (key % 100 + 1)} for key, row in enumerate(rows)]
    captured_dfs = []
    monkeypatch.setattr(
        identity,
        "materialized",
        lambda df: captured_dfs.append(materialized(df)) or captured_dfs[-1],
    )
    assert values(
        resolve_identities(raw(spark, CUSTOMERS, rows)), "customer_id", "person_id"
    ) == [(0, 0), (100, 0)]
    assert max(df.count() for df in captured_dfs[1:]) == 2


def test_name_and_email_frequencies_are_exact_under_skew(spark):
    rng = random.Random(0)
    pairs = [
        tuple(letter * rng.choice([1, rng.randint(2, 60)]) for letter in "na")
        for _ in range(400)
    ]
    rows = [
        customer(key, last_name=name, email=f"{addr}@example.invalid")
        for key, (name, addr) in enumerate(pairs)
    ]
    n_addrs, n_names = (Counter(column) for column in zip(*set(pairs)))
    n_accounts = len(pairs) + identity.UNSEEN_ACCOUNTS
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = values(
            _spellings(raw(spark, CUSTOMERS, rows)),
            "customer_id",
            "names_on_address",
            "name_share",
        )
    assert actual == [
        (key, n_names[addr], (n_addrs[name] - 1) / n_accounts)
        for key, (name, addr) in enumerate(pairs)
    ]


@pytest.mark.parametrize("fits_row", [True, False])
def test_singleton_variants_are_shuffled_only_when_block_exceeds_row_size(
    spark, monkeypatch, fits_row
):
    rng = random.Random(0)
    mailboxes = ["abcdef", "abdef", "ghijkl", "lhijkg", "mnopqr", "mnoxqr"]
    mailboxes += [
        "".join(rng.choices(ascii_lowercase, k=40))
        for _ in range(20 if fits_row else 2000)
    ]
    rows = [
        customer(key, email=f"{mailbox}@example.invalid")
        for key, mailbox in enumerate(mailboxes)
    ]
    original_signed = identity._signed
    captured_dfs = []
    monkeypatch.setattr(
        identity,
        "_signed",
        lambda df: captured_dfs.append(original_signed(df)) or captured_dfs[-1],
    )
    identities_df = resolve_identities(raw(spark, CUSTOMERS, rows))
    assert values(identities_df, "customer_id", "person_id") == [
        (key, key - key % 2) for key in range(6)
    ]
    assert (captured_dfs[0].count() == len(rows) + 6) == fits_row
