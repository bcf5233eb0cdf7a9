"""Identity resolution for customer accounts. Historical and incomplete record versions also count as evidence."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.components import group_by_edges, group_by_shared_links
from martwright.operators.joins import lookup_join, with_distinct_count
from martwright.session import materialized

# Link two accounts only if the expected number of equally good chance matches is below this threshold.
MAX_COINCIDENCES = 0.1

# Probability that the names of two unrelated people fuzzy-match.
NEAR_MISS_CHANCE = 0.015

# Smoothing term added to the account count, since name frequencies are unreliable in a small table.
UNSEEN_ACCOUNTS = 1000

# Blocks (same name and address digits) up to this size are compared pairwise, which is cheaper than using variants.
FEW_NAMESAKES = 8

# Large blocks with at most this many address characters in total compare variants in one row to avoid shuffling them.
CROWD_CHARACTERS = 100_000

# A spelling is a distinct combination of these columns. Accounts with the same spelling have the same matches.
_SPELLING = ["name", "address", "is_whole", "is_in_address"]
_COMPARED = [*_SPELLING, "names_on_address", "name_share", "first_account"]

# Maps Latin letters with an accent or a stroke to their base letters.
_PLAIN_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ı": "i"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def group_by_shared_address(raw_customers: DataFrame) -> DataFrame:
    """Group accounts that ever shared an email address, returning each account's ``group_id`` and ``group_size``."""
    accounts = raw_customers.dropna(subset="customer_id")
    addresses = accounts.filter("contains(email, '@')").selectExpr(
        "customer_id", "lower(trim(email)) AS address"
    )
    groups = group_by_shared_links(addresses, "customer_id", ["address"])
    return (
        accounts.select("customer_id")
        .distinct()
        .join(groups, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Return likely duplicate accounts with their ``person_id`` and ``account_count``.

    Ignoring case, accents and punctuation, two accounts match if

    * they have the same email address, and each token of one name matches a token of the other exactly, within one edit
      or as an initial. If a given or family name is missing, the address must contain a name token from each; or
    * they have the same name tokens, in any order, and addresses that are one edit apart but contain the
      same digits.

    A shared address alone is not enough, since households share addresses. Match confidence falls with the number of
    names on the address and the frequency of the name, so people with the same name on a placeholder address are not
    merged. Blocking misses no matches: distinct spellings are joined on blocking keys (``signature``), and every
    matching pair shares at least one.
    """
    accounts = _spellings(raw_customers, keep_loners=False)
    account_aggs = F.min("customer_id").alias("first_account"), F.expr(
        "min(customer_id) < max(customer_id) AS is_shared"
    )
    spellings = accounts.groupBy(*_SPELLING, "names_on_address", "name_share").agg(
        *account_aggs
    )
    spellings = materialized(
        spellings.withColumn("spelling_id", F.monotonically_increasing_id())
    )
    side_structs = [
        f"struct({', '.join(f'{side}.{name}' for name in _SPELLING)}, {side}.first_account)"
        for side in "ab"
    ]
    matches = materialized(
        _generate_candidate_pairs(spellings)
        .filter(_is_match_sql())
        .selectExpr(*side_structs)
        .toDF("a", "b")
    )
    # A spelling may match only itself, or only others. Either way, its first account can represent all its accounts.
    matched_spellings = matches.selectExpr("inline(array(a, b))").distinct()
    edges = lookup_join(accounts, matched_spellings, _SPELLING).selectExpr(
        "customer_id AS a", "first_account AS b"
    )
    edges = edges.union(matches.select("a.first_account", "b.first_account"))
    identities = group_by_edges(edges, "customer_id")
    return identities.withColumnsRenamed(
        {"group_id": "person_id", "group_size": "account_count"}
    )


def match_signups(signups: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return each signup's ``person_id``, ``account_count`` and ``is_known`` (the person has an existing account)."""
    identities = materialized(
        resolve_identities(signups.unionByName(raw_customers, allowMissingColumns=True))
    )
    existing_accounts = identities.join(
        raw_customers.select("customer_id").distinct(), "customer_id"
    )
    resolved_signups = (
        signups.select("customer_id").distinct().join(identities, "customer_id", "left")
    )
    resolved_signups = lookup_join(
        resolved_signups,
        existing_accounts.selectExpr("person_id", "TRUE AS is_known").distinct(),
        ["person_id"],
        "left",
    )
    return resolved_signups.selectExpr(
        "customer_id",
        "nvl(person_id, customer_id) AS person_id",
        "nvl(account_count, 1) AS account_count",
        "nvl(is_known, FALSE) AS is_known",
    )


def _generate_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Pair spellings ``a`` and ``b`` that share a blocking key, adding self-pairs for those with multiple accounts."""
    shared_keys = _signed(spellings).withColumn(
        "holders", F.expr("count(*) OVER (PARTITION BY signature)")
    )
    shared_keys = materialized(
        shared_keys.filter("holders > 1").selectExpr("spelling_id AS a_id", "signature")
    )
    pairs = lookup_join(
        shared_keys, shared_keys.withColumnRenamed("a_id", "b_id"), ["signature"]
    ).filter("a_id < b_id")
    self_pairs = spellings.filter("is_shared").selectExpr(
        "spelling_id AS a_id", "spelling_id AS b_id"
    )
    pairs = pair_ids = materialized(
        pairs.select("a_id", "b_id").distinct().union(self_pairs)
    )
    for side in "ab":
        side_df = spellings.select(
            F.col("spelling_id").alias(f"{side}_id"), F.struct(*_COMPARED).alias(side)
        )
        pairs = lookup_join(pairs, side_df, [f"{side}_id"], hot_in=pair_ids)
    return pairs.select(
        *(
            F.struct(f"{side}.*", *_derive_match_columns(f"{side}.")).alias(side)
            for side in "ab"
        )
    )


def _signed(spellings: DataFrame) -> DataFrame:
    """Return the potentially shared blocking keys (``signature``) of each ``spelling_id``."""
    spellings = spellings.select("*", *_derive_match_columns()).withColumn(
        "namesakes", F.xxhash64("name", "digits")
    )
    size_aggs = F.count("*").alias("count"), (
        F.sum(F.length("address")) <= CROWD_CHARACTERS
    ).alias("fits_row")
    large_blocks = (
        spellings.filter("name_share > 0")
        .groupBy("namesakes")
        .agg(*size_aggs)
        .filter(f"count > {FEW_NAMESAKES}")
    )
    large_blocks = materialized(
        large_blocks.selectExpr("namesakes", "TRUE AS is_crowded", "fits_row")
    )
    flagged_df = lookup_join(
        spellings.drop("words"),
        large_blocks,
        ["namesakes"],
        "left",
        spread_by=["spelling_id"],
    )
    blocking_keys = flagged_df.selectExpr(
        f"explode({_blocking_keys_sql()}) AS signature", "spelling_id"
    )
    return blocking_keys.union(_find_shared_variants(flagged_df.filter("fits_row")))


def _find_shared_variants(spellings: DataFrame) -> DataFrame:
    """Return ``signature`` and ``spelling_id`` for address variants shared within a ``namesakes`` block."""
    blocks = spellings.groupBy("namesakes").agg(
        F.collect_list(F.struct("spelling_id", "address")).alias("members")
    )
    member_variants_sql = f"transform({_address_variants_sql('one.address')}, signature -> struct(signature, one.spelling_id))"
    sorted_variants = blocks.selectExpr(
        f"sort_array(flatten(transform(members, one -> {member_variants_sql}))) AS variants"
    )
    is_shared = "own.signature IN (get(variants, place - 1).signature, get(variants, place + 1).signature)"
    return sorted_variants.selectExpr(
        f"inline(filter(variants, (own, place) -> {is_shared}))"
    )


def _blocking_keys_sql() -> str:
    """Build SQL for a spelling's blocking keys, such that matching spellings share at least one.

    Different names on the same address can match only if it has few enough names to rule out a chance match. Such
    addresses are blocked on address alone, and the rest on address and name. Different addresses can match only if
    the name and digits agree. Small blocks use those as the key, while large blocks use address variants, which are
    handled by :func:`_find_shared_variants` if the block fits in one row.
    """
    has_few_names = f"(names_on_address - 2) * {NEAR_MISS_CHANCE} < {MAX_COINCIDENCES}"
    same_address_keys = f"array(xxhash64(address, IF({has_few_names}, '', name)))"
    cross_address_keys = (
        f"IF(is_crowded, {_address_variants_sql('address')}, array(namesakes))"
    )
    # name_share is zero if the name occurs on no other address.
    return f"IF(name_share > 0 AND fits_row IS NOT TRUE, {same_address_keys} || {cross_address_keys}, {same_address_keys})"


def _address_variants_sql(address: str) -> str:
    """Build SQL for variant hashes, such that addresses one edit apart in a ``namesakes`` block share at least one.

    Such addresses are equal after deleting at most one character from each or, for a transposition, after sorting.
    """
    hash_sql = "xxhash64(namesakes, {})".format
    deletion_hash = hash_sql(f"left({address}, place) || substr({address}, place + 2)")
    sorted_chars_hash = hash_sql(f"sort_array(split({address}, ''))")
    # The last index is past the end of the string, which yields the unmodified address.
    return f"array_distinct(transform(sequence(0, length({address})), place -> {deletion_hash}) || array({sorted_chars_hash}))"


def _is_match_sql() -> str:
    """Build a SQL predicate for whether spellings ``a`` and ``b`` belong to the same person."""
    is_initial = "least(length(x), length(y)) = 1 AND left(x, 1) = left(y, 1)"
    tokens_match = f"x = y OR {is_initial} OR greatest(length(x), length(y)) > 3 AND {_one_edit_apart_sql('x', 'y')}"
    names_match = " OR ".join(
        f"forall({left}.words, x -> exists({right}.words, y -> {tokens_match}))"
        for left, right in ("ab", "ba")
    )
    names_comparable = (
        "a.is_whole AND b.is_whole OR a.is_in_address AND b.is_in_address"
    )
    similar_addresses = f"a.name = b.name AND a.digits = b.digits AND {_one_edit_apart_sql('a.address', 'b.address')}"
    false_match_probability = f"greatest(a.name_share, b.name_share) + IF(a.name = b.name, 0, {NEAR_MISS_CHANCE})"
    return f"""
        (greatest(a.names_on_address, b.names_on_address) - 2) * ({false_match_probability}) < {MAX_COINCIDENCES}
        AND IF(a.address = b.address, ({names_comparable}) AND ({names_match}), {similar_addresses})"""


def _one_edit_apart_sql(x: str, y: str) -> str:
    """Build a SQL predicate for whether two strings differ by one insertion, deletion, substitution or swap."""
    same_characters = f"sort_array(split({x}, '')) = sort_array(split({y}, ''))"
    return f"CASE levenshtein({x}, {y}, 2) WHEN 1 THEN TRUE WHEN 2 THEN {same_characters} ELSE FALSE END"


def _spellings(raw_customers: DataFrame, *, keep_loners: bool = True) -> DataFrame:
    """Return each account's distinct normalized names and email addresses, with frequency statistics.

    ``keep_loners`` retains singletons: records that share neither their address nor their name and digits with another
    account, and so cannot match. Most records are singletons. The statistics include them either way.
    """
    normalized_df = raw_customers.select(
        "customer_id",
        _normalize_name("first_name").alias("given"),
        _normalize_name("last_name").alias("family"),
        F.regexp_replace(
            _fold_case_and_accents("email"),
            r"\+[^@ +]*+(?=@| at )| at |[^\p{L}\p{N}]",
            "",
        ).alias("address"),
    )
    normalized_df = normalized_df.filter(
        "customer_id IS NOT NULL AND address != '' AND given || family != ''"
    ).distinct()
    spellings = materialized(
        normalized_df.selectExpr(
            "customer_id",
            "address",
            "array_join(sort_array(split(trim(given || ' ' || family), ' ')), ' ') AS name",
            "given != '' AND family != '' AS is_whole",
            "exists(split(IF(given = '', family, given), ' '), word -> contains(address, word)) AS is_in_address",
        )
    )
    counts_df = with_distinct_count(
        spellings, "address", "name", "names_on_address", source=spellings
    )
    counts_df = counts_df.withColumn("shares_address", _may_be_shared("address")).drop(
        "slice"
    )
    counts_df = with_distinct_count(
        counts_df, "name", "address", "addresses", source=spellings
    ).select("*", *_derive_match_columns())
    counts_df = counts_df.withColumn("shares_name", _may_be_shared("name", "digits"))
    result_df = (
        counts_df if keep_loners else counts_df.filter("shares_address OR shares_name")
    )
    name_share = (F.col("addresses") - 1) / (spellings.count() + UNSEEN_ACCOUNTS)
    result_df = materialized(
        result_df.select(
            *spellings.columns, "names_on_address", name_share.alias("name_share")
        )
    )
    return result_df.select("*", *_derive_match_columns())


def _may_be_shared(*keys: str) -> Column:
    """Check whether multiple accounts share these ``keys``. Assumed true for keys salted across slices."""
    window = Window.partitionBy(keys[0], "slice", *keys[1:])
    return F.isnotnull("slice") | (
        F.min("customer_id").over(window) < F.max("customer_id").over(window)
    )


def _derive_match_columns(prefix: str = "") -> list[Column]:
    """Derive a name's ``words`` and an address's ``digits``, which are cheaper to recompute than to shuffle."""
    digits = F.regexp_replace(f"{prefix}address", "[^0-9]+", "")
    return [F.split(f"{prefix}name", " ").alias("words"), digits.alias("digits")]


def _normalize_name(name: str) -> Column:
    return F.concat_ws(
        " ", F.regexp_extract_all(_fold_case_and_accents(name), F.lit(r"\p{L}+"), 0)
    )


def _fold_case_and_accents(name: str) -> Column:
    unaccented = F.translate(
        F.lower(name), "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values())
    )
    return F.when(F.octet_length(name) == F.length(name), F.lower(name)).otherwise(
        unaccented
    )
