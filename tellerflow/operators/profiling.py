"""Data-quality profiling of the raw extract (the bronze layer).

Each check is one aggregate over the extract. Raw values are grouped as they
are stored, so spelling variants and NULL show up as groups of their own;
event types are matched after trimming and ignoring case. Scalar checks share
one pass in ``profile_report``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import (
    ENROLLMENT,
    INTERACTION,
    MONEY,
    TRANSACTION,
    clean,
    event_kind,
    invalid_date,
    invalid_money,
    is_missing,
    trimmed,
    valid_date,
    valid_money,
    value_shape,
)
from tellerflow.operators.joins import possible_matches
from tellerflow.sources.extract import CLIENT_ATTRIBUTES, EXTRACT_COLUMNS

MONEY_COLUMNS = ("amount", "credit_limit", "loan_amount", "account_balance")
FORMAT_COLUMNS = (
    "client_number",
    "mobile_number",
    "date_of_birth",
    "signup_date",
    "event_date",
    "account_number",
    "amount",
)


def _of_kind(raw: DataFrame, kind: str) -> DataFrame:
    return raw.filter(event_kind("event_type") == F.lit(kind))


def _count() -> Column:
    return F.count(F.lit(1))


# ---- scalar measures, each a list of (name, aggregate) so one pass can hold them all


def _row_count_measures() -> list[tuple[str, Column]]:
    return [("total_rows", _count())]


def _distinct_client_measures() -> list[tuple[str, Column]]:
    return [("distinct_clients", F.count_distinct("client_number"))]


def _missing_key_measures() -> list[tuple[str, Column]]:
    return [("missing_client_numbers", F.count_if(is_missing("client_number")))]


def _missing_attribute_measures() -> list[tuple[str, Column]]:
    return [(f"missing_{c}", F.count_if(is_missing(c))) for c in CLIENT_ATTRIBUTES]


def _invalid_date_measures() -> list[tuple[str, Column]]:
    return [
        ("invalid_date_of_birth", F.count_if(invalid_date("date_of_birth"))),
        ("invalid_signup_date", F.count_if(invalid_date("signup_date"))),
        ("invalid_event_date", F.count_if(invalid_date("event_date"))),
    ]


def _before_signup_measures() -> list[tuple[str, Column]]:
    return [("events_before_signup", F.count_if(valid_date("event_date") < valid_date("signup_date")))]


def _invalid_money_measures() -> list[tuple[str, Column]]:
    return [(f"invalid_{c}", F.count_if(invalid_money(c))) for c in MONEY_COLUMNS]


def _one_row(raw: DataFrame, measures: list[tuple[str, Column]]) -> DataFrame:
    return raw.agg(*[agg.alias(name) for name, agg in measures])


def profile_row_count(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _row_count_measures())


def profile_distinct_clients(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _distinct_client_measures())


def profile_missing_keys(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _missing_key_measures())


def profile_missing_attributes(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _missing_attribute_measures())


def profile_invalid_dates(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _invalid_date_measures())


def profile_events_before_signup(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _before_signup_measures())


def profile_invalid_numbers(raw: DataFrame) -> DataFrame:
    return _one_row(raw, _invalid_money_measures())


def profile_date_ranges(raw: DataFrame) -> DataFrame:
    dob, signup, event = valid_date("date_of_birth"), valid_date("signup_date"), valid_date("event_date")
    return raw.agg(
        F.min(dob).alias("earliest_date_of_birth"),
        F.max(dob).alias("latest_date_of_birth"),
        F.min(signup).alias("earliest_signup_date"),
        F.max(signup).alias("latest_signup_date"),
        F.min(event).alias("earliest_event_date"),
        F.max(event).alias("latest_event_date"),
    )


# ---- frequency tables


def _frequency(df: DataFrame, columns: list[str], count_name: str) -> DataFrame:
    return df.groupBy(*columns).agg(_count().alias(count_name)).orderBy(F.desc(count_name), *columns)


def profile_event_types(raw: DataFrame) -> DataFrame:
    return _frequency(raw, ["event_type"], "row_count")


def profile_gender(raw: DataFrame) -> DataFrame:
    return _frequency(raw, ["gender"], "row_count")


def profile_province(raw: DataFrame) -> DataFrame:
    return raw.groupBy("province").agg(_count().alias("row_count")).orderBy("province")


def profile_enrollments(raw: DataFrame) -> DataFrame:
    return _frequency(_of_kind(raw, ENROLLMENT), ["product_type", "account_status"], "enrollment_count")


def profile_interactions(raw: DataFrame) -> DataFrame:
    return _frequency(
        _of_kind(raw, INTERACTION), ["channel", "interaction_type", "resolved_flag"], "interaction_count"
    )


def profile_transaction_channels(raw: DataFrame) -> DataFrame:
    return _frequency(_of_kind(raw, TRANSACTION), ["channel"], "transaction_count")


def profile_amount_signs(raw: DataFrame) -> DataFrame:
    amount = valid_money("amount")
    return (
        _of_kind(raw, TRANSACTION)
        .groupBy("transaction_type")
        .agg(
            _count().alias("transaction_count"),
            F.count_if(amount > 0).alias("positive_amounts"),
            F.count_if(amount < 0).alias("negative_amounts"),
            F.count_if(amount == 0).alias("zero_amounts"),
            F.min(amount).cast(MONEY).alias("minimum_amount"),
            F.max(amount).cast(MONEY).alias("maximum_amount"),
        )
        .orderBy("transaction_type")
    )


def profile_event_summary(raw: DataFrame) -> DataFrame:
    event = valid_date("event_date")
    return (
        raw.groupBy("event_type")
        .agg(
            _count().alias("total_rows"),
            F.count_distinct("client_number").alias("distinct_clients"),
            F.count_distinct("account_number").alias("distinct_accounts"),
            F.min(event).alias("first_event_date"),
            F.max(event).alias("last_event_date"),
        )
        .orderBy(F.desc("total_rows"))
    )


# ---- accounts: enrollments against transactions


def _enrolled_accounts(raw: DataFrame) -> DataFrame:
    return _of_kind(raw, ENROLLMENT).select(clean("account_number").alias("account_number")).filter(
        F.col("account_number").isNotNull()
    )


def profile_duplicate_accounts(raw: DataFrame) -> DataFrame:
    return (
        _enrolled_accounts(raw)
        .groupBy("account_number")
        .agg(_count().alias("enrollment_rows"))
        .filter(F.col("enrollment_rows") > 1)
        .orderBy(F.desc("enrollment_rows"), "account_number")
    )


def profile_orphan_accounts(raw: DataFrame) -> DataFrame:
    """Transaction accounts with no enrollment row; a missing account is an orphan too.

    Enrolled accounts are reduced to distinct keys before the anti-join, and
    transactions are counted per account first, so neither side of the join
    is larger than one row per account.
    """
    enrolled = _enrolled_accounts(raw).distinct()
    per_account = (
        _of_kind(raw, TRANSACTION)
        .groupBy(clean("account_number").alias("account_number"))
        .agg(_count().alias("transaction_count"))
    )
    return per_account.join(enrolled, "account_number", "left_anti").orderBy(
        F.desc("transaction_count"), "account_number"
    )


def profile_owner_mismatch(raw: DataFrame) -> DataFrame:
    """Distinct (account, transacting client, enrolled client) where both clients are present and differ.

    Blank account numbers are one account like any other; missing ones pair with nothing.

    Both sides are made distinct on the join columns before the join, so the
    join emits one row per distinct combination, not one per pair of rows.
    """
    tx = (
        _of_kind(raw, TRANSACTION)
        .select(
            trimmed("account_number").alias("_acct"),
            clean("client_number").alias("_tx_key"),
            F.col("account_number"),
            F.col("client_number").alias("transaction_client"),
        )
        .filter(F.col("_tx_key").isNotNull())
        .distinct()
    )
    en = (
        _of_kind(raw, ENROLLMENT)
        .select(
            trimmed("account_number").alias("_acct"),
            clean("client_number").alias("_en_key"),
            F.col("client_number").alias("enrollment_client"),
        )
        .filter(F.col("_en_key").isNotNull())
        .distinct()
    )
    return (
        tx.join(en, "_acct")
        .filter(F.col("_tx_key") != F.col("_en_key"))
        .select("account_number", "transaction_client", "enrollment_client")
        .distinct()
        .orderBy("account_number", "transaction_client", "enrollment_client")
    )


def profile_product_mismatch(raw: DataFrame) -> DataFrame:
    """Transactions whose product type disagrees with an enrollment of the same account.

    Counts pairs: each side is first counted per (account, raw product type),
    and the join multiplies the two counts, which equals the number of
    disagreeing row pairs without emitting them.
    """
    tx = (
        _of_kind(raw, TRANSACTION)
        .select(trimmed("account_number").alias("account_number"), F.col("product_type").alias("transaction_product"))
        .filter(~is_missing("transaction_product"))
        .groupBy("account_number", "transaction_product")
        .agg(_count().alias("_tx_rows"))
    )
    en = (
        _of_kind(raw, ENROLLMENT)
        .select(trimmed("account_number").alias("account_number"), F.col("product_type").alias("enrollment_product"))
        .filter(~is_missing("enrollment_product"))
        .groupBy("account_number", "enrollment_product")
        .agg(_count().alias("_en_rows"))
    )
    disagree = F.upper(trimmed("transaction_product")) != F.upper(trimmed("enrollment_product"))
    return (
        tx.join(en, "account_number")
        .filter(disagree)
        .select(
            "account_number",
            "transaction_product",
            "enrollment_product",
            (F.col("_tx_rows") * F.col("_en_rows")).alias("affected_transactions"),
        )
        .orderBy(F.desc("affected_transactions"), "account_number")
    )


# ---- clients


def _versions(c: str) -> Column:
    t = trimmed(c)
    if c in ("first_name", "last_name", "gender", "province", "city"):
        t = F.upper(t)
    elif c == "email":
        t = F.lower(t)
    return t


def profile_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Clients whose rows carry more than one version of an attribute.

    Rows are reduced to distinct client details before an unpivot makes nine of
    each, and no per-client set is ever held in memory.
    """
    keyed = raw.select(
        clean("client_number").alias("client_number"),
        *[_versions(c).alias(c) for c in CLIENT_ATTRIBUTES],
    ).filter(F.col("client_number").isNotNull()).distinct()
    long = keyed.unpivot("client_number", list(CLIENT_ATTRIBUTES), "attribute", "version").filter(
        F.col("version").isNotNull()
    )
    versions = (
        long.distinct()
        .groupBy("client_number", "attribute")
        .agg(_count().alias("versions"))
    )
    wide = versions.groupBy("client_number").pivot("attribute", list(CLIENT_ATTRIBUTES)).agg(F.first("versions"))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"{c}_versions") for c in CLIENT_ATTRIBUTES]
    out = wide.select("client_number", *cols)
    conflict = reduce(lambda a, b: a | b, [F.col(f"{c}_versions") > 1 for c in CLIENT_ATTRIBUTES])
    return out.filter(conflict).orderBy("client_number")


def profile_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows identical in all 23 columns (NULLs equal), with the size of each group.

    Rows are first counted by a hash. Only those whose hash may repeat are shuffled
    whole and compared.
    """
    hashed = F.xxhash64(*EXTRACT_COLUMNS)
    repeated = raw.groupBy(hashed.alias("_hash")).agg(_count().alias("_rows")).filter(F.col("_rows") > 1)
    return (
        possible_matches(raw, hashed, repeated.select("_hash"))
        .groupBy(*EXTRACT_COLUMNS)
        .agg(_count().alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .orderBy(F.desc("duplicate_count"), *EXTRACT_COLUMNS)
    )


def profile_formats(raw: DataFrame, columns: tuple[str, ...] = FORMAT_COLUMNS) -> DataFrame:
    """Counts of value shapes per column (digits to 9, capitals to A, small letters to a)."""
    long = raw.select(*[value_shape(c).alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "shape"
    )
    return (
        long.groupBy("column_name", "shape")
        .agg(_count().alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), "shape")
    )


def approx_distinct_clients(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct clients and accounts per event type."""
    return (
        raw.groupBy(event_kind("event_type").alias("event_type"))
        .agg(
            F.approx_count_distinct(clean("client_number"), rsd).alias("approx_clients"),
            F.approx_count_distinct(clean("account_number"), rsd).alias("approx_accounts"),
        )
        .orderBy("event_type")
    )


# ---- all scalar checks in one job


REPORT_MEASURES = (
    "total_rows",
    "distinct_clients",
    "missing_client_numbers",
    *(f"missing_{c}" for c in CLIENT_ATTRIBUTES),
    "invalid_date_of_birth",
    "invalid_signup_date",
    "invalid_event_date",
    "events_before_signup",
    *(f"invalid_{c}" for c in MONEY_COLUMNS),
    "duplicate_row_groups",
    "orphan_accounts",
    "duplicate_accounts",
)


def profile_report(raw: DataFrame) -> DataFrame:
    """All scalar profiling measures as (measure, value) rows.

    The row-level measures share one scan and one aggregate; the three
    group-level counts reuse the list-style checks.
    """
    measures = (
        _row_count_measures()
        + _distinct_client_measures()
        + _missing_key_measures()
        + _missing_attribute_measures()
        + _invalid_date_measures()
        + _before_signup_measures()
        + _invalid_money_measures()
    )
    wide = _one_row(raw, measures).select(*[F.col(n).cast("long").alias(n) for n, _ in measures])
    scalars = wide.unpivot([], [n for n, _ in measures], "measure", "value")
    groups = [
        ("duplicate_row_groups", profile_duplicate_rows(raw)),
        ("orphan_accounts", profile_orphan_accounts(raw)),
        ("duplicate_accounts", profile_duplicate_accounts(raw)),
    ]
    parts = [scalars] + [
        df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(name).alias("measure"), "value")
        for name, df in groups
    ]
    return reduce(DataFrame.unionByName, parts)
