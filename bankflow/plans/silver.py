"""Silver: typed, repaired, deduplicated and annotated customers, accounts and transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import codes, dates, money, text
from bankflow.operators.dedupe import keep_greatest
from bankflow.operators.membership import WORDS, marked
from bankflow.operators.ranking import repeat_rows
from bankflow.operators.rules import Rule, RuleSet
from bankflow.session import stored
from bankflow.sources.transactions import parse_identity, parse_lines


# ---------------------------------------------------------------- customers

def latest_customers(cust_feed: DataFrame, keep_empty_key: bool = False) -> DataFrame:
    """One raw row per trimmed customer key, from the latest delivery.

    Ties within a delivery go to the row that is greatest column by column in
    feed order (nulls lowest), so the survivor never depends on partitioning.
    Rows whose key is empty after trimming are left out unless ``keep_empty_key``.
    """
    key = F.trim("customer_id")
    df = cust_feed.withColumn("__key", key)
    df = df.filter(F.col("__key").isNotNull() if keep_empty_key else F.col("__key") != "")
    return keep_greatest(df, "__key", ["source_file", *K.CUSTOMER_FIELDS])


def clean_customers(cust_feed: DataFrame, run_ts: dt.datetime, date_forms=None) -> DataFrame:
    """Typed customers, one per key: codes standardised, province canonical, dob and risk parsed."""
    w = latest_customers(cust_feed)
    return w.select(
        F.col("__key").alias("customer_id"),
        F.trim("id_number").alias("id_number"),
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        dates.parse_date(F.col("dob"), date_forms).alias("dob"),
        text.normalize_code(F.col("gender")).alias("gender"),
        codes.province(F.col("province")).alias("province"),
        text.normalize_code(F.col("income_band")).alias("income_band"),
        text.normalize_code(F.col("segment")).alias("segment"),
        money.integer_from_text(F.col("risk_score")).alias("risk_score"),
        text.normalize_code(F.col("kyc_status")).alias("kyc_status"),
        F.trim("product_flags").alias("product_flags"),
        dates.timestamp_literal(run_ts).alias("ingestion_timestamp"),
    )


# ---------------------------------------------------------------- accounts

def latest_accounts(acct_feed: DataFrame, keep_empty_key: bool = False) -> DataFrame:
    """One raw row per trimmed account key, from the latest delivery (ties as for customers)."""
    df = acct_feed.withColumn("__key", F.trim("account_id"))
    df = df.filter(F.col("__key").isNotNull() if keep_empty_key else F.col("__key") != "")
    return keep_greatest(df, "__key", ["source_file", *K.ACCOUNT_FIELDS])


def clean_accounts(acct_feed: DataFrame, run_ts: dt.datetime, date_forms=None, activity_forms=None) -> DataFrame:
    """Typed accounts, one per key: codes standardised, dates and money parsed, phone compacted."""
    w = latest_accounts(acct_feed)
    return w.select(
        F.col("__key").alias("account_id"),
        F.trim("customer_ref").alias("customer_ref"),
        text.normalize_code(F.col("account_type")).alias("account_type"),
        text.normalize_code(F.col("account_status")).alias("account_status"),
        dates.parse_date(F.col("open_date"), date_forms).alias("open_date"),
        text.normalize_code(F.col("product_tier")).alias("product_tier"),
        text.strip_whitespace(F.col("mobile_number")).alias("mobile_number"),
        text.normalize_code(F.col("digital_channel")).alias("digital_channel"),
        money.money_from_text(F.col("credit_limit")).alias("credit_limit"),
        money.money_from_text(F.col("current_balance")).alias("current_balance"),
        dates.parse_date(F.col("last_activity_date"), activity_forms).alias("last_activity_date"),
        dates.timestamp_literal(run_ts).alias("ingestion_timestamp"),
    )


def account_customer_link(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, account_id) of every clean account whose owner is a clean customer."""
    owners = customers.select(F.col("customer_id").alias("customer_ref"))
    linked = accounts.select("account_id", "customer_ref").join(owners, "customer_ref", "left_semi")
    return linked.select(F.col("customer_ref").alias("customer_id"), "account_id")


# ---------------------------------------------------------------- transactions

def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse verbatim repeats to (source_file, line, copies).

    A partial aggregate runs before the shuffle, so a line repeated millions of
    times costs one row per map task, and each distinct line is parsed once.
    """
    return lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("copies"))


def date_formats(rules: RuleSet | None = None) -> tuple[str, ...] | None:
    """The transaction date formats that the rules accept; null for all known ones."""
    rule = rules.first(K.TRANSACTIONS, "DATE_FORMAT", "transaction_date") if rules else None
    return rule.param_list("formats") if rule else None


def repaired_currency(rules: RuleSet | None = None) -> Column:
    """The currency of a parsed line as the rules repair it; null if they can't."""
    rule = rules.first(K.TRANSACTIONS, "CURRENCY_VARIANT", "currency") if rules else None
    aliases = (rule.param_list("aliases") if rule else None) or K.CURRENCY_ALIASES
    target = (rule.params.get("target") if rule else None) or K.CURRENCY
    return codes.currency(F.col("currency_raw"), aliases, target)


def typed_transactions(parsed: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Add the repaired, typed values to parsed lines (the raw fields stay)."""
    tok = F.col("amount_token")
    date = dates.parse_date(F.col("date_raw"), date_formats(rules))
    return parsed.select(
        "*",
        text.trimmed_key(F.col("transaction_id")).alias("tid"),
        F.trim("account_id").alias("acct"),
        date.alias("txn_date"),
        dates.date_form(F.col("date_raw")).alias("date_form"),
        dates.combine_timestamp(date, F.col("transaction_time")).alias("txn_ts"),
        money.money_from_token(tok).alias("amount"),
        money.token_is_string(tok).alias("amount_quoted"),
        money.token_present(tok).alias("amount_present"),
        money.token_text(tok).alias("amount_text"),
        text.normalize_code(F.col("transaction_type")).alias("type_code"),
        text.normalize_code(F.col("channel")).alias("channel_code"),
        text.normalize_code(F.col("merchant_category")).alias("category_code"),
        repaired_currency(rules).alias("currency"),
        codes.province(F.col("location_province")).alias("province"),
        codes.latitude(F.col("location_coordinates")).alias("latitude"),
        codes.longitude(F.col("location_coordinates")).alias("longitude"),
    )


def has_id() -> Column:
    """Whether a typed line states a transaction id, so that it can be a copy of another line."""
    return F.col("tid").isNotNull() & ~F.col("malformed")


def copy_group() -> Column:
    """What the copies of a transaction share: its id.  A line without one is only a copy of the same text."""
    return F.when(has_id(), F.concat(F.lit("i:"), F.col("tid"))).otherwise(
        F.concat(F.lit("l:"), F.col("source_file"), F.lit("\n"), F.col("line")))


def keyed_lines(lines: DataFrame, rules: RuleSet | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with what their copies share (``copy_key``), their time and their account; see :func:`copy_group`."""
    time = dates.combine_timestamp(dates.parse_date(F.col("date_raw"), date_formats(rules)), F.col("transaction_time"))
    keyed = parse_identity(lines, keep).withColumn("tid", text.trimmed_key(F.col("transaction_id")))
    return keyed.select("source_file", "line", *keep, copy_group().alias("copy_key"), time.alias("time"), F.trim("account_id").alias("acct"))


def _with_id(rank: Column) -> Column:
    """The rank of a keyed line; null without an id."""
    return F.when(F.col("copy_key").startswith("i:"), rank)


def first_copies(lines: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Only the survivor of every transaction id (see :func:`rank_copies`), and each distinct line without an id.

    ``copies`` counts all lines of the id.  The aggregate combines before the shuffle, so an
    id that is delivered again and again sends one row per task.
    """
    order = F.struct(F.col("time").isNull(), "time", F.col("source_file"), F.col("line"), F.col("acct"))
    first = keyed_lines(lines, rules).groupBy("copy_key").agg(F.min(order).alias("__first"), F.count(F.lit(1)).alias("copies"))
    return first.select("__first.source_file", "__first.line", "__first.acct", "copies", _with_id(F.lit(1)).alias("copy_rank"))


def rank_copies(distinct: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Rank the distinct lines of each transaction id; rank 1 holds the survivor.

    Survivor: earliest timestamp (nulls last), then smallest source_file, then
    smallest line text.  Lines without an id, and malformed lines, get no rank;
    they are partitioned by their own text so they never gather in one task.
    """
    w = Window.partitionBy("copy_key").orderBy(F.col("time").asc_nulls_last(), F.col("source_file").asc(), F.col("line").asc())
    ranked = keyed_lines(distinct, rules, keep=("copies",)).withColumn("copy_rank", F.row_number().over(w))
    return ranked.select("source_file", "line", "acct", "time", "copies", _with_id(F.col("copy_rank")).alias("copy_rank"))


def rank_where_read(lines: DataFrame, known: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """The lines as :func:`rank_copies` returns them, with ``orphan``: whether they name an account that is not ``known``.

    A line whose id is on no other line, and whose account is known, is settled where it is
    read.  Two small stored tables tell which lines are not, and only those are sent between tasks.
    """
    spark = lines.sparkSession
    keyed = keyed_lines(lines, rules).withColumn("copy_hash", F.xxhash64("copy_key"))
    repeated = stored(spark, keyed.groupBy("copy_hash").count().filter("count > 1").select("copy_hash"), "repeated-ids")
    named = keyed.filter(F.col("acct") != "").select("acct").distinct()
    unknown = stored(spark, named.join(known.select(F.col("account_id").alias("acct")), "acct", "left_anti"), "unknown-accounts")

    # Repeated ids grow with the feed; more bits than usual keep other lines from being taken for copies.
    rows = marked(keyed, repeated, "copy_hash", words=4 * WORDS).withColumnRenamed("likely", "__repeated")
    rows = marked(rows, unknown, "acct").withColumn("likely", F.col("likely") | F.col("__repeated"))
    settled = rows.filter("NOT likely").select(
        "source_file", "line", "acct", "time", F.lit(1).cast("long").alias("copies"), _with_id(F.lit(1)).alias("copy_rank"), F.lit(False).alias("orphan"))
    ranked = rank_copies(distinct_lines(rows.filter("likely")), rules)
    looked_up = ranked.join(unknown.withColumnRenamed("acct", "__unknown"), F.col("acct") == F.col("__unknown"), "left")
    return settled.unionByName(looked_up.withColumn("orphan", F.col("__unknown").isNotNull()).drop("__unknown"))


def parse_ranked(lines: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Ranked lines parsed in full and typed.

    Lines are ranked, and meet their accounts, before this: what is sorted and sent between
    tasks is then the line alone and not also every field of it.
    """
    keep = tuple(c for c in lines.columns if c not in ("source_file", "line", "acct", "time"))
    return typed_transactions(parse_lines(lines, keep=keep), rules).drop("amount_token", "subcategory_token")


# ---------------------------------------------------------------- rule checks

def missing_field(field: str) -> Column:
    """A mandatory transaction field that is null, absent or blank."""
    if field == "amount":
        return ~F.col("amount_present") | F.coalesce(F.trim("amount_text") == "", F.lit(False))
    raw = {"transaction_date": "date_raw", "currency": "currency_raw"}.get(field, field)
    return text.is_blank(F.col(raw))


def _check(rule: Rule) -> tuple[Column, Column]:
    """(issue found, value cannot be repaired) for one transaction rule on a typed line."""
    kind = rule.check_kind.lower()
    no = F.lit(False)
    if rule.issue_code == "NULL_REQUIRED" or kind.startswith("not null"):
        found = no
        for f in rule.fields:
            found = found | missing_field(f)
        return found, no
    if kind.startswith("references"):
        return F.coalesce(F.col("orphan"), no), no
    if kind.startswith("numeric"):
        bad = F.col("amount_present") & F.col("amount").isNull()
        return F.col("amount_quoted") | bad, bad
    if kind.startswith("domain"):
        allowed = rule.param_list("allowed") or ()
        standard = {"transaction_type": "type_code", "channel": "channel_code", "merchant_category": "category_code"}
        found = no
        for f in rule.fields:
            found = found | F.coalesce(~F.col(standard.get(f, f)).isin(list(allowed)), no)
        return found, no
    if kind.startswith("iso"):
        form = F.col("date_form")
        return F.coalesce(form != dates.ISO, no), F.coalesce(form == dates.INVALID, no) | (
            F.col("date_raw").isNotNull() & (form != dates.INVALID) & F.col("txn_date").isNull()
        )
    if kind.startswith("equals"):
        target = rule.params.get("target") or K.CURRENCY
        found = codes.currency_variant(F.col("currency_raw"), target)
        return found, found & F.col("currency").isNull()
    raise ValueError(f"unknown check kind {rule.check_kind!r} in rule {rule.rule_id}")


def annotate_transactions(ranked_with_orphans: DataFrame, rules: RuleSet) -> DataFrame:
    """Issues, keep/exclude decision, reason and flag of every distinct line.

    Each distinct line stands for ``copies`` raw lines.  ``unique_copies`` of them
    are not redeliveries (the survivor, or lines with no id) and ``dup_copies``
    are redelivered copies; both groups get their own issues, decision and flag:
    ``issues``/``kept``/``reason``/``dq_flag`` and ``dup_issues``/``dup_kept``/
    ``dup_reason``/``dup_flag``.  Malformed lines are excluded as MALFORMED_RECORD.
    """
    found: dict[str, Column] = {}
    excl: dict[str, Column] = {}
    dup_rules = [r for r in rules.select(K.TRANSACTIONS) if r.issue_code == "DUPLICATE_DEDUPED"]
    for rule in rules.select(K.TRANSACTIONS):
        if rule.issue_code == "DUPLICATE_DEDUPED":
            continue
        f, unrepairable = _check(rule)
        e = (f & F.lit(rule.excludes)) | unrepairable
        found[rule.issue_code] = (found[rule.issue_code] | f) if rule.issue_code in found else f
        excl[rule.issue_code] = (excl[rule.issue_code] | e) if rule.issue_code in excl else e

    def decide(is_dup: bool):
        fs, es = dict(found), dict(excl)
        if is_dup and dup_rules:
            fs["DUPLICATE_DEDUPED"] = F.lit(True)
            es["DUPLICATE_DEDUPED"] = F.lit(any(r.excludes for r in dup_rules))
        order = [c for c in K.ISSUE_ORDER if c in fs] + sorted(c for c in fs if c not in K.ISSUE_ORDER)
        issues = F.array_compact(F.array(*[F.when(fs[c], F.lit(c)) for c in order])) if order else F.array().cast("array<string>")
        reason = F.coalesce(*[F.when(es[c], F.lit(c)) for c in order], F.lit(None).cast("string")) if order else F.lit(None).cast("string")
        mal = F.col("malformed")
        issues = F.when(mal, F.array().cast("array<string>")).otherwise(issues)
        reason = F.when(mal, F.lit("MALFORMED_RECORD")).otherwise(reason)
        kept = reason.isNull()
        flag = F.when(kept, F.get(issues, 0))
        return issues, kept, reason, flag

    unique = F.when(F.col("copy_rank").isNull(), F.col("copies")).when(F.col("copy_rank") == 1, F.lit(1)).otherwise(F.lit(0))
    if not dup_rules:
        unique = F.col("copies")
    df = ranked_with_orphans.withColumn("unique_copies", unique.cast("long"))
    df = df.withColumn("dup_copies", F.col("copies") - F.col("unique_copies"))
    i, k, r, f = decide(False)
    di, dk, dr, dfl = decide(True)
    return df.select(
        "*",
        i.alias("issues"), k.alias("kept"), r.alias("reason"), f.alias("dq_flag"),
        di.alias("dup_issues"), dk.alias("dup_kept"), dr.alias("dup_reason"), dfl.alias("dup_flag"),
    )


#: Fields of an annotated line that its decision was made from and that nothing reads afterwards.
_DECIDED_FROM = ("account_id", "transaction_time", "transaction_type", "merchant_category", "channel", "location_province",
                 "location_coordinates", "amount_text")


def without_raw_text(annotated: DataFrame) -> DataFrame:
    """Annotated lines to keep beside the raw layer: the text and raw id only of lines with an excluded copy."""
    excluded = (~F.col("kept") & (F.col("unique_copies") > 0)) | (~F.col("dup_kept") & (F.col("dup_copies") > 0))
    return annotated.drop(*_DECIDED_FROM).withColumns({c: F.when(excluded, F.col(c)) for c in ("line", "transaction_id")})


def line_decisions(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct line and decision, with the number ``n`` of raw lines that it stands for.

    The decision columns come out as ``issues``, ``kept``, ``reason`` and
    ``dq_flag``; ``columns`` are carried unchanged.
    """
    def variant(prefix: str, count: str) -> Column:
        p = prefix
        return F.struct(
            F.col(count).alias("n"),
            F.col(f"{p}issues").alias("issues"),
            F.col(f"{p}kept").alias("kept"),
            F.col(f"{p}reason").alias("reason"),
            F.col(f"{p}flag" if p else "dq_flag").alias("dq_flag"),
        )

    both = F.filter(F.array(variant("", "unique_copies"), variant("dup_", "dup_copies")), lambda v: v["n"] > 0)
    df = annotated.select(*columns, F.explode(both).alias("__v"))
    return df.select(*columns, "__v.*")


def expand_lines(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`line_decisions` with one row per raw line."""
    return repeat_rows(line_decisions(annotated, columns), "n").drop("n")
