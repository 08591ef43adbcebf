"""Fulfilment reports over the daily order-line snapshot.

The shared base is :func:`enrich_lines`: every snapshot line with its vendor's
owner address, the liquidation flag, the fulfilment mode and the payment type.
The reports filter it to marketplace lines and aggregate:

* :func:`backlog_summary`   yesterday's backlog movement (one row)
* :func:`backlog_ageing`    open backlog by status and age bucket, plus a total
* :func:`owner_rates`       shipped / cancelled / pending rates per owner and month
* :func:`top_vendors`       the vendor league table over four months
* :func:`report_freshness`  the newest snapshot date

and a set of operational views built on the same base (per vendor, per owner,
per month, per day).  Every function is a pure ``DataFrame -> DataFrame``
transformation; the ``*_job`` functions load the tables under a root folder and
apply them for one run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.expressions import (
    PENDING_AGEING_LABELS,
    age_days,
    as_date,
    classify_mode,
    format_currency,
    format_percent,
    is_cancelled,
    is_marketplace,
    is_pending_ageing,
    is_pending_summary,
    is_shipped,
    liquidation_flag,
    month_label,
    months_back,
    payment_type,
)
from kirana.operators.aggregates import (
    bucket_sums,
    pct,
    share_of_total,
    sum_or_zero,
    sum_when,
    sum_when_or_zero,
    top_k_per_group,
    top_k_ranked,
    whole_pct,
    with_total_row,
)
from kirana.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"
LINE_COLUMNS = (
    "line_id", "order_no", "sku", "order_date", "shipped_date", "cancellation_date",
    "report_date", "line_status", "b_gmv", "utm_source", "allocation_mode", "sku_type",
    "payment_mode", "allocated_vendor_code", "allocated_vendor_name",
)


# ---------------------------------------------------------------------------
# Run date and inputs
# ---------------------------------------------------------------------------

def run_date_of_snapshot(lines: DataFrame) -> dt.date | None:
    """The run date a snapshot was taken for: the day after its newest report date."""
    newest = lines.agg(F.max("report_date")).first()[0]
    return None if newest is None else newest + dt.timedelta(days=1)


def resolve_as_of(spark: SparkSession, root: str, as_of=None) -> dt.date:
    """``as_of`` as a date; by default the day after the snapshot's newest report date."""
    if as_of is not None:
        return as_of_date(as_of)
    found = run_date_of_snapshot(read_table(spark, root, "ff_lines").select("report_date"))
    if found is None:
        raise ValueError(f"no report_date in the snapshot under {root}; pass as_of")
    return found


def as_of_date(value) -> dt.date:
    return as_date(value)


def load_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "ff_lines"), read_table(spark, root, "dealer_master"),
            read_table(spark, root, "liquidation_skus"))


def owners_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spoc_owners")


# ---------------------------------------------------------------------------
# Shared base
# ---------------------------------------------------------------------------

def enrich_lines(lines: DataFrame, vendors: DataFrame, liquidation: DataFrame, as_of,
                 with_vendor_match: bool = False) -> DataFrame:
    """Attach owner address, liquidation flag, mode and payment type to every line.

    Left joins to the vendor master (on vendor code) and to yesterday's
    liquidation list (on SKU).  Repeated keys on the right multiply lines, as
    the reports always have; nothing is deduplicated.  The liquidation side is
    filtered to one report date before the join, so it stays small; whether a
    side is broadcast is left to AQE, which measures it at run time.
    """
    as_of = as_date(as_of)
    vend = vendors.select(F.col("vendor_code").alias("_vendor_code"), "ops_spoc_email")
    liq = (liquidation.where(F.col("report_date") == F.lit(as_of - dt.timedelta(days=1)))
           .select(F.col("sku").alias("_liq_sku")))
    joined = (lines.join(vend, lines["allocated_vendor_code"] == vend["_vendor_code"], "left")
              .join(liq, F.col("sku") == F.col("_liq_sku"), "left"))
    cols = [F.col(c) for c in lines.columns] + [
        F.col("ops_spoc_email"),
        liquidation_flag(F.col("_liq_sku")).alias("liquidation_flag"),
        classify_mode(F.col("utm_source"), F.col("sku_type"), F.col("allocation_mode")).alias("mode"),
        payment_type(F.col("payment_mode")).alias("payment_type"),
    ]
    if with_vendor_match:
        cols.append(F.col("_vendor_code").isNotNull().alias("vendor_matched"))
    return joined.select(*cols)


def marketplace(enriched: DataFrame) -> DataFrame:
    return enriched.where(is_marketplace(F.col("mode")))


def label_owners(df: DataFrame, owners: DataFrame, how: str = "inner") -> DataFrame:
    """Add the owner label ``spoc`` by owner address, ignoring case.

    ``inner`` keeps listed owners only, ``left`` leaves ``spoc`` NULL for the
    rest.  The owner list is a short table, so Spark's size check broadcasts it;
    were it ever large, the same join runs as a sort-merge join.
    """
    own = owners.select(F.lower("ops_spoc_email").alias("_owner_email"), "spoc")
    return df.join(own, F.lower(df["ops_spoc_email"]) == own["_owner_email"],
                   how).drop("_owner_email")


def _canonical_ageing_status(status: Column) -> Column:
    low = F.lower(status)
    expr = None
    for label in PENDING_AGEING_LABELS:
        expr = (F.when(low == label.lower(), F.lit(label)) if expr is None
                else expr.when(low == label.lower(), F.lit(label)))
    return expr


def _money(col: Column) -> Column:
    return col.cast(MONEY_SUM)


# ---------------------------------------------------------------------------
# The five reports
# ---------------------------------------------------------------------------

def backlog_summary(enriched: DataFrame, as_of) -> DataFrame:
    """Yesterday's backlog movement of marketplace lines; always one row.

    Sums are NULL when no line qualifies, so the implied opening balance is
    NULL on a day without, say, any cancellation.
    """
    return _backlog_movement(marketplace(enriched), as_of)


def backlog_summary_by_owner(enriched: DataFrame, owners: DataFrame, as_of) -> DataFrame:
    """Yesterday's backlog movement per owner label; lines without a listed owner share a NULL row.

    The same sums as :func:`backlog_summary`, grouped by owner, so each owner
    sees the movement of their own vendors.  An owner without a qualifying
    line in a column gets NULL there, as in the one-row summary.
    """
    return _backlog_movement(label_owners(marketplace(enriched), owners, how="left"), as_of, ["spoc"])


def _backlog_movement(lines: DataFrame, as_of, by: list[str] | None = None) -> DataFrame:
    as_of = as_date(as_of)
    by = by or []
    d1 = F.lit(as_of - dt.timedelta(days=1))
    gmv = F.col("b_gmv")
    aggs = [
        sum_when(F.col("order_date") == d1, gmv).alias("order_received_today"),
        sum_when(F.col("shipped_date") == d1, gmv).alias("shipped_today"),
        sum_when(F.col("cancellation_date") == d1, gmv).alias("cancelled_today"),
        sum_when((F.col("order_date") < F.lit(as_of)) & is_pending_summary(F.col("line_status")),
                 gmv).alias("total_pending"),
    ]
    sums = lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)
    balance = (F.col("total_pending") - F.col("order_received_today")
               + F.col("shipped_today") + F.col("cancelled_today"))
    return sums.select(
        *by, _money(balance).alias("total_pendency_till_yesterday"),
        *[_money(F.col(c)).alias(c) for c in
          ("order_received_today", "shipped_today", "cancelled_today", "total_pending")])


def backlog_ageing(enriched: DataFrame, as_of) -> DataFrame:
    """Open marketplace backlog by status and age bucket, with a ``Total`` row."""
    as_of = as_date(as_of)
    pending = (marketplace(enriched).where(is_pending_ageing(F.col("line_status")))
               .select(_canonical_ageing_status(F.col("line_status")).alias("status"),
                       age_days(as_of, F.col("order_date")).alias("age"), "b_gmv"))
    grouped = pending.groupBy("status").agg(
        *bucket_sums(F.col("age"), F.col("b_gmv")), F.sum("b_gmv").alias("total_pending"))
    out = with_total_row(grouped, "status")
    return out.select("status", *[_money(F.col(c)).alias(c) for c in out.columns if c != "status"])


def report_months(as_of) -> list[dt.date]:
    """The run month and the two before it (first days)."""
    as_of = as_date(as_of)
    return [months_back(as_of, n) for n in (0, 1, 2)]


def owner_rates(enriched: DataFrame, owners: DataFrame, as_of,
                true_cancelled_rate: bool = False) -> DataFrame:
    """Shipped, cancelled and pending rates per listed owner for three months.

    Months are matched by month number in any year.  For the two earlier
    months the "cancelled" rate is the unshipped share (booked - shipped), as
    the report has always printed it; ``true_cancelled_rate`` uses the
    cancelled value for every month instead.  Rates are whole percentages,
    NULL when the month has no booked value or a term is NULL.
    """
    months = report_months(as_of)
    labelled = label_owners(marketplace(enriched), owners)
    month_no = F.month("order_date")
    status = F.col("line_status")
    gmv = F.col("b_gmv")
    aggs = []
    for m in months:
        in_m = month_no == m.month
        tag = month_label(m)
        aggs += [sum_when(in_m, gmv).alias(f"b_{tag}"),
                 sum_when(in_m & is_shipped(status), gmv).alias(f"s_{tag}"),
                 sum_when(in_m & is_cancelled(status), gmv).alias(f"c_{tag}")]
    sums = labelled.groupBy("spoc").agg(*aggs)
    cols = [F.col("spoc")]
    for i, m in enumerate([months[0], months[2], months[1]]):
        tag = month_label(m)
        b, s, c = F.col(f"b_{tag}"), F.col(f"s_{tag}"), F.col(f"c_{tag}")
        first = i == 0
        cancelled = c if (first or true_cancelled_rate) else (b - s)
        cols += [whole_pct(s, b).alias(f"{tag}_shipped_rate"),
                 whole_pct(cancelled, b).alias(f"{tag}_cancelled_rate"),
                 whole_pct(b - s - c, b).alias(f"{tag}_pending_rate")]
    return sums.select(*cols)


def top_vendors(enriched: DataFrame, as_of, k: int = 50) -> DataFrame:
    """League table of the ``k`` vendors with most booked marketplace GMV.

    Vendors are grouped by name ignoring case (the smallest spelling is shown)
    over the run month and the three before it.  The ``k`` are chosen on the
    unrounded total, then numbered by the rounded total; ties go by name.
    """
    as_of = as_date(as_of)
    start = months_back(as_of, 3)
    end = months_back(as_of, -1) - dt.timedelta(days=1)
    months = report_months(as_of)
    lines = (marketplace(enriched)
             .where(F.col("allocated_vendor_name").isNotNull()
                    & F.col("order_date").between(F.lit(start), F.lit(end))))
    mstart = F.trunc("order_date", "month")
    gmv = F.col("b_gmv")
    shipped = is_shipped(F.col("line_status"))
    aggs = []
    for m in months:
        tag = month_label(m)
        aggs += [sum_when(mstart == F.lit(m), gmv).alias(f"_b_{tag}"),
                 sum_when((mstart == F.lit(m)) & shipped, gmv).alias(f"_s_{tag}")]
    aggs += [F.sum(gmv).alias("_total"), sum_when(shipped, gmv).alias("_total_s")]
    # Sum per exact spelling first (a hash aggregate over all lines), then fold the
    # few spellings of a vendor together; the string minimum only sees those rows.
    per_spelling = lines.groupBy(F.lower("allocated_vendor_name").alias("_name_key"),
                                 F.col("allocated_vendor_name")).agg(*aggs)
    sums = [c for c in per_spelling.columns if c.startswith("_") and c != "_name_key"]
    per_vendor = per_spelling.groupBy("_name_key").agg(
        F.min("allocated_vendor_name").alias("vendor_name"), *[F.sum(c).alias(c) for c in sums])

    def whole(c: Column) -> Column:
        return F.coalesce(F.round(c, 0).cast("bigint"), F.lit(0).cast("bigint"))

    cols = []
    for m in months:
        tag = month_label(m)
        b, s = F.col(f"_b_{tag}"), F.col(f"_s_{tag}")
        cols += [whole(b).alias(f"{tag}_booked_gmv"), whole(s).alias(f"{tag}_shipped_gmv"),
                 F.coalesce(whole_pct(s, b), F.lit(0).cast("bigint")).alias(f"ff_rate_{tag}")]
    shaped = per_vendor.select("vendor_name", "_total", *cols,
                               whole(F.col("_total")).alias("total_gmv"),
                               whole(F.col("_total_s")).alias("total_shipped_gmv"))
    ranked = top_k_ranked(
        shaped, [F.col("_total").desc_nulls_last(), F.col("vendor_name").asc()], k, "top_seller",
        rank_order=[F.col("total_gmv").desc(), F.col("vendor_name").asc()])
    return ranked.select(F.col("top_seller").cast("int"), "vendor_name", *[c for c in shaped.columns
                                                                          if c not in ("vendor_name", "_total")])


def report_freshness(lines: DataFrame) -> DataFrame:
    """Newest report date in the snapshot, over all rows; NULL if empty."""
    return lines.agg(F.max("report_date").alias("report_date"))


# ---------------------------------------------------------------------------
# Display versions for mail
# ---------------------------------------------------------------------------

def top_vendors_display(top: DataFrame) -> DataFrame:
    """Amounts as rupee text with digit groups, rates as percent text."""
    cols = []
    for c in top.columns:
        if c in ("top_seller", "vendor_name"):
            cols.append(F.col(c))
        elif c.startswith("ff_rate_"):
            cols.append(format_percent(F.col(c), grouping=True).alias(c))
        else:
            cols.append(format_currency(F.col(c)).alias(c))
    return top.select(*cols)


def amounts_display(report: DataFrame) -> DataFrame:
    """A report for the daily mail: money columns as rupee text, others unchanged."""
    return report.select(*[format_currency(F.col(c)).alias(c) if kind.startswith("decimal") else F.col(c)
                           for c, kind in report.dtypes])


def owner_rates_display(rates: DataFrame) -> DataFrame:
    """Rates as percent text; the first column grouped, the others plain."""
    rate_cols = [c for c in rates.columns if c != "spoc"]
    cols = [F.col("spoc")]
    for i, c in enumerate(rate_cols):
        cols.append(format_percent(F.col(c), grouping=(i == 0)).alias(c))
    return rates.select(*cols)


# ---------------------------------------------------------------------------
# Operational views on the same base
# ---------------------------------------------------------------------------

def owner_rates_by_month(enriched: DataFrame, owners: DataFrame) -> DataFrame:
    """Booked, shipped, cancelled GMV and true rates per owner and calendar month."""
    lines = label_owners(marketplace(enriched), owners).where(F.col("order_date").isNotNull())
    status, gmv = F.col("line_status"), F.col("b_gmv")
    sums = lines.groupBy("spoc", F.trunc("order_date", "month").alias("month")).agg(
        sum_or_zero(gmv).alias("booked_gmv"),
        sum_when_or_zero(is_shipped(status), gmv).alias("shipped_gmv"),
        sum_when_or_zero(is_cancelled(status), gmv).alias("cancelled_gmv"))
    b, s, c = F.col("booked_gmv"), F.col("shipped_gmv"), F.col("cancelled_gmv")
    return sums.select("spoc", "month", "booked_gmv", "shipped_gmv", "cancelled_gmv",
                       pct(s, b).alias("shipped_rate"), pct(c, b).alias("cancelled_rate"),
                       pct(b - s - c, b).alias("pending_rate"))


def vendor_monthly_fulfilment(enriched: DataFrame) -> DataFrame:
    """Booked, shipped, cancelled GMV and fulfilment rate per vendor code and month."""
    lines = marketplace(enriched).where(
        F.col("allocated_vendor_code").isNotNull() & F.col("order_date").isNotNull())
    status, gmv = F.col("line_status"), F.col("b_gmv")
    sums = lines.groupBy("allocated_vendor_code",
                         F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero(gmv).alias("booked_gmv"),
        sum_when_or_zero(is_shipped(status), gmv).alias("shipped_gmv"),
        sum_when_or_zero(is_cancelled(status), gmv).alias("cancelled_gmv"))
    return sums.withColumn("ff_rate", pct(F.col("shipped_gmv"), F.col("booked_gmv")))


def top_vendors_per_owner(enriched: DataFrame, owners: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The ``k`` vendors with most booked GMV in the last four months per owner."""
    as_of = as_date(as_of)
    lines = label_owners(marketplace(enriched), owners).where(
        F.col("allocated_vendor_code").isNotNull()
        & F.col("order_date").between(F.lit(months_back(as_of, 3)),
                                      F.lit(as_of - dt.timedelta(days=1))))
    per_vendor = lines.groupBy("spoc", "allocated_vendor_code").agg(
        sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))
    ranked = top_k_per_group(per_vendor, ["spoc"],
                             [F.col("booked_gmv").desc(), F.col("allocated_vendor_code").asc()],
                             k, "rank_in_owner")
    return ranked.select("spoc", F.col("rank_in_owner").cast("int"), "allocated_vendor_code",
                         "booked_gmv")


def _pending_ageing_lines(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    return (marketplace(enriched).where(is_pending_ageing(F.col("line_status")))
            .withColumn("age", age_days(as_of, F.col("order_date"))))


def backlog_by_vendor(enriched: DataFrame, as_of) -> DataFrame:
    """Open marketplace backlog per vendor code in the ageing buckets (0 when none)."""
    as_of = as_date(as_of)
    return _pending_ageing_lines(enriched, as_of).groupBy("allocated_vendor_code").agg(
        F.count(F.lit(1)).alias("pending_lines"),
        *bucket_sums(F.col("age"), F.col("b_gmv"), zero=True),
        sum_or_zero(F.col("b_gmv")).alias("total_pending"))


def ageing_by_owner(enriched: DataFrame, owners: DataFrame, as_of) -> DataFrame:
    """Backlog ageing per listed owner; lines without a listed owner share a NULL row."""
    as_of = as_date(as_of)
    lines = label_owners(_pending_ageing_lines(enriched, as_of), owners, how="left")
    out = lines.groupBy("spoc").agg(*bucket_sums(F.col("age"), F.col("b_gmv")),
                                    F.sum("b_gmv").alias("total_pending"))
    return out.select("spoc", *[_money(F.col(c)).alias(c) for c in out.columns if c != "spoc"])


def sla_breach_lines(enriched: DataFrame, owners: DataFrame, as_of, min_age: int = 12) -> DataFrame:
    """Every open marketplace line at least ``min_age`` days old, with its owner label."""
    as_of = as_date(as_of)
    lines = _pending_ageing_lines(enriched, as_of).where(F.col("age") >= min_age)
    return label_owners(lines, owners, how="left").select(
        "line_id", "order_no", "allocated_vendor_code", "allocated_vendor_name", "spoc",
        "line_status", "order_date", F.col("age").cast("int").alias("age_days"), "b_gmv")


def sla_breach_by_owner(enriched: DataFrame, owners: DataFrame, as_of, min_age: int = 12) -> DataFrame:
    """Per owner label: SLA-breaching open lines, their value, vendors and oldest age.

    The escalation summary of :func:`sla_breach_lines`; lines without a
    listed owner share the NULL row.
    """
    breaches = sla_breach_lines(enriched, owners, as_of, min_age)
    return breaches.groupBy("spoc").agg(
        F.count(F.lit(1)).alias("breach_lines"),
        sum_or_zero(F.col("b_gmv")).alias("breach_gmv"),
        F.countDistinct("allocated_vendor_code").alias("vendors"),
        F.max("age_days").alias("oldest_age_days"))


def liquidation_backlog(enriched: DataFrame, as_of) -> DataFrame:
    """Open backlog of SKUs on yesterday's liquidation list, per vendor code."""
    as_of = as_date(as_of)
    lines = enriched.where((F.col("liquidation_flag") == "True")
                           & is_pending_summary(F.col("line_status"))
                           & (F.col("order_date") < F.lit(as_of)))
    return lines.groupBy("allocated_vendor_code").agg(
        F.count(F.lit(1)).alias("pending_lines"),
        sum_or_zero(F.col("b_gmv")).alias("pending_gmv"),
        F.countDistinct("sku").alias("distinct_skus"))


def payment_mix_monthly(enriched: DataFrame) -> DataFrame:
    """Cash-on-delivery versus prepaid booked GMV per month and fulfilment mode."""
    lines = enriched.where(F.col("order_date").isNotNull())
    return lines.groupBy(F.trunc("order_date", "month").alias("month"), "mode", "payment_type").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))


def payment_outcomes_monthly(enriched: DataFrame) -> DataFrame:
    """Shipped and cancelled share of marketplace booked GMV per month, cash on delivery vs prepaid.

    Cash-on-delivery orders are the usual source of cancellations; this puts
    the two payment types side by side per calendar month of ordering.
    """
    lines = marketplace(enriched).where(F.col("order_date").isNotNull())
    status, gmv = F.col("line_status"), F.col("b_gmv")
    sums = lines.groupBy(F.trunc("order_date", "month").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero(gmv).alias("booked_gmv"),
        sum_when_or_zero(is_shipped(status), gmv).alias("shipped_gmv"),
        sum_when_or_zero(is_cancelled(status), gmv).alias("cancelled_gmv"))
    b = F.col("booked_gmv")
    return sums.select("month", "payment_type", "lines", "booked_gmv", "shipped_gmv", "cancelled_gmv",
                       pct(F.col("shipped_gmv"), b).alias("shipped_rate"),
                       pct(F.col("cancelled_gmv"), b).alias("cancelled_rate"))


def mode_mix_daily(enriched: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily lines and booked GMV per fulfilment mode over the last ``days`` days."""
    as_of = as_date(as_of)
    lines = enriched.where(F.col("order_date").between(
        F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of - dt.timedelta(days=1))))
    daily = lines.groupBy("order_date", "mode").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))
    return daily.withColumn("share_of_day", share_of_total(daily, "booked_gmv", ["order_date"]))


def owner_rates_trend(enriched: DataFrame, owners: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Month-over-month change of each listed owner's shipped and pending rates.

    Covers calendar months from ``months - 1`` months before the run month up
    to the run month.  Rates are the true percentages of
    :func:`owner_rates_by_month`; a change is the difference in percentage
    points to the owner's previous calendar month, NULL when that month has no
    kept lines or either rate is undefined.  The window runs over the monthly
    sums (at most ``months`` rows per owner), never over lines.
    """
    as_of = as_date(as_of)
    first = months_back(as_of, months - 1)
    in_window = enriched.where(F.col("order_date").between(F.lit(first), F.last_day(F.lit(as_of))))
    monthly = owner_rates_by_month(in_window, owners)
    by_owner = Window.partitionBy("spoc").orderBy("month")
    previous_is_adjacent = F.lag("month").over(by_owner) == F.add_months(F.col("month"), -1)

    def change(rate: str) -> Column:
        return F.when(previous_is_adjacent, F.col(rate) - F.lag(rate).over(by_owner))

    return monthly.select("spoc", "month", "booked_gmv", "shipped_rate", "pending_rate",
                          change("shipped_rate").alias("shipped_rate_change"),
                          change("pending_rate").alias("pending_rate_change"))


def owner_portfolio(enriched: DataFrame, owners: DataFrame, as_of) -> DataFrame:
    """Per listed owner: vendors, open backlog, four-month booked and shipped GMV."""
    as_of = as_date(as_of)
    lines = label_owners(marketplace(enriched), owners)
    in_window = F.col("order_date").between(F.lit(months_back(as_of, 3)),
                                            F.lit(as_of - dt.timedelta(days=1)))
    pending = is_pending_summary(F.col("line_status")) & (F.col("order_date") < F.lit(as_of))
    gmv = F.col("b_gmv")
    per_owner = lines.groupBy("spoc").agg(
        F.countDistinct("allocated_vendor_code").alias("vendors"),
        sum_when(pending, gmv).alias("pending_gmv"),
        sum_when(in_window, gmv).alias("booked_gmv"),
        sum_when(in_window & is_shipped(F.col("line_status")), gmv).alias("shipped_gmv"))
    zero = F.lit(0).cast(MONEY_SUM)
    return (owners.select("spoc").join(per_owner, "spoc", "left")
            .select("spoc", F.coalesce("vendors", F.lit(0).cast("bigint")).alias("vendors"),
                    *[F.coalesce(_money(F.col(c)), zero).alias(c)
                      for c in ("pending_gmv", "booked_gmv", "shipped_gmv")]))


def owner_coverage(enriched_with_match: DataFrame, owners: DataFrame) -> DataFrame:
    """Share of marketplace GMV by why the owner report can or cannot see it.

    Needs the base built with ``enrich_lines(..., with_vendor_match=True)``.
    """
    own = owners.select(F.lower("ops_spoc_email").alias("_owner_email"), F.lit(True).alias("_listed"))
    lines = marketplace(enriched_with_match)
    lines = lines.join(own, F.lower(lines["ops_spoc_email"]) == own["_owner_email"], "left")
    reason = (F.when(F.col("_listed"), F.lit("listed"))
              .when(F.col("allocated_vendor_code").isNull(), F.lit("no_vendor_code"))
              .when(~F.col("vendor_matched"), F.lit("vendor_not_in_master"))
              .when(F.col("ops_spoc_email").isNull(), F.lit("no_owner"))
              .otherwise(F.lit("unlisted_owner")))
    per_reason = lines.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))
    return per_reason.withColumn("share", share_of_total(per_reason, "booked_gmv"))


def pending_age_quantiles(enriched: DataFrame, as_of, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile age of open lines per vendor.

    ``percentile_approx`` keeps a bounded quantile summary per group, so even
    the vendor holding a large share of lines costs a fixed amount of memory.
    """
    as_of = as_date(as_of)
    lines = _pending_ageing_lines(enriched, as_of).where(F.col("order_date").isNotNull())
    return lines.groupBy("allocated_vendor_code").agg(
        F.count(F.lit(1)).alias("pending_lines"),
        F.percentile_approx(F.col("age"), 0.5, accuracy).cast("int").alias("p50_age_days"),
        F.percentile_approx(F.col("age"), 0.9, accuracy).cast("int").alias("p90_age_days"))


def backlog_flow_daily(enriched: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Marketplace GMV received, shipped and cancelled per day over the last ``days`` days.

    The daily history of the movement :func:`backlog_summary` reports for
    yesterday: a line is received on its order date, shipped on its shipped
    date and cancelled on its cancellation date.  Each line is turned into its
    (up to three) dated events by one generator and the events are summed per
    day, so the snapshot is read once; the date filter on the three columns
    reaches the Parquet scan.  Days without any event have no row.
    """
    as_of = as_date(as_of)
    first, last = F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of - dt.timedelta(days=1))
    kinds = (("received", "order_date"), ("shipped", "shipped_date"),
             ("cancelled", "cancellation_date"))
    lines = marketplace(enriched).where(
        F.col("order_date").between(first, last) | F.col("shipped_date").between(first, last)
        | F.col("cancellation_date").between(first, last))
    events = lines.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("day")) for kind, column in kinds
    ])).alias("e"), "b_gmv").where(F.col("e.day").between(first, last))
    kind, gmv = F.col("e.kind"), F.col("b_gmv")
    aggs = []
    for name, _ in kinds:
        aggs += [sum_when_or_zero(kind == name, gmv).alias(f"{name}_gmv"),
                 F.count(F.when(kind == name, 1)).alias(f"{name}_lines")]
    daily = events.groupBy(F.col("e.day").alias("day")).agg(*aggs)
    net = F.col("received_gmv") - F.col("shipped_gmv") - F.col("cancelled_gmv")
    return daily.select("day", "received_gmv", "shipped_gmv", "cancelled_gmv",
                        _money(net).alias("net_backlog_change"),
                        "received_lines", "shipped_lines", "cancelled_lines")


def ship_lead_time_by_vendor(enriched: DataFrame, as_of, sla_days: int = 11,
                             accuracy: int = 10000) -> DataFrame:
    """Days from order to shipment per vendor for lines ordered in the last four months.

    Shipped marketplace lines with both dates; a shipped date before the
    order date is counted as ``negative_lead_lines`` and left out of the
    quantiles (:func:`date_anomaly_lines` lists such lines).  Quantiles are
    ``percentile_approx`` summaries of bounded size, merged map-side, so a
    vendor holding a large share of lines costs no more memory than any other.
    """
    as_of = as_date(as_of)
    lines = marketplace(enriched).where(
        F.col("allocated_vendor_code").isNotNull() & F.col("shipped_date").isNotNull()
        & F.col("order_date").between(F.lit(months_back(as_of, 3)),
                                      F.lit(as_of - dt.timedelta(days=1))))
    lead = F.datediff(F.col("shipped_date"), F.col("order_date"))
    valid = F.when(lead >= 0, lead)
    return lines.groupBy("allocated_vendor_code").agg(
        F.count(valid).alias("shipped_lines"),
        F.count(F.when(lead < 0, 1)).alias("negative_lead_lines"),
        F.percentile_approx(valid, 0.5, accuracy).cast("int").alias("p50_lead_days"),
        F.percentile_approx(valid, 0.9, accuracy).cast("int").alias("p90_lead_days"),
        F.max(valid).alias("max_lead_days"),
        F.count(F.when(valid > sla_days, 1)).alias("lines_over_sla"))


def _open_lines(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines of the snapshot still open on the run date (the summary's pending statuses)."""
    return lines.where(is_pending_summary(F.col("line_status")) & (F.col("order_date") < F.lit(as_of)))


def liquidation_discount_exposure(lines: DataFrame, liquidation: DataFrame, as_of) -> DataFrame:
    """Open lines of SKUs on yesterday's liquidation list and the markdown they would cost, per vendor.

    The list is first reduced to one row per SKU (its deepest listed
    discount), so repeated list rows neither multiply lines nor hide a
    discount.  ``markdown_exposure`` is the booked value times the discount
    over lines with a known discount; lines whose SKU is listed without one
    are counted apart.
    """
    as_of = as_date(as_of)
    listed = (liquidation.where(F.col("report_date") == F.lit(as_of - dt.timedelta(days=1)))
              .groupBy("sku").agg(F.max("discount_pct").alias("discount_pct")))
    open_listed = _open_lines(lines, as_of).join(listed, "sku")
    gmv, discount = F.col("b_gmv"), F.col("discount_pct")
    return open_listed.groupBy("allocated_vendor_code").agg(
        F.count(F.lit(1)).alias("open_lines"),
        sum_or_zero(gmv).alias("open_gmv"),
        F.count(F.when(discount.isNull(), 1)).alias("lines_without_discount"),
        F.coalesce(F.sum(gmv.cast("double") * discount / 100.0), F.lit(0.0)).alias("markdown_exposure"),
        F.countDistinct("sku").alias("distinct_skus"))


def inactive_vendor_backlog(lines: DataFrame, vendors: DataFrame, as_of) -> DataFrame:
    """Open marketplace lines allocated to vendors the master marks inactive.

    A vendor code counts as inactive when any of its master rows says so; the
    master is reduced to one row per code before the join, so codes listed
    twice do not double the lines.  Mode is classified on the line itself.
    """
    as_of = as_date(as_of)
    per_code = vendors.groupBy("vendor_code").agg(
        F.bool_or(F.col("is_active") == F.lit(False)).alias("inactive"),
        F.min("vendor_city").alias("vendor_city"),
        F.min("onboarded_on").alias("onboarded_on"))
    inactive = per_code.where(F.col("inactive")).drop("inactive")
    mp = _open_lines(lines, as_of).where(is_marketplace(
        classify_mode(F.col("utm_source"), F.col("sku_type"), F.col("allocation_mode"))))
    joined = mp.join(inactive, mp["allocated_vendor_code"] == inactive["vendor_code"])
    return joined.groupBy("vendor_code", "vendor_city", "onboarded_on").agg(
        F.count(F.lit(1)).alias("open_lines"),
        sum_or_zero(F.col("b_gmv")).alias("open_gmv"),
        F.min("order_date").alias("oldest_order_date"))


def completed_years(since: Column, as_of: dt.date) -> Column:
    """Whole years from ``since`` to ``as_of`` (a birthday-style count)."""
    on = F.lit(as_of)
    before_anniversary = ((F.month(on) < F.month(since))
                          | ((F.month(on) == F.month(since)) & (F.dayofmonth(on) < F.dayofmonth(since))))
    return F.year(on) - F.year(since) - F.when(before_anniversary, 1).otherwise(0)


def vendor_tenure_fulfilment(lines: DataFrame, vendors: DataFrame, as_of) -> DataFrame:
    """Four-month marketplace fulfilment by vendor tenure in whole years since onboarding.

    Tells whether long-standing vendors ship and cancel differently from
    recent ones.  A code's onboarding date is the earliest of its master rows
    (the master is reduced to one row per code before the join, so codes
    listed twice do not double lines); lines of vendors missing from the
    master or without a date fall under a NULL tenure.
    """
    as_of = as_date(as_of)
    onboarded = vendors.groupBy("vendor_code").agg(F.min("onboarded_on").alias("onboarded_on"))
    mp = lines.where(
        F.col("order_date").between(F.lit(months_back(as_of, 3)), F.lit(as_of - dt.timedelta(days=1)))
        & is_marketplace(classify_mode(F.col("utm_source"), F.col("sku_type"), F.col("allocation_mode"))))
    joined = mp.join(onboarded, mp["allocated_vendor_code"] == onboarded["vendor_code"], "left")
    status, gmv = F.col("line_status"), F.col("b_gmv")
    sums = joined.groupBy(completed_years(F.col("onboarded_on"), as_of).alias("tenure_years")).agg(
        F.countDistinct("allocated_vendor_code").alias("vendors"),
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero(gmv).alias("booked_gmv"),
        sum_when_or_zero(is_shipped(status), gmv).alias("shipped_gmv"),
        sum_when_or_zero(is_cancelled(status), gmv).alias("cancelled_gmv"))
    b = F.col("booked_gmv")
    return sums.select("tenure_years", "vendors", "lines", "booked_gmv", "shipped_gmv",
                       "cancelled_gmv", pct(F.col("shipped_gmv"), b).alias("ff_rate"),
                       pct(F.col("cancelled_gmv"), b).alias("cancelled_rate"))


def partially_shipped_orders(lines: DataFrame, as_of) -> DataFrame:
    """Orders with at least one shipped line and at least one line still open on the run date.

    Each order line counts once even when the snapshot holds it twice: first
    one row per (order, line) keeps the copy with the newest report date,
    then the lines are summed per order.  Both steps aggregate partially
    before their shuffle, so a very large order is combined map-side instead
    of landing whole in one task.  Open means the backlog summary's pending
    statuses on a line ordered before the run date.
    """
    as_of = as_date(as_of)
    newest = F.max(F.struct("report_date", "line_status", "b_gmv", "allocated_vendor_code",
                            "order_date")).alias("_l")
    per_line = (lines.where(F.col("order_no").isNotNull() & F.col("line_id").isNotNull())
                .groupBy("order_no", "line_id").agg(newest)
                .select("order_no", "line_id", "_l.*"))
    status, gmv = F.col("line_status"), F.col("b_gmv")
    is_open = is_pending_summary(status) & (F.col("order_date") < F.lit(as_of))
    per_order = per_line.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_shipped(status), 1)).alias("shipped_lines"),
        F.count(F.when(is_open, 1)).alias("open_lines"),
        F.count(F.when(is_cancelled(status), 1)).alias("cancelled_lines"),
        sum_when_or_zero(is_shipped(status), gmv).alias("shipped_gmv"),
        sum_when_or_zero(is_open, gmv).alias("open_gmv"),
        F.countDistinct("allocated_vendor_code").alias("vendors"),
        F.min("order_date").alias("first_order_date"))
    return per_order.where((F.col("shipped_lines") > 0) & (F.col("open_lines") > 0))


def backlog_by_city(lines: DataFrame, vendors: DataFrame, as_of) -> DataFrame:
    """Open marketplace lines and value per vendor city, with the oldest open order.

    A code's city is the smallest listed for it (the master is reduced to one
    row per code before the join, so codes listed twice do not double lines);
    lines of codes missing from the master, or without a city, fall under a
    NULL city.
    """
    as_of = as_date(as_of)
    cities = vendors.groupBy("vendor_code").agg(F.min("vendor_city").alias("vendor_city"))
    mp = _open_lines(lines, as_of).where(is_marketplace(
        classify_mode(F.col("utm_source"), F.col("sku_type"), F.col("allocation_mode"))))
    joined = mp.join(cities, mp["allocated_vendor_code"] == cities["vendor_code"], "left")
    return joined.groupBy("vendor_city").agg(
        F.countDistinct("allocated_vendor_code").alias("vendors"),
        F.count(F.lit(1)).alias("open_lines"),
        sum_or_zero(F.col("b_gmv")).alias("open_gmv"),
        F.min("order_date").alias("oldest_order_date"))


def vendor_recency(lines: DataFrame, as_of, quiet_days: int = 30, lookback_days: int = 90) -> DataFrame:
    """Per vendor with marketplace orders in the window: how recently and how much it still sells.

    The window is the ``quiet_days`` days up to the day before the run date
    (recent) plus the ``lookback_days`` before them (earlier).  ``dormant``
    marks vendors with earlier orders but none recent, the ones to chase.
    One pass of partial aggregates per vendor code.
    """
    as_of = as_date(as_of)
    quiet_start = as_of - dt.timedelta(days=quiet_days)
    lookback_start = quiet_start - dt.timedelta(days=lookback_days)
    mp = lines.where(
        F.col("allocated_vendor_code").isNotNull()
        & F.col("order_date").between(F.lit(lookback_start), F.lit(as_of - dt.timedelta(days=1)))
        & is_marketplace(classify_mode(F.col("utm_source"), F.col("sku_type"), F.col("allocation_mode"))))
    recent = F.col("order_date") >= F.lit(quiet_start)
    per_vendor = mp.groupBy("allocated_vendor_code").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.when(recent, 1)).alias("recent_lines"),
        F.count(F.when(~recent, 1)).alias("earlier_lines"),
        sum_when_or_zero(recent, F.col("b_gmv")).alias("recent_booked_gmv"),
        sum_when_or_zero(~recent, F.col("b_gmv")).alias("earlier_booked_gmv"))
    return per_vendor.select(
        "allocated_vendor_code", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"),
        "recent_lines", "earlier_lines", "recent_booked_gmv", "earlier_booked_gmv",
        (F.col("recent_lines") == 0).alias("dormant"))


# ---------------------------------------------------------------------------
# Jobs: load the tables under ``root`` and run one report for one date
# ---------------------------------------------------------------------------

def enriched_from(spark: SparkSession, root: str, as_of, with_vendor_match: bool = False) -> DataFrame:
    lines, vendors, liquidation = load_inputs(spark, root)
    return enrich_lines(lines, vendors, liquidation, as_of, with_vendor_match)


def enrich_lines_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return enriched_from(spark, root, resolve_as_of(spark, root, as_of))


def backlog_summary_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return backlog_summary(enriched_from(spark, root, as_of), as_of)


def backlog_ageing_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return backlog_ageing(enriched_from(spark, root, as_of), as_of)


def owner_rates_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return owner_rates(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def top_vendors_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return top_vendors(enriched_from(spark, root, as_of), as_of)


def report_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return report_freshness(read_table(spark, root, "ff_lines"))


def top_vendors_display_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return top_vendors_display(top_vendors_job(spark, root, as_of))


def backlog_summary_display_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return amounts_display(backlog_summary_job(spark, root, as_of))


def backlog_ageing_display_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return amounts_display(backlog_ageing_job(spark, root, as_of))


def owner_rates_display_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return owner_rates_display(owner_rates_job(spark, root, as_of))


def owner_rates_by_month_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return owner_rates_by_month(enriched_from(spark, root, as_of), owners_of(spark, root))


def vendor_monthly_fulfilment_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return vendor_monthly_fulfilment(enriched_from(spark, root, as_of))


def top_vendors_per_owner_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return top_vendors_per_owner(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def backlog_by_vendor_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return backlog_by_vendor(enriched_from(spark, root, as_of), as_of)


def ageing_by_owner_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return ageing_by_owner(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def sla_breach_lines_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return sla_breach_lines(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def sla_breach_by_owner_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return sla_breach_by_owner(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def liquidation_backlog_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return liquidation_backlog(enriched_from(spark, root, as_of), as_of)


def payment_mix_monthly_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return payment_mix_monthly(enriched_from(spark, root, as_of))


def mode_mix_daily_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return mode_mix_daily(enriched_from(spark, root, as_of), as_of)


def owner_rates_trend_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return owner_rates_trend(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def owner_portfolio_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return owner_portfolio(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)


def owner_coverage_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return owner_coverage(enriched_from(spark, root, as_of, with_vendor_match=True),
                          owners_of(spark, root))


def pending_age_quantiles_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return pending_age_quantiles(enriched_from(spark, root, as_of), as_of)


def backlog_flow_daily_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return backlog_flow_daily(enriched_from(spark, root, as_of), as_of)


def ship_lead_time_by_vendor_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return ship_lead_time_by_vendor(enriched_from(spark, root, as_of), as_of)


def liquidation_discount_exposure_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return liquidation_discount_exposure(read_table(spark, root, "ff_lines"),
                                         read_table(spark, root, "liquidation_skus"), as_of)


def inactive_vendor_backlog_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return inactive_vendor_backlog(read_table(spark, root, "ff_lines"),
                                   read_table(spark, root, "dealer_master"), as_of)


def vendor_tenure_fulfilment_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return vendor_tenure_fulfilment(read_table(spark, root, "ff_lines"),
                                    read_table(spark, root, "dealer_master"), as_of)


def payment_outcomes_monthly_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return payment_outcomes_monthly(enriched_from(spark, root, as_of))


def partially_shipped_orders_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return partially_shipped_orders(read_table(spark, root, "ff_lines"), as_of)


def backlog_by_city_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return backlog_by_city(read_table(spark, root, "ff_lines"),
                           read_table(spark, root, "dealer_master"), as_of)


def vendor_recency_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return vendor_recency(read_table(spark, root, "ff_lines"), as_of)


def backlog_summary_by_owner_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return backlog_summary_by_owner(enriched_from(spark, root, as_of), owners_of(spark, root), as_of)
