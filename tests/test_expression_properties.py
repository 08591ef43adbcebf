"""Property tests: the column helpers against plain Python statements of the same rules.

Each generated example is a batch of rows evaluated in one Spark job, so the
properties cover many odd values (case and space variants, NULLs, signs,
unicode) without one job per value.
"""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kirana.functions import expressions as x

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _case_variants(words):
    """A word in random letter case, sometimes with a trailing space."""
    return st.sampled_from(words).flatmap(lambda w: st.tuples(
        st.lists(st.booleans(), min_size=len(w), max_size=len(w)), st.booleans()).map(
        lambda t: "".join(c.upper() if up else c.lower() for c, up in zip(w, t[0]))
        + (" " if t[1] else "")))


def _texts(words):
    return st.one_of(st.none(), _case_variants(words),
                     st.text(alphabet="abcdeMPJIT -/", max_size=12))


def _evaluate(spark, rows, schema, *exprs):
    df = spark.createDataFrame(rows, schema)
    return df.select(*[e(df) for e in exprs]).collect()


# --- fulfilment mode -------------------------------------------------------

def _mode(source, sku_type, allocation):
    low = [None if v is None else v.lower() for v in (source, sku_type, allocation)]
    src, st_, am = low
    if src == "dealer" and am == "mp":
        return "MarketPlace SKU -Dealer"
    if src == "dealer" and st_ == "marketplace sku" and am == "jit":
        return "JIT/OEM -Dealer"
    if src == "dealer":
        return None if sku_type is None else sku_type + " -Dealer"
    if am == "none" or allocation is None:
        return sku_type
    if st_ == "marketplace sku" and am == "jit":
        return "JIT/OEM"
    if st_ in ("planned inventory sku", "private label sku") and am == "mp":
        return "MarketPlace SKU"
    return sku_type


MODE_ROWS = st.lists(st.tuples(
    _texts(["dealer", "web", "app"]),
    _texts(["marketplace sku", "planned inventory sku", "private label sku", "jit sku"]),
    _texts(["mp", "jit", "none"])), min_size=1, max_size=300)


@SETTINGS
@given(rows=MODE_ROWS)
def test_classify_mode_follows_the_first_matching_rule(spark, rows):
    got = _evaluate(spark, rows, "s string, t string, a string",
                    lambda d: x.classify_mode(d.s, d.t, d.a))
    assert [r[0] for r in got] == [_mode(*r) for r in rows]


# --- line status classes -----------------------------------------------------

STATUS_ROWS = st.lists(st.tuples(_texts(
    ["awaiting procurement", "packed", "confirmed", "allocated", "picked", "shipped",
     "delivered", "ready to dispatch", "dispatched", "rto", "returned", "cancelled",
     "partially shipped"])), min_size=1, max_size=300)


@SETTINGS
@given(rows=STATUS_ROWS)
def test_status_classes_match_their_word_rules(spark, rows):
    got = _evaluate(spark, rows, "s string",
                    lambda d: x.is_shipped(d.s), lambda d: x.is_cancelled(d.s),
                    lambda d: x.is_pending_summary(d.s), lambda d: x.is_pending_ageing(d.s))
    for (status,), (shipped, cancelled, pending, ageing) in zip(rows, got):
        low = None if status is None else status.lower()
        assert shipped == (low is not None and (low.startswith("dispatch") or any(
            w in low for w in ("ship", "pick", "deliver", "rto", "return"))))
        assert cancelled == (low == "cancelled")
        assert pending == (low in ("awaiting procurement", "packed", "confirmed", "allocated", "picked"))
        assert ageing == (low in ("awaiting procurement", "packed", "confirmed"))


# --- integer reading ---------------------------------------------------------

INTEGER_TEXTS = st.lists(st.tuples(st.one_of(
    st.none(),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str),
    st.integers(min_value=0, max_value=10 ** 9).map(lambda n: "00" + str(n)),
    st.integers(min_value=0, max_value=10 ** 9).map(lambda n: "+" + str(n)),
    st.integers(min_value=0, max_value=10 ** 9).map(lambda n: str(n) + "\n"),
    st.text(alphabet="0123456789 .-+xX\n\t", max_size=10),
)), min_size=1, max_size=300)


def _read(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


@SETTINGS
@given(rows=INTEGER_TEXTS)
def test_read_integer_accepts_only_signed_digit_runs(spark, rows):
    got = _evaluate(spark, rows, "s string", lambda d: x.read_integer(d.s))
    assert [r[0] for r in got] == [_read(t) for (t,) in rows]


# --- money and percent text --------------------------------------------------

@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-10 ** 12, 10 ** 12))),
                     min_size=1, max_size=300))
def test_currency_and_percent_text(spark, rows):
    got = _evaluate(spark, rows, "v bigint",
                    lambda d: x.format_currency(d.v), lambda d: x.format_percent(d.v),
                    lambda d: x.format_percent(d.v, grouping=False))
    for (v,), (money, grouped, plain) in zip(rows, got):
        if v is None:
            assert (money, grouped, plain) == (None, None, None)
        else:
            assert money == f"₹{v:,}"
            assert grouped == f"{v:,}%"
            assert plain == f"{v}%"


# --- clamped values, tags and flags ------------------------------------------

@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(
    st.none(), st.just(float("nan")), st.floats(-1e12, 1e12, allow_nan=False))),
    min_size=1, max_size=300))
def test_clamp_value(spark, rows):
    got = _evaluate(spark, rows, "v double", lambda d: x.clamp_value(d.v))
    for (v,), (c,) in zip(rows, got):
        if v is None or math.isnan(v):
            assert c is None
        else:
            assert c == (1 if v <= 1 else math.floor(v))


@SETTINGS
@given(rows=st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=8)),
    st.one_of(st.none(), st.sampled_from(["YES", "yes", "Yes", "NO", "YES ", ""]))),
    min_size=1, max_size=300))
def test_short_tags_and_yes_flags(spark, rows):
    got = _evaluate(spark, rows, "t string, y string",
                    lambda d: x.scrub_short_tag(d.t), lambda d: x.yes_flag(d.y))
    for (tag, yes), (scrubbed, flag) in zip(rows, got):
        assert scrubbed == (tag if tag is not None and len(tag) >= 4 else "unknown")
        assert flag == (yes == "YES")


# --- chat times -----------------------------------------------------------------

@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=4_102_444_800_000).map(str),
    st.integers(min_value=0, max_value=4_102_444_800_000).map(lambda n: str(n) + "\n"),
    st.integers(min_value=0, max_value=10 ** 6).map(lambda n: " " + str(n)),
    st.text(alphabet="0123456789.-e ", max_size=14),
)), min_size=1, max_size=300))
def test_epoch_ms_and_its_utc_day(spark, rows):
    got = _evaluate(spark, rows, "s string", lambda d: x.epoch_ms(d.s),
                    lambda d: x.utc_day_of_epoch_ms(x.epoch_ms(d.s)))
    for (text,), (ms, day) in zip(rows, got):
        want = int(text) if text is not None and re.fullmatch(r"[0-9]+", text) and int(text) < 2 ** 63 else None
        assert ms == want
        assert day == (None if want is None else
                       (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=want)).date())


# --- timestamps, whole years, ageing buckets ------------------------------------

@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.datetimes(
    min_value=dt.datetime(1990, 1, 1),
    max_value=dt.datetime(2040, 12, 31)))), min_size=1, max_size=300))
def test_utc_stamp_text(spark, rows):
    got = _evaluate(spark, rows, "t timestamp_ntz", lambda d: x.utc_stamp(d.t))
    for (t,), (text,) in zip(rows, got):
        assert text == (None if t is None else t.strftime("%Y-%m-%d %H:%M:%S") + "+0000")


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.dates(
    min_value=dt.date(1990, 1, 1),
    max_value=dt.date(2023, 12, 15)))), min_size=1, max_size=300))
def test_completed_years_is_a_birthday_count(spark, rows):
    from kirana.plans.fulfilment import completed_years

    on = dt.date(2023, 12, 15)
    got = _evaluate(spark, rows, "d date", lambda d: completed_years(d.d, on))
    for (d,), (years,) in zip(rows, got):
        want = None if d is None else on.year - d.year - ((on.month, on.day) < (d.month, d.day))
        assert years == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 40)),
                               st.one_of(st.none(), st.integers(0, 10 ** 6))),
                     min_size=1, max_size=300))
def test_age_bucket_sums(spark, rows):
    from decimal import Decimal

    from kirana.operators.aggregates import bucket_sums

    df = spark.createDataFrame([(a, None if v is None else Decimal(v)) for a, v in rows],
                               "age int, v decimal(18,2)")
    got = df.agg(*bucket_sums(df.age, df.v)).first().asDict()
    for name, low, high in x.AGE_BUCKETS:
        values = [v for a, v in rows if a is not None and v is not None
                  and a >= low and (high is None or a <= high)]
        assert got[name] == (Decimal(sum(values)) if values else None)


# --- total rows and top-k ---------------------------------------------------------

@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["Packed", "Confirmed", "awaiting procurement"]),
                               st.one_of(st.none(), st.integers(-1000, 10 ** 6))),
                     min_size=0, max_size=200))
def test_total_row_sums_the_grouped_rows(spark, rows):
    from kirana.operators.aggregates import with_total_row

    df = spark.createDataFrame(rows, "status string, v bigint")
    grouped = df.groupBy("status").agg(F.sum("v").alias("v"))
    got = {r.status: r.v for r in with_total_row(grouped, "status").collect()}
    per_status = {}
    for status, v in rows:
        per_status.setdefault(status, []).append(v)
    want = {s: (sum(x_ for x_ in vs if x_ is not None) if any(x_ is not None for x_ in vs) else None)
            for s, vs in per_status.items()}
    known = [v for v in want.values() if v is not None]
    want["Total"] = sum(known) if known else None
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10 ** 6)), min_size=0, max_size=300,
                     unique_by=lambda r: r[1]),
       k=st.integers(1, 60))
def test_top_k_ranked_equals_sorted_prefix(spark, rows, k):
    from kirana.operators.aggregates import top_k_ranked

    df = spark.createDataFrame(rows, "score int, id int").repartition(5)
    got = sorted((r.rank, r.score, r.id) for r in
                 top_k_ranked(df, [F.col("score").desc(), F.col("id").asc()], k, "rank").collect())
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))[:k]
    assert got == [(i + 1, s, n) for i, (s, n) in enumerate(ordered)]
