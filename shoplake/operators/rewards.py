"""Reward rules: seller bonuses, customer cashback, reward notices and balance updates.

Rules (thresholds strict, rates on the whole lifetime total):

- a seller's bonus is granted once, at the first line step where the seller's running total of
  sales exceeds the threshold, and frozen there (first grant wins);
- a customer's cashback is the rate times lifetime spend, replaced on every refresh
  (last write wins), for customers whose spend exceeds the threshold;
- a notice is issued for every line that leaves a party's running total above its threshold.

Lines are ordered by ``(sale_id, product_id)``; rows sharing that pair are one step.

Running totals at scale
-----------------------
A window partitioned by seller would put the busiest seller's whole history into one task.
Running totals are therefore computed in two levels: steps are cut into ``sale_id`` range
buckets, each (party, bucket) gets the sum of all earlier buckets of that party from a small
bucket-total table, and the window then runs per (party, bucket).  A hot party is spread over
as many tasks as it has buckets, and the offset window only sees one row per bucket.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount, reward, to_balance
from shoplake.operators.ids import assign_ids, current_max
from shoplake.operators.lookup import SMALL_BATCH, key_ranges
from shoplake.operators.spread import spread
from shoplake.session import reliable_checkpoint

BONUS_THRESHOLD = Decimal("1000")
BONUS_RATE = Decimal("0.05")
CASHBACK_THRESHOLD = Decimal("500")
CASHBACK_RATE = Decimal("0.02")
#: Ranges that a party's history is cut into at least, and rows of one range in larger tables.
DEFAULT_BUCKETS = 1024
BUCKET_ROWS = 100_000

#: Both rewards: name, party column, threshold, rate.
KINDS = (("bonus", "seller_id", BONUS_THRESHOLD, BONUS_RATE),
         ("cashback", "customer_id", CASHBACK_THRESHOLD, CASHBACK_RATE))


def _dec(v) -> F.Column:
    return F.lit(str(v)).cast("decimal(38,2)")


def line_steps(sale_headers: DataFrame, sale_items: DataFrame, party: str) -> DataFrame:
    """``party_id, sale_id, product_id, step_amount, n_rows``: one row per line step of sales
    whose ``party`` column (``seller_id`` or ``customer_id``) is known."""
    heads = sale_headers.select("sale_id", F.col(party).alias("party_id")) \
        .where(F.col("party_id").isNotNull())
    # dealt out by sale once: both the grouping and the join can use that partitioning
    steps = spread(sale_items, "sale_id").groupBy("sale_id", "product_id").agg(
        F.sum(amount()).alias("step_amount"), F.count(F.lit(1)).alias("n_rows"))
    return steps.join(heads, "sale_id")


def bucket_width(df: DataFrame, col: str = "sale_id", buckets: int = DEFAULT_BUCKETS) -> int:
    """Width of equal ranges over the column's span (one scalar aggregate): ``buckets`` of them, or
    more when the table has over ``BUCKET_ROWS`` rows for each."""
    lo, hi, rows = df.agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
    if lo is None:
        return 1
    buckets = max(buckets, -(-rows // BUCKET_ROWS))
    return max(1, -(-(int(hi) - int(lo) + 1) // buckets))


def running_totals(steps: DataFrame, width: int | None = None,
                   buckets: int = DEFAULT_BUCKETS, rows: int | None = None) -> DataFrame:
    """Add ``running``: the party's sum of step amounts (NULL as 0) up to and including each
    step in ``(sale_id, product_id)`` order.  ``steps`` holds one row per (party, step), at most
    ``rows`` if that is given."""
    w = width or bucket_width(steps, "sale_id", buckets)
    amt = F.coalesce(F.col("step_amount"), F.lit(0))
    s = steps.withColumn("_b", F.floor(F.col("sale_id") / F.lit(w)))
    dealt = s if rows is None else spread(s, "party_id", "_b", rows=rows)
    per_bucket = s.groupBy("party_id", "_b").agg(F.sum(amt).alias("_bsum"))
    earlier = Window.partitionBy("party_id").orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("party_id", "_b",
                                F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_off"))
    local = Window.partitionBy("party_id", "_b").orderBy("sale_id", "product_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(offsets, ["party_id", "_b"])
            .withColumn("running", F.col("_off") + F.sum(amt).over(local))
            .drop("_b", "_off"))


def first_crossings(running: DataFrame, threshold=BONUS_THRESHOLD) -> DataFrame:
    """``party_id, sale_id, product_id, running`` at each party's first step strictly above
    ``threshold`` (a map-side-combined min, safe for hot parties)."""
    first = (running.where(F.col("running") > _dec(threshold))
             .groupBy("party_id")
             .agg(F.min(F.struct("sale_id", "product_id", "running")).alias("_f")))
    return first.select("party_id", "_f.sale_id", "_f.product_id", "_f.running")


def party_totals(sale_headers: DataFrame, sale_items: DataFrame, party: str) -> DataFrame:
    """``party_id, total``: lifetime sum of amounts per known party (NULL terms skipped, 0 when
    none)."""
    per_sale = sale_items.groupBy("sale_id").agg(F.sum(amount()).alias("_s"))
    return (per_sale.join(sale_headers.select("sale_id", F.col(party).alias("party_id")),
                          "sale_id")
            .where(F.col("party_id").isNotNull())
            .groupBy("party_id").agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("total")))


def stored_party_state(sale_headers: DataFrame, sale_items: DataFrame, threshold=BONUS_THRESHOLD) -> DataFrame:
    """``kind, party_id, total, crossed`` over the stored lines.  Only bonuses depend on a
    first crossing; cashback notices follow the total alone, so its ``crossed`` is not needed
    and not computed.

    A seller whose total is above the threshold has crossed it, and one whose positive amounts don't
    reach it has not.  Running totals are only taken of the sellers between, who had goods returned."""
    sold = F.coalesce(amount(), F.lit(0))
    per_sale = spread(sale_items, "sale_id").groupBy("sale_id").agg(
        F.sum(sold).alias("_s"), F.sum(F.greatest(sold, F.lit(0))).alias("_up"))
    party = F.explode(F.array(*[  # only bonuses need the positive amounts
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("party_id"),
                 F.when(F.lit(kind == "bonus"), F.col("_up")).alias("_up")) for kind, column, _, _ in KINDS]))
    totals = reliable_checkpoint(
        per_sale.join(sale_headers.select("sale_id", *[column for _, column, _, _ in KINDS]), "sale_id")
        .select(party.alias("p"), "_s").select("p.*", "_s").where("party_id IS NOT NULL")
        .groupBy("kind", "party_id").agg(F.sum("_s").cast("decimal(38,2)").alias("total"), F.sum("_up").alias("_up")))
    bonus, above = F.col("kind") == "bonus", F.col("total") > _dec(threshold)
    unsure = totals.where(bonus & ~above & (F.col("_up") > _dec(threshold))).select("party_id")
    state = totals.select("kind", "party_id", "total", (bonus & above).alias("crossed"))
    if unsure.isEmpty():
        return state
    heads = sale_headers.join(unsure.withColumnRenamed("party_id", "seller_id"), "seller_id", "left_semi")
    crossed = first_crossings(running_totals(
        line_steps(heads, sale_items, "seller_id"), width=bucket_width(sale_items, "sale_id"),
        rows=sale_items.count()), threshold).select("party_id", F.lit("bonus").alias("kind"), F.lit(True).alias("_c"))
    return (state.join(crossed, ["kind", "party_id"], "left")
            .select("kind", "party_id", "total", (F.col("crossed") | F.coalesce("_c", F.lit(False))).alias("crossed")))


def continue_rewards(accepted: DataFrame, sale_headers: DataFrame, state: DataFrame) -> DataFrame:
    """Rewards after each newly accepted line, continuing from ``state`` in ``request_id`` order.

    ``state`` has ``kind, party_id, total, crossed`` before these lines; parties it lacks start at
    zero.  Returns one row per line and known party: ``request_id, sale_id, product_id, kind,
    party_id, total, reward, notice, first_crossing``.  Running totals are taken within ranges of
    requests that start from the sum of the earlier ones, so a busy party is spread over tasks.
    """
    parties = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(p).alias("party_id"))
                                  for k, p, _, _ in KINDS]))
    party, ranges = ["kind", "party_id"], key_ranges(accepted, "sale_id")
    n_lines = ranges[""][0]
    heads = (sale_headers.select("sale_id", "seller_id", "customer_id")
             .where(F.col("sale_id").between(*ranges["sale_id"])))
    if n_lines > SMALL_BATCH:  # fewer lines are sent to the headers instead
        heads = spread(heads, "sale_id")
    lines = (accepted.join(heads, "sale_id")
             .select("request_id", "sale_id", "product_id",
                     F.coalesce(amount(), F.lit(0)).alias("_amount"), parties.alias("p"))
             .select("request_id", "sale_id", "product_id", "_amount", "p.*")
             .where(F.col("party_id").isNotNull())
             .withColumn("_b", F.floor(F.col("request_id") / BUCKET_ROWS)))
    if n_lines > SMALL_BATCH:  # used three times below; the headers are only moved once
        lines = reliable_checkpoint(lines)
    lines = spread(lines, *party, "_b", rows=len(KINDS) * n_lines)
    earlier = Window.partitionBy(*party).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(*party, "_b").agg(F.sum("_amount").alias("_s")).select(
        *party, "_b", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*party, "_b").orderBy("request_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    # looked up for each range, so that the lines themselves are dealt out only once
    offsets = offsets.join(state.select(*party, F.col("total").alias("_start"), "crossed"), party, "left")
    total = (F.coalesce("_start", F.lit(0)) + F.col("_off") + F.sum("_amount").over(within))
    bonus = F.col("kind") == "bonus"
    after = (lines.join(offsets, [*party, "_b"])
             .withColumn("total", total.cast("decimal(38,2)"))
             .withColumn("notice", F.col("total") > F.when(bonus, _dec(BONUS_THRESHOLD))
                         .otherwise(_dec(CASHBACK_THRESHOLD))))
    first = (after.where(F.col("notice") & ~F.coalesce("crossed", F.lit(False)))
             .groupBy(*party).agg(F.min(F.struct("request_id", "_b")).alias("_f"))
             .select(*party, "_f._b", F.col("_f.request_id").alias("_first")))
    return after.join(first, [*party, "_b"], "left").select(
        "request_id", "sale_id", "product_id", *party, "total",
        F.when(bonus, reward(F.col("total"), BONUS_RATE))
        .otherwise(reward(F.col("total"), CASHBACK_RATE)).alias("reward"),
        "notice", F.coalesce(F.col("request_id") == F.col("_first"), F.lit(False)).alias("first_crossing"))


def notices_of(events: DataFrame) -> DataFrame:
    """``request_id, kind, party_id, amount, message`` of the lines that raise a notice."""
    due = F.col("reward").cast("decimal(18,2)")
    return events.where("notice").select(
        "request_id", "kind", "party_id", due.alias("amount"),
        F.concat(F.when(F.col("kind") == "bonus", F.lit("Bonus due: R$ "))
                 .otherwise(F.lit("Cashback due: R$ ")), due.cast("string")).alias("message"))


def grants_of(events: DataFrame, employees: DataFrame, existing: DataFrame) -> DataFrame:
    """New ``special_employees`` rows of sellers whose total first crossed at one of the lines."""
    crossed = events.where((F.col("kind") == "bonus") & F.col("first_crossing"))
    return (crossed.join(employees.select(F.col("employee_id").alias("party_id"), "name", "role"), "party_id")
            .join(existing.select(F.col("employee_id").alias("party_id")), "party_id", "left_anti")
            .select("name", "role", F.col("party_id").alias("employee_id"),
                    F.col("reward").cast("decimal(18,2)").alias("bonus")))


# ---------------------------------------------------------------------------------------------


def seller_bonus(employees: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                 existing: DataFrame | None = None, threshold=BONUS_THRESHOLD,
                 rate=BONUS_RATE, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """New ``special_employees`` rows: ``name, role, employee_id, bonus`` for every seller whose
    running total first exceeds ``threshold`` and who holds no grant yet."""
    crossed = first_crossings(
        running_totals(line_steps(sale_headers, sale_items, "seller_id"),
                       width=bucket_width(sale_items, "sale_id", buckets), rows=sale_items.count()),
        threshold)
    out = (crossed.join(employees.select(F.col("employee_id").alias("party_id"), "name", "role"),
                        "party_id")
           .select("name", "role", F.col("party_id").alias("employee_id"),
                   reward(F.col("running"), rate).alias("bonus")))
    if existing is not None:
        out = out.join(existing.select("employee_id"), "employee_id", "left_anti")
    return out.select("name", "role", "employee_id", "bonus")


def customer_cashback(customers: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                      existing: DataFrame, threshold=CASHBACK_THRESHOLD, rate=CASHBACK_RATE,
                      only_customers: DataFrame | None = None) -> DataFrame:
    """The whole new ``special_customers`` table after a cashback refresh.

    Members whose lifetime spend exceeds ``threshold`` take ``rate * spend``; other members are
    unchanged and never removed.  Qualifying non-members are appended with name, sex and age from
    ``customers`` and ids above the current maximum, in ``customer_id`` order.  When
    ``only_customers`` (a ``customer_id`` column) is given, only those customers are refreshed.
    Cashback follows lifetime spend, so a later purchase restores a balance that was spent.
    """
    spend = party_totals(sale_headers, sale_items, "customer_id") \
        .select(F.col("party_id").alias("customer_id"), "total")
    if only_customers is not None:
        spend = spend.join(only_customers.select("customer_id").distinct(), "customer_id",
                           "left_semi")
    return upsert_members(existing, customers, spend, threshold, rate)


def earned_cashback(customers: DataFrame, spend: DataFrame, threshold=CASHBACK_THRESHOLD,
                    rate=CASHBACK_RATE) -> DataFrame:
    """``customer_id, cashback`` of everyone in ``spend`` (``customer_id, total``) who is known to
    ``customers``: ``rate * total`` above ``threshold``, otherwise NULL."""
    earned = F.when(F.col("total") > _dec(threshold), reward(F.col("total"), rate))
    return (spend.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", earned.cast("decimal(18,2)").alias("cashback")))


def upsert_members(existing: DataFrame, customers: DataFrame, spend: DataFrame,
                   threshold=CASHBACK_THRESHOLD, rate=CASHBACK_RATE) -> DataFrame:
    """Upsert ``special_customers`` from lifetime spend (``customer_id, total``)."""
    return upsert_balances(existing, customers, earned_cashback(customers, spend, threshold, rate))


def upsert_balances(existing: DataFrame, customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Upsert ``special_customers`` from ``balances`` (the result of :func:`earned_cashback`).

    Members take their new balance; non-members who earn one are appended with ids above the
    current maximum in ``customer_id`` order.  A NULL balance changes nothing."""
    qualifying = balances.where("cashback IS NOT NULL").withColumnRenamed("cashback", "_new")
    members = existing.select("special_id", "name", "sex", "age", "customer_id", "cashback")
    updated = (members.join(qualifying, "customer_id", "left")
               .select("special_id", "name", "sex", "age", "customer_id",
                       F.when(F.col("_new").isNotNull(), F.col("_new"))
                       .otherwise(F.col("cashback")).cast("decimal(18,2)").alias("cashback")))
    newcomers = (qualifying.join(members.where(F.col("customer_id").isNotNull())
                                 .select("customer_id"), "customer_id", "left_anti")
                 .join(customers.select("customer_id", "name", "sex", "age"), "customer_id"))
    added = assign_ids(newcomers, existing, "special_id", "customer_id",
                       start_after=current_max(existing, "special_id"))
    return updated.unionByName(added.select(
        "special_id", "name", "sex", "age", "customer_id",
        F.col("_new").cast("decimal(18,2)").alias("cashback")))


def reward_notices(sale_headers: DataFrame, sale_items: DataFrame,
                   bonus_threshold=BONUS_THRESHOLD, bonus_rate=BONUS_RATE,
                   cashback_threshold=CASHBACK_THRESHOLD, cashback_rate=CASHBACK_RATE,
                   buckets: int = DEFAULT_BUCKETS, only_lines: DataFrame | None = None) -> DataFrame:
    """One notice per line row and party whose running total after the line's step is above
    the threshold: ``kind, sale_id, product_id, party_id, amount, message``.

    With ``only_lines`` (``sale_id, product_id``), only notices of those lines are produced.
    Running totals are per party, so the history is first cut to the parties those lines
    touch, which keeps the work in proportion to the new lines' parties.
    """
    kinds = (("bonus", "seller_id", bonus_threshold, bonus_rate, "Bonus due: R$ "),
             ("cashback", "customer_id", cashback_threshold, cashback_rate, "Cashback due: R$ "))
    out = None
    width, rows = bucket_width(sale_items, "sale_id", buckets), sale_items.count()
    for kind, party, threshold, rate, prefix in kinds:
        steps = line_steps(sale_headers, sale_items, party)
        if only_lines is not None:
            parties = (only_lines.select("sale_id").distinct()
                       .join(sale_headers.select("sale_id", F.col(party).alias("party_id")),
                             "sale_id")
                       .where(F.col("party_id").isNotNull()).select("party_id").distinct())
            steps = steps.join(parties, "party_id", "left_semi")
        r = running_totals(steps, width=width, rows=rows)
        if only_lines is not None:
            r = r.join(only_lines.select("sale_id", "product_id").distinct(),
                       ["sale_id", "product_id"], "left_semi")
        due = reward(F.col("running"), rate)
        n = (r.where(F.col("running") > _dec(threshold))
             # one notice per stored row of the step, so repeated rows repeat notices
             .withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("n_rows").cast("int"))))
             .select(F.lit(kind).alias("kind"), "sale_id", "product_id", "party_id",
                     due.alias("amount"))
             .withColumn("message", F.concat(F.lit(prefix), F.col("amount").cast("string"))))
        out = n if out is None else out.unionByName(n)
    return out


def apply_cashback_updates(special_customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Set new balances (the highest ``request_id`` per customer wins, NULL included) and remove
    members whose balance was set to exactly zero.  Untouched zero balances stay."""
    winners = (updates.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.max(F.struct("request_id", "cashback")).alias("_w"))
               .select("customer_id", F.col("_w.cashback").alias("_new"), F.lit(True).alias("_t")))
    j = special_customers.join(winners, "customer_id", "left")
    touched = F.coalesce(F.col("_t"), F.lit(False))
    cash = F.when(touched, F.col("_new")).otherwise(F.col("cashback")).cast("decimal(18,2)")
    return (j.withColumn("cashback", cash)
            .where(~(touched & F.col("cashback").eqNullSafe(F.lit(0))))
            .select("special_id", "name", "sex", "age", "customer_id", "cashback"))


def cashback_reconciliation(special_customers: DataFrame, sale_headers: DataFrame,
                            sale_items: DataFrame, threshold=CASHBACK_THRESHOLD,
                            rate=CASHBACK_RATE) -> DataFrame:
    """Stored cashback against what lifetime spend earns now."""
    spend = party_totals(sale_headers, sale_items, "customer_id") \
        .select(F.col("party_id").alias("customer_id"), "total")
    j = special_customers.select("special_id", "customer_id",
                                 F.col("cashback").alias("stored")).join(spend, "customer_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0))
    due = F.when(total > _dec(threshold), reward(total, rate))
    return (j.withColumn("due", due)
            .withColumn("status", F.when(F.col("due").isNull(), "not_qualified")
                        .when(F.col("stored") == F.col("due"), "match").otherwise("differs"))
            .select("special_id", "customer_id", to_balance(F.col("stored")).alias("stored"),
                    "due", "status"))


def bonus_reconciliation(special_employees: DataFrame, employees: DataFrame,
                         sale_headers: DataFrame, sale_items: DataFrame,
                         threshold=BONUS_THRESHOLD, rate=BONUS_RATE,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Granted bonuses against the bonus each seller's history earns at its first crossing."""
    crossed = first_crossings(
        running_totals(line_steps(sale_headers, sale_items, "seller_id"),
                       width=bucket_width(sale_items, "sale_id", buckets), rows=sale_items.count()),
        threshold)
    due = crossed.select(F.col("party_id").alias("employee_id"),
                         reward(F.col("running"), rate).alias("due"))
    granted = (special_employees.dropDuplicates().groupBy("employee_id")
               .agg(F.min("bonus").alias("granted")))
    ids = employees.select("employee_id").unionByName(special_employees.select("employee_id")) \
        .distinct()
    j = ids.join(granted, "employee_id", "left").join(due, "employee_id", "left")
    g, d = F.col("granted"), F.col("due")
    status = (F.when(g.isNull() & d.isNull(), "ok").when(g == d, "ok")
              .when(g.isNull(), "missing").when(d.isNull(), "unearned").otherwise("differs"))
    return j.select("employee_id", to_balance(g).alias("granted"), "due", status.alias("status"))


def seller_bonus_history(employees: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                         existing: DataFrame, threshold=BONUS_THRESHOLD, rate=BONUS_RATE,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For every seller whose running total ever exceeds ``threshold``: the line step where it
    first did (``sale_id, product_id``), the total at that step, the bonus it earns there, and
    whether a grant is already recorded in ``existing``.  An audit of the frozen-bonus rule."""
    crossed = first_crossings(
        running_totals(line_steps(sale_headers, sale_items, "seller_id"),
                       width=bucket_width(sale_items, "sale_id", buckets), rows=sale_items.count()),
        threshold)
    granted = existing.select(F.col("employee_id").alias("party_id")).distinct() \
        .withColumn("_g", F.lit(True))
    return (crossed.join(employees.select(F.col("employee_id").alias("party_id"), "name"),
                         "party_id", "left")
            .join(granted, "party_id", "left")
            .select(F.col("party_id").alias("employee_id"), "name", "sale_id", "product_id",
                    to_balance(F.col("running")).alias("total_at_crossing"),
                    reward(F.col("running"), rate).alias("bonus"),
                    F.coalesce("_g", F.lit(False)).alias("already_granted")))
