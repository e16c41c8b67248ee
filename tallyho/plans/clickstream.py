"""Website clickstream analyses: event mix, product funnel and per-visit summaries.

Inputs:
  events page_events (visit_id, cookie_id, page_id, event_type, sequence_number, event_time);
         the largest table. Rows with the same (visit_id, sequence_number) are copies of
         one event, so de-duplicating on that key removes exact repeats.
  users  (user_id, cookie_id, start_date): cookie-to-user map; rows with the same cookie are copies
  pages  page_hierarchy (page_id, page_name, product_category, product_id): a small fixed
         dimension; product pages have a product_id

Plans favour skew tolerance: a crawler may hold a large share of all events. Every
reduction is a partial/final aggregate keyed finely enough (visit and sequence number,
visit and page) that a hot visit or cookie is absorbed by map-side combining before any
shuffle; per-visit facts are computed from rows already reduced to one per (visit, page).
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import month_name, pct, ratio, round_half_up
from tallyho.operators.topk import top_k

# Event type codes and their names.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
PAGE_VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5
CHECKOUT_PAGE = 12
# Events that one task removes repeats from, about; its memory grows with them.
EVENTS_PER_TASK = 250_000
# Sketches of users keep 2 to this power of them, which puts counts within 1% or so.
SKETCH_BITS = 14

# Marketing campaigns: name, start, end. A visit belongs to the campaign whose open interval
# (start, end) strictly contains its first event.
CAMPAIGNS = [
    ("BOGOF - Fishing For Compliments", datetime(2020, 1, 1), datetime(2020, 1, 14)),
    ("25% Off - Living The Lux Life", datetime(2020, 1, 15), datetime(2020, 1, 28)),
    ("Half Off - Treat Your Shellf(ish)", datetime(2020, 2, 1), datetime(2020, 3, 31)),
]


def distinct_events(events: DataFrame, *cols: str) -> DataFrame:
    """Events with exact repeats removed, keeping only ``cols`` (plus the event key).

    Almost every event is the only one with its key, so the events are counted and dealt to as many tasks as
    they need before any task looks for repeats, and no task's memory grows with the feed.
    """
    key = ["visit_id", "sequence_number"]
    keep = list(dict.fromkeys([*key, *cols]))
    return events.select(*keep).repartition(events.count() // EVENTS_PER_TASK + 1, *key).dropDuplicates(key)


def event_name(c: Column) -> Column:
    expr = F.lit(None).cast("string")
    for code, name in sorted(EVENT_NAMES.items(), reverse=True):
        expr = F.when(c == code, F.lit(name)).otherwise(expr)
    return expr


def _is(code: int) -> Column:
    return F.col("event_type") == code


def user_cookies(users: DataFrame) -> DataFrame:
    """Distinct users and the mean number of distinct cookies per user (2 dp)."""
    per = users.groupBy("user_id").agg(F.count_distinct("cookie_id").alias("cookies"))
    per = per.filter(F.col("user_id").isNotNull())
    agg = per.agg(F.count(F.lit(1)).alias("user_count"), F.avg("cookies").alias("avg"))
    return agg.select(F.col("user_count").cast("bigint"), round_half_up(F.col("avg"), 2).alias("avg_cookie"))


def _month_keys(by_year: bool) -> list:
    keys = [month_name(F.col("event_time")).alias("month_name")]
    return [F.year("event_time").alias("year")] + keys if by_year else keys


def monthly_visits(events: DataFrame, by_year: bool = False) -> DataFrame:
    """Distinct visits per month name (years pooled, as published; ``by_year=True`` keeps the
    years apart and adds a ``year`` column)."""
    return events.groupBy(*_month_keys(by_year)).agg(
        F.count_distinct("visit_id").cast("bigint").alias("visits"))


def monthly_visits_approx(events: DataFrame, rsd: float = 0.01, by_year: bool = False) -> DataFrame:
    """Estimated distinct visits per month name from HyperLogLog++ sketches.

    Memory per group is fixed by ``rsd`` (relative standard deviation), whatever the feed
    size, and sketches merge across tasks, so no shuffle of visit ids is needed.
    """
    return events.groupBy(*_month_keys(by_year)).agg(
        F.approx_count_distinct("visit_id", rsd).cast("bigint").alias("visits"))


def event_counts(events: DataFrame) -> DataFrame:
    d = distinct_events(events, "event_type").filter(F.col("event_type").isin(*EVENT_NAMES))
    per = d.groupBy("event_type").agg(F.count(F.lit(1)).cast("bigint").alias("event_count"))
    return per.select("event_type", event_name(F.col("event_type")).alias("event_name"), "event_count")


def purchase_rate(events: DataFrame) -> DataFrame:
    """Percentage of visits with a purchase event (2 dp)."""
    per = events.groupBy("visit_id").agg(F.max(_is(PURCHASE)).alias("bought")).filter(F.col("visit_id").isNotNull())
    agg = per.agg(F.count_if(F.col("bought")).alias("b"), F.count(F.lit(1)).alias("n"))
    return agg.select(round_half_up(pct(F.col("b"), F.col("n")), 2).alias("purchase_percentage"))


def checkout_dropoff(events: DataFrame, checkout_page: int = CHECKOUT_PAGE) -> DataFrame:
    """Checkout-page events not followed by a purchase, counted by events."""
    checkout = (F.col("page_id") == checkout_page) & F.col("event_type").isin(PAGE_VIEW, CART_ADD, IMPRESSION, CLICK)
    # Repeats are exact copies, so the other events can go before repeats are looked for.
    d = distinct_events(events.filter(checkout | _is(PURCHASE)), "page_id", "event_type")
    agg = d.agg(F.count_if(checkout).cast("bigint").alias("total_checkouts"),
                F.count_if(_is(PURCHASE)).cast("bigint").alias("total_purchases"))
    share = round_half_up(pct(F.col("total_purchases"), F.col("total_checkouts")), 2)
    return agg.select("total_checkouts", "total_purchases", (F.lit(100.0) - share).alias("percentage"))


def top_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    per_page = (distinct_events(events, "page_id").groupBy("page_id").agg(F.count(F.lit(1)).alias("n")))
    named = per_page.join(pages.select("page_id", "page_name"), "page_id")
    per_name = named.groupBy("page_name").agg(F.sum("n").cast("bigint").alias("total_visits"))
    return top_k(per_name, "total_visits", k, ["page_name"])


def _per_page_type(events: DataFrame) -> DataFrame:
    return distinct_events(events, "page_id", "event_type").groupBy("page_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"))


def category_activity(events: DataFrame, pages: DataFrame, per_visit: bool = False) -> DataFrame:
    """Page-view and cart-add events per product category, as published; ``per_visit=True``
    counts the visits with at least one view (or add) in the category instead."""
    if per_visit:
        d = distinct_events(events, "page_id", "event_type").join(pages.select("page_id", "product_category"), "page_id")
        flags = d.filter(F.col("product_category").isNotNull()).groupBy("visit_id", "product_category").agg(
            F.max(_is(PAGE_VIEW)).alias("viewed"), F.max(_is(CART_ADD)).alias("added"))
        return flags.groupBy("product_category").agg(
            F.count_if(F.col("viewed")).cast("bigint").alias("views"),
            F.count_if(F.col("added")).cast("bigint").alias("cart_adds"))
    per = _per_page_type(events).join(pages.select("page_id", "product_category"), "page_id")
    per = per.filter(F.col("product_category").isNotNull())
    return per.groupBy("product_category").agg(
        F.coalesce(F.sum(F.when(_is(PAGE_VIEW), F.col("n"))), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum(F.when(_is(CART_ADD), F.col("n"))), F.lit(0)).cast("bigint").alias("cart_adds"))


def category_purchases(events: DataFrame, pages: DataFrame, via_cart_adds: bool = False) -> DataFrame:
    """Purchase events credited to the categorised page they were logged on, as published (so
    empty when purchases are logged on an uncategorised page); ``via_cart_adds=True`` counts
    per category the single cart adds that ended in a purchase, as the funnel does."""
    if via_cart_adds:
        return category_funnel(events, pages).filter(F.col("product_category").isNotNull()).select(
            "product_category", F.col("cart_add_purchase").alias("total_purchases"))
    per = _per_page_type(events.filter(_is(PURCHASE))).join(pages.select("page_id", "product_category"), "page_id")
    per = per.filter(F.col("product_category").isNotNull())
    return per.groupBy("product_category").agg(F.sum("n").cast("bigint").alias("total_purchases"))


def _visit_page_counts(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per visit and product page: views and cart adds, plus whether the visit purchased.

    The events are de-duplicated once and reduced to one row per (visit, page), purchases
    included; the visit's purchase flag is then a window over those rows. A visit has at most
    one row per page there, so the window's groups are bounded by the page catalogue even for
    a visit holding a large share of all events, and no second scan or join of the events is
    needed.
    """
    d = distinct_events(events, "page_id", "event_type")
    per_pair = d.groupBy("visit_id", "page_id").agg(
        F.count_if(_is(PAGE_VIEW)).alias("v"), F.count_if(_is(CART_ADD)).alias("a"),
        F.max(_is(PURCHASE)).alias("p"))
    bought = F.max("p").over(Window.partitionBy("visit_id"))
    product_pages = pages.filter(F.col("product_id").isNotNull()).select("page_id")
    return (per_pair.select("visit_id", "page_id", "v", "a", bought.alias("bought"))
            .join(product_pages, "page_id"))


def _funnel(pairs: DataFrame, key: str, any_add: bool = False) -> DataFrame:
    single_add = F.col("a") >= 1 if any_add else F.col("a") == 1
    return pairs.groupBy(key).agg(
        F.sum("v").cast("bigint").alias("page_views"),
        F.sum("a").cast("bigint").alias("cart_adds"),
        F.count_if(single_add & ~F.col("bought")).cast("bigint").alias("cart_add_not_purchase"),
        F.count_if(single_add & F.col("bought")).cast("bigint").alias("cart_add_purchase"))


def product_funnel(events: DataFrame, pages: DataFrame, any_add: bool = False) -> DataFrame:
    """Per product page: views, cart adds, and (visit, page) pairs with a single add that did
    or did not end in a purchase in the same visit. By default pairs with two or more adds
    count in neither, as published; ``any_add=True`` counts every pair with at least one add."""
    pairs = _visit_page_counts(events, pages).join(pages.select("page_id", "page_name"), "page_id")
    return _funnel(pairs, "page_name", any_add)


def category_funnel(events: DataFrame, pages: DataFrame, any_add: bool = False) -> DataFrame:
    """The product funnel summed per product category."""
    pairs = _visit_page_counts(events, pages).join(pages.select("page_id", "product_category"), "page_id")
    return _funnel(pairs, "product_category", any_add)


def funnel_leaders(funnel: DataFrame) -> DataFrame:
    """Product pages leading each funnel measure (ties to the smallest page name)."""
    def leader(measure):
        return F.min_by("page_name", F.struct(-F.col(measure), F.col("page_name")))

    return funnel.agg(leader("page_views").alias("most_viewed"), leader("cart_adds").alias("most_added"),
                      leader("cart_add_purchase").alias("most_purchased"),
                      leader("cart_add_not_purchase").alias("most_abandoned"))


def best_conversion(funnel: DataFrame) -> DataFrame:
    rate = round_half_up(pct(F.col("cart_add_purchase"), F.col("page_views")), 2)
    scored = funnel.select(F.col("page_name").alias("product"), rate.alias("view_purchase_percentage"))
    return top_k(scored, "view_purchase_percentage", 1, ["product"])


def conversion_rates(funnel: DataFrame) -> DataFrame:
    return funnel.agg(
        round_half_up(F.avg(ratio(F.col("cart_adds"), F.col("page_views"))), 2).alias("avg_rate_view_to_cart"),
        round_half_up(F.avg(ratio(F.col("cart_add_purchase"), F.col("cart_adds"))), 2).alias("avg_rate_cart_to_purchase"))


def campaign_of(ts: Column, closed: bool = False) -> Column:
    """The campaign whose open interval (start, end) holds ``ts``, as published (so a campaign
    stops at the start of its last day); ``closed=True`` uses [start, end day + 1 day)."""
    expr = F.lit(None).cast("string")
    for name, start, end in reversed(CAMPAIGNS):
        lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit((end + timedelta(days=1) if closed else end).isoformat(sep=" ")).cast("timestamp_ntz")
        inside = ((ts >= lo) if closed else (ts > lo)) & (ts < hi)
        expr = F.when(inside, F.lit(name)).otherwise(expr)
    return expr


def visit_events(events: DataFrame, users: DataFrame, pages: DataFrame) -> DataFrame:
    """De-duplicated events of known cookies and pages with a known type, with user and page facts."""
    d = distinct_events(events, "cookie_id", "page_id", "event_type", "event_time")
    d = d.filter(F.col("event_type").isin(*EVENT_NAMES))
    cookies = users.select("cookie_id", "user_id").dropDuplicates(["cookie_id"])
    return (d.join(cookies, "cookie_id")
            .join(pages.select("page_id", "page_name", "product_id"), "page_id"))


def summarize_visits(rows: DataFrame, views_only: bool = False, purchase_flag: bool = False,
                     closed_campaigns: bool = False) -> DataFrame:
    """One summary row per (visit, user) from rows produced by ``visit_events``.

    As published, ``page_views`` counts every event, ``purchase`` counts purchase events and
    campaigns use open intervals. ``views_only=True`` counts page views only,
    ``purchase_flag=True`` makes ``purchase`` 0 or 1, and ``closed_campaigns=True`` includes
    each campaign's last day.
    """
    carted = F.when(_is(CART_ADD) & F.col("product_id").isNotNull(), F.col("page_name"))
    views = F.count_if(_is(PAGE_VIEW)) if views_only else F.count(F.lit(1))
    purchases = F.max(_is(PURCHASE).cast("int")) if purchase_flag else F.count_if(_is(PURCHASE))
    agg = rows.withColumn("carted", carted).groupBy("user_id", "visit_id").agg(
        F.min("event_time").alias("visit_start_time"),
        views.cast("bigint").alias("page_views"),
        F.count_if(_is(CART_ADD)).cast("bigint").alias("cart_adds"),
        F.coalesce(purchases, F.lit(0)).cast("bigint").alias("purchase"),
        F.count_if(_is(IMPRESSION)).cast("bigint").alias("impressions"),
        F.count_if(_is(CLICK)).cast("bigint").alias("click"),
        F.expr("listagg(carted, ', ') WITHIN GROUP (ORDER BY sequence_number)").alias("cart_products"))
    return agg.select("user_id", "visit_id", "visit_start_time", "page_views", "cart_adds", "purchase",
                      "impressions", "click",
                      campaign_of(F.col("visit_start_time"), closed_campaigns).alias("campaign"),
                      "cart_products")


def visit_summary(events: DataFrame, users: DataFrame, pages: DataFrame, views_only: bool = False,
                  purchase_flag: bool = False, closed_campaigns: bool = False) -> DataFrame:
    """One row per visit and user: activity counts, campaign and carted products in order.

    The same result as ``summarize_visits(visit_events(...))``, planned for skew: events are
    first reduced to one row per (visit, cookie), and only those rows meet the cookie-to-user
    map. A crawler cookie holding a large share of the events then brings one row per visit
    to that join instead of one per event. Carted products travel as (sequence number, name)
    pairs and are ordered once per visit. The readings are those of ``summarize_visits``.
    """
    d = distinct_events(events, "cookie_id", "page_id", "event_type", "event_time")
    d = d.filter(F.col("event_type").isin(*EVENT_NAMES)).join(
        pages.select("page_id", "page_name", "product_id"), "page_id")
    carted = F.when(_is(CART_ADD) & F.col("product_id").isNotNull(),
                    F.struct(F.col("sequence_number").alias("seq"), F.col("page_name").alias("name")))
    per_cookie = d.groupBy("visit_id", "cookie_id").agg(
        F.min("event_time").alias("start"), F.count(F.lit(1)).alias("events"),
        F.count_if(_is(PAGE_VIEW)).alias("views"), F.count_if(_is(CART_ADD)).alias("adds"),
        F.count_if(_is(PURCHASE)).alias("purchases"), F.count_if(_is(IMPRESSION)).alias("impressions"),
        F.count_if(_is(CLICK)).alias("clicks"), F.collect_list(carted).alias("cart"))
    cookies = users.select("cookie_id", "user_id").dropDuplicates(["cookie_id"])
    per_visit = per_cookie.join(cookies, "cookie_id").groupBy("user_id", "visit_id").agg(
        F.min("start").alias("visit_start_time"),
        F.sum("views" if views_only else "events").alias("page_views"),
        F.sum("adds").alias("cart_adds"), F.sum("purchases").alias("purchases"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("click"),
        F.flatten(F.collect_list("cart")).alias("cart"))
    purchase = (F.col("purchases") > 0).cast("bigint") if purchase_flag else F.col("purchases")
    names = F.transform(F.array_sort("cart"), lambda x: x["name"])
    return per_visit.select(
        "user_id", "visit_id", "visit_start_time", F.col("page_views").cast("bigint"),
        F.col("cart_adds").cast("bigint"), purchase.cast("bigint").alias("purchase"),
        F.col("impressions").cast("bigint"), F.col("click").cast("bigint"),
        campaign_of(F.col("visit_start_time"), closed_campaigns).alias("campaign"),
        F.when(F.size("cart") > 0, F.array_join(names, ", ")).alias("cart_products"))


def campaign_summary(summary: DataFrame) -> DataFrame:
    """Per campaign (NULL for visits outside every campaign) from the visit summary: visits,
    visits with a purchase and their share (2 dp), impressions, clicks, and the mean number of
    cart adds per visit (2 dp)."""
    agg = summary.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("purchase") > 0).alias("purchasing_visits"),
        F.sum("impressions").alias("impressions"), F.sum("click").alias("clicks"),
        F.avg("cart_adds").alias("avg_cart_adds"))
    return agg.select(
        "campaign", F.col("visits").cast("bigint"), F.col("purchasing_visits").cast("bigint"),
        round_half_up(pct(F.col("purchasing_visits"), F.col("visits")), 2).alias("purchase_rate"),
        F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        round_half_up(F.col("avg_cart_adds"), 2).alias("avg_cart_adds"))


def click_attribution(events: DataFrame, users: DataFrame) -> DataFrame:
    """Purchases by the campaign of the user's latest ad click at or before them, across visits and cookies.

    The latest click is looked for in the purchase's own day first, then in the latest earlier day with a
    click, so that no task orders all events of a user or of a busy cookie.
    """
    chosen = events.filter(F.col("event_type").isin(PURCHASE, CLICK)).dropDuplicates()
    mine = chosen.join(users.select("cookie_id", "user_id").dropDuplicates(), "cookie_id").select(
        "user_id", "event_time", F.to_date("event_time").alias("day"), _is(PURCHASE).alias("bought"))
    same_day = Window.partitionBy("user_id", "day").orderBy("event_time", "bought").rowsBetween(Window.unboundedPreceding, 0)
    placed = mine.withColumn("today", F.max(F.when(~F.col("bought"), F.col("event_time"))).over(same_day)).filter("bought")
    days = mine.groupBy("user_id", "day").agg(F.max(F.when(~F.col("bought"), F.col("event_time"))).alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.max("last").over(before).alias("earlier"))
    click = F.coalesce("today", "earlier")
    found = placed.join(days, ["user_id", "day"]).withColumn("click", click)
    hours = F.timestamp_diff("MICROSECOND", F.col("click"), F.col("event_time")) / F.lit(3.6e9)
    return found.groupBy(F.col("click").isNotNull().alias("clicked"), campaign_of(F.col("click")).alias("campaign")).agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"), F.count_distinct("user_id").cast("bigint").alias("buyers"), F.avg(hours).alias("avg_hours_to_purchase"))


def weekly_user_sketches(events: DataFrame, users: DataFrame) -> DataFrame:
    """(week, users) per Monday week: a sketch of the users with an event in it, of at most 128 kB whatever their number.

    A cookie's events of a week become one row before they meet the users, so a busy cookie costs as much as any other.
    """
    seen = events.filter(F.col("cookie_id").isNotNull()).select("cookie_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    cookies = users.select("cookie_id", "user_id").distinct()
    return seen.join(cookies, "cookie_id").groupBy("week").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def returning_users(sketches: DataFrame) -> DataFrame:
    """For every two weeks of ``weekly_user_sketches``, the users of each and those of both, within about 1%.

    Only the sketches are read. Every week asks for all later Mondays by date, so the pairs come from an equality join.
    """
    last = sketches.agg(F.max("week")).scalar()
    first = sketches.select(F.col("week").alias("week_1"), F.col("users").alias("one"), last.alias("last")).filter("week_1 < last")
    first = first.select("week_1", "one", F.explode(F.expr("sequence(week_1 + interval 7 days, last, interval 7 days)")).alias("week_2"))
    both = first.join(sketches.select(F.col("week").alias("week_2"), F.col("users").alias("two")), "week_2")
    count = F.theta_sketch_estimate
    return both.select("week_1", "week_2", count("one").alias("users_1"), count("two").alias("users_2"), count(F.theta_intersection("one", "two")).alias("returning"))


def campaign_steps(events: DataFrame, users: DataFrame) -> DataFrame:
    """(origin, target, steps): how often users went from one campaign's ad click to the next, to a purchase or away.

    ``origin`` is NULL where a journey begins and ``target`` where it ends, with ``bought`` telling how. A journey is a
    user's ad clicks inside campaigns since their last purchase. Neighbours are looked for within a day first and then
    on the nearest other day, so that no task orders all events of a user.
    """
    chosen = events.filter(F.col("event_type").isin(PURCHASE, CLICK)).dropDuplicates()
    chosen = chosen.withColumn("campaign", F.when(_is(CLICK), campaign_of(F.col("event_time")))).filter(_is(PURCHASE) | F.col("campaign").isNotNull())
    mine = chosen.join(users.select("cookie_id", "user_id").dropDuplicates(), "cookie_id").select(
        "user_id", "event_time", F.to_date("event_time").alias("day"), F.struct(_is(PURCHASE).alias("bought"), "campaign").alias("what"))
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time", "what.bought", "what.campaign")
    placed = mine.select("user_id", "day", "what", F.lag("what").over(in_day).alias("before"), F.lead("what").over(in_day).alias("after"))
    order = F.struct("event_time", "what.bought", "what.campaign")
    days = mine.groupBy("user_id", "day").agg(F.min_by("what", order).alias("first"), F.max_by("what", order).alias("last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day", F.lag("last").over(by_day).alias("earlier"), F.lead("first").over(by_day).alias("later"))
    found = placed.filter(~F.col("what.bought")).join(days, ["user_id", "day"]).select(
        "what.campaign", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    begins = F.when(F.coalesce(F.col("before.bought"), F.lit(True)), F.struct(F.lit(None).cast("string").alias("origin"), F.col("campaign").alias("target"), F.lit(False).alias("bought")))
    goes = F.struct(F.col("campaign").alias("origin"), F.col("after.campaign").alias("target"), F.coalesce("after.bought", F.lit(False)).alias("bought"))
    steps = found.select(F.explode(F.array_compact(F.array(begins, goes))).alias("step")).select("step.*")
    return steps.groupBy("origin", "target", "bought").agg(F.count(F.lit(1)).alias("steps"))


def _reach(steps: dict, campaigns: list[str], without: str | None = None) -> float:
    """The probability that a journey ends in a purchase when steps into the campaign ``without`` lead nowhere."""
    state = {c: i + 1 for i, c in enumerate(campaigns)} | {None: 0}
    moves, bought = np.zeros((len(state), len(state))), np.zeros(len(state))
    leaving = Counter()
    for (origin, _, _), n in steps.items():
        leaving[origin] += n
    for (origin, target, buys), n in steps.items():
        if buys:
            bought[state[origin]] += n / leaving[origin]
        elif target is not None and target != without:
            moves[state[origin], state[target]] += n / leaving[origin]
    return float(np.linalg.solve(np.eye(len(state)) - moves, bought)[0])


def campaign_credit(events: DataFrame, users: DataFrame) -> DataFrame:
    """Credit for purchases, shared among campaigns by how many purchases would be lost without each.

    Users' journeys over ad clicks are a Markov chain with a state per campaign. ``removal_effect`` is the share of
    purchases that the chain no longer reaches when every step into the campaign is lost, and ``credit`` its share
    of the journeys that ended in a purchase. The chain is the few counts of ``campaign_steps``.
    """
    steps = {(r["origin"], r["target"], r["bought"]): r["steps"] for r in campaign_steps(events, users).collect()}  # campaigns squared at most
    touches = Counter()
    for (origin, _, _), n in steps.items():
        if origin is not None:
            touches[origin] += n
    campaigns = sorted(touches)
    whole = _reach(steps, campaigns)
    effect = {c: 1 - _reach(steps, campaigns, c) / whole if whole else 0.0 for c in campaigns}
    journeys, total = sum(n for (_, _, buys), n in steps.items() if buys), sum(effect.values())
    rows = [(c, touches[c], effect[c], journeys * effect[c] / total if total else 0.0) for c in campaigns]
    return events.sparkSession.createDataFrame(rows, "campaign string, touches bigint, removal_effect double, credit double")


# ---------------------------------------------------------------- jobs over a table folder

def _read(spark, root, name):
    from tallyho.sources import read_table
    return read_table(spark, root, name)


def _store(spark, df, table):
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(df, f"{shared_dir(spark)}/tables", table)


def clickstream_user_cookies(spark, root):
    return user_cookies(_read(spark, root, "users"))


def clickstream_monthly_visits(spark, root):
    return monthly_visits(_read(spark, root, "page_events"))


def clickstream_monthly_visits_approx(spark, root):
    return monthly_visits_approx(_read(spark, root, "page_events"))


def clickstream_event_counts(spark, root):
    return event_counts(_read(spark, root, "page_events"))


def clickstream_purchase_rate(spark, root):
    return purchase_rate(_read(spark, root, "page_events"))


def clickstream_checkout_dropoff(spark, root):
    return checkout_dropoff(_read(spark, root, "page_events"))


def clickstream_top_pages(spark, root):
    return top_pages(_read(spark, root, "page_events"), _read(spark, root, "page_hierarchy"))


def clickstream_category_activity(spark, root):
    return category_activity(_read(spark, root, "page_events"), _read(spark, root, "page_hierarchy"))


def clickstream_category_purchases(spark, root):
    return category_purchases(_read(spark, root, "page_events"), _read(spark, root, "page_hierarchy"))


def clickstream_product_funnel(spark, root):
    """Builds the product funnel and stores it as the current funnel table."""
    funnel = product_funnel(_read(spark, root, "page_events"), _read(spark, root, "page_hierarchy"))
    return _store(spark, funnel, "clickstream_product_funnel")


def clickstream_category_funnel(spark, root):
    funnel = category_funnel(_read(spark, root, "page_events"), _read(spark, root, "page_hierarchy"))
    return _store(spark, funnel, "clickstream_category_funnel")


def _funnel_of(spark, root):
    return product_funnel(_read(spark, root, "page_events"), _read(spark, root, "page_hierarchy"))


def clickstream_funnel_leaders(spark, root):
    return funnel_leaders(_funnel_of(spark, root))


def clickstream_best_conversion(spark, root):
    return best_conversion(_funnel_of(spark, root))


def clickstream_conversion_rates(spark, root):
    return conversion_rates(_funnel_of(spark, root))


def clickstream_campaign_summary(spark, root):
    summary = visit_summary(_read(spark, root, "page_events"), _read(spark, root, "users"),
                            _read(spark, root, "page_hierarchy"))
    return campaign_summary(summary)


def clickstream_visit_summary(spark, root):
    """Builds the visit summary and stores it as the current visit table."""
    summary = visit_summary(_read(spark, root, "page_events"), _read(spark, root, "users"),
                            _read(spark, root, "page_hierarchy"))
    return _store(spark, summary, "clickstream_visit_summary")


def clickstream_click_attribution(spark, root):
    return click_attribution(_read(spark, root, "page_events"), _read(spark, root, "users"))


def clickstream_returning_users(spark, root):
    """Stores one sketch of users per week and answers every pair of weeks from the stored sketches."""
    sketches = _store(spark, weekly_user_sketches(_read(spark, root, "page_events"), _read(spark, root, "users")), "clickstream_weekly_users")
    return returning_users(sketches)


def clickstream_campaign_credit(spark, root):
    return campaign_credit(_read(spark, root, "page_events"), _read(spark, root, "users"))


# ------------------------------------ the same results as SQL (DuckDB dialect), for the tests

_DEDUP = """e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY visit_id, sequence_number) AS rn
                              FROM page_events) WHERE rn = 1)"""
_PAIRS = "WITH " + _DEDUP + """,
pp AS (SELECT e.visit_id, e.page_id, COUNT(*) FILTER (WHERE event_type = 1) AS v,
              COUNT(*) FILTER (WHERE event_type = 2) AS a
       FROM e JOIN page_hierarchy h USING (page_id) WHERE h.product_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT visit_id, bool_or(event_type = 3) AS bought FROM e GROUP BY 1),
x AS (SELECT pp.*, b.bought, h.page_name, h.product_category FROM pp JOIN b USING (visit_id)
      JOIN page_hierarchy h USING (page_id))"""
_FUNNEL_COLS = """CAST(SUM(v) AS BIGINT) AS page_views, CAST(SUM(a) AS BIGINT) AS cart_adds,
  CAST(COUNT(*) FILTER (WHERE a = 1 AND NOT bought) AS BIGINT) AS cart_add_not_purchase,
  CAST(COUNT(*) FILTER (WHERE a = 1 AND bought) AS BIGINT) AS cart_add_purchase"""
_FUNNEL = _PAIRS + f", f AS (SELECT page_name, {_FUNNEL_COLS} FROM x GROUP BY page_name)"

CLICKSTREAM_USER_COOKIES_SQL = """
WITH p AS (SELECT user_id, COUNT(DISTINCT cookie_id) AS c FROM users GROUP BY 1)
SELECT CAST(COUNT(*) AS BIGINT) AS user_count, ROUND(CAST(AVG(c) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_cookie FROM p"""

CLICKSTREAM_MONTHLY_VISITS_SQL = """
SELECT strftime(event_time, '%B') AS month_name, CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visits
FROM page_events GROUP BY 1"""

CLICKSTREAM_EVENT_COUNTS_SQL = "WITH " + _DEDUP + """
SELECT event_type, CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
  WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name, CAST(COUNT(*) AS BIGINT) AS event_count
FROM e WHERE event_type BETWEEN 1 AND 5 GROUP BY 1"""

CLICKSTREAM_PURCHASE_RATE_SQL = """
SELECT ROUND(CAST(100.0::DOUBLE * COUNT(DISTINCT visit_id) FILTER (WHERE event_type = 3) / COUNT(DISTINCT visit_id)
       AS DECIMAL(38,12)), 2)::DOUBLE AS purchase_percentage FROM page_events"""

CLICKSTREAM_CHECKOUT_DROPOFF_SQL = "WITH " + _DEDUP + """,
c AS (SELECT COUNT(*) FILTER (WHERE page_id = 12 AND event_type IN (1, 2, 4, 5)) AS ck,
             COUNT(*) FILTER (WHERE event_type = 3) AS pu FROM e)
SELECT CAST(ck AS BIGINT) AS total_checkouts, CAST(pu AS BIGINT) AS total_purchases,
       100.0 - ROUND(CAST(100.0::DOUBLE * pu / NULLIF(ck, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS percentage FROM c"""

CLICKSTREAM_TOP_PAGES_SQL = "WITH " + _DEDUP + """
SELECT h.page_name, CAST(COUNT(*) AS BIGINT) AS total_visits FROM e JOIN page_hierarchy h USING (page_id)
GROUP BY 1 ORDER BY total_visits DESC, page_name LIMIT 3"""

CLICKSTREAM_CATEGORY_ACTIVITY_SQL = "WITH " + _DEDUP + """
SELECT h.product_category, CAST(COUNT(*) FILTER (WHERE event_type = 1) AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 2) AS BIGINT) AS cart_adds
FROM e JOIN page_hierarchy h USING (page_id) WHERE h.product_category IS NOT NULL GROUP BY 1"""

CLICKSTREAM_CATEGORY_PURCHASES_SQL = "WITH " + _DEDUP + """
SELECT h.product_category, CAST(COUNT(*) AS BIGINT) AS total_purchases
FROM e JOIN page_hierarchy h USING (page_id) WHERE h.product_category IS NOT NULL AND e.event_type = 3 GROUP BY 1"""

CLICKSTREAM_PRODUCT_FUNNEL_SQL = _FUNNEL + " SELECT * FROM f"

CLICKSTREAM_CATEGORY_FUNNEL_SQL = _PAIRS + f" SELECT product_category, {_FUNNEL_COLS} FROM x GROUP BY product_category"

CLICKSTREAM_FUNNEL_LEADERS_SQL = _FUNNEL + """
SELECT arg_min(page_name, (-page_views, page_name)) AS most_viewed, arg_min(page_name, (-cart_adds, page_name)) AS most_added,
       arg_min(page_name, (-cart_add_purchase, page_name)) AS most_purchased,
       arg_min(page_name, (-cart_add_not_purchase, page_name)) AS most_abandoned FROM f"""

CLICKSTREAM_BEST_CONVERSION_SQL = _FUNNEL + """
SELECT page_name AS product,
       ROUND(CAST(100.0::DOUBLE * cart_add_purchase / NULLIF(page_views, 0) AS DECIMAL(38,12)), 2)::DOUBLE AS view_purchase_percentage
FROM f ORDER BY view_purchase_percentage DESC NULLS LAST, product LIMIT 1"""

CLICKSTREAM_CONVERSION_RATES_SQL = _FUNNEL + """
SELECT ROUND(CAST(AVG(cart_adds::DOUBLE / NULLIF(page_views, 0)) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_rate_view_to_cart,
       ROUND(CAST(AVG(cart_add_purchase::DOUBLE / NULLIF(cart_adds, 0)) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_rate_cart_to_purchase
FROM f"""

CLICKSTREAM_VISIT_SUMMARY_SQL = "WITH " + _DEDUP + """,
u AS (SELECT DISTINCT cookie_id, user_id FROM users),
j AS (SELECT e.*, u.user_id, h.page_name, h.product_id FROM e JOIN u USING (cookie_id) JOIN page_hierarchy h USING (page_id)
      WHERE e.event_type BETWEEN 1 AND 5),
s AS (SELECT user_id, visit_id, MIN(event_time) AS visit_start_time, CAST(COUNT(*) AS BIGINT) AS page_views,
        CAST(COUNT(*) FILTER (WHERE event_type = 2) AS BIGINT) AS cart_adds,
        CAST(COUNT(*) FILTER (WHERE event_type = 3) AS BIGINT) AS purchase,
        CAST(COUNT(*) FILTER (WHERE event_type = 4) AS BIGINT) AS impressions,
        CAST(COUNT(*) FILTER (WHERE event_type = 5) AS BIGINT) AS click,
        string_agg(CASE WHEN event_type = 2 AND product_id IS NOT NULL THEN page_name END, ', ' ORDER BY sequence_number)
          AS cart_products
      FROM j GROUP BY 1, 2)
SELECT user_id, visit_id, visit_start_time, page_views, cart_adds, purchase, impressions, click,
  CASE WHEN visit_start_time > TIMESTAMP '2020-01-01' AND visit_start_time < TIMESTAMP '2020-01-14' THEN 'BOGOF - Fishing For Compliments'
       WHEN visit_start_time > TIMESTAMP '2020-01-15' AND visit_start_time < TIMESTAMP '2020-01-28' THEN '25% Off - Living The Lux Life'
       WHEN visit_start_time > TIMESTAMP '2020-02-01' AND visit_start_time < TIMESTAMP '2020-03-31' THEN 'Half Off - Treat Your Shellf(ish)'
  END AS campaign, cart_products
FROM s"""

CLICKSTREAM_CAMPAIGN_SUMMARY_SQL = "WITH vs AS (" + CLICKSTREAM_VISIT_SUMMARY_SQL + """)
SELECT campaign, CAST(COUNT(*) AS BIGINT) AS visits, CAST(COUNT(*) FILTER (WHERE purchase > 0) AS BIGINT) AS purchasing_visits,
       ROUND(CAST(100.0::DOUBLE * COUNT(*) FILTER (WHERE purchase > 0) / COUNT(*) AS DECIMAL(38,12)), 2)::DOUBLE AS purchase_rate,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(click) AS BIGINT) AS clicks,
       ROUND(CAST(AVG(cart_adds) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_cart_adds
FROM vs GROUP BY campaign"""

CLICKSTREAM_CLICK_ATTRIBUTION_SQL = """WITH e AS (SELECT DISTINCT * FROM page_events WHERE event_type IN (3, 5)),
u AS (SELECT DISTINCT cookie_id, user_id FROM users), m AS (SELECT user_id, event_type, event_time FROM e JOIN u USING (cookie_id)),
k AS (SELECT DISTINCT user_id, event_time AS click FROM m WHERE event_type = 5),
p AS (SELECT m.user_id, m.event_time, k.click FROM (SELECT * FROM m WHERE event_type = 3) m ASOF LEFT JOIN k ON m.user_id = k.user_id AND m.event_time >= k.click)
SELECT click IS NOT NULL AS clicked, """ + "CASE " + " ".join(
    "WHEN click > TIMESTAMP '{}' AND click < TIMESTAMP '{}' THEN '{}'".format(a, b, n.replace("'", "''")) for n, a, b in CAMPAIGNS) + """ END AS campaign,
  CAST(COUNT(*) AS BIGINT) AS purchases, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
  AVG(date_diff('microsecond', click, event_time) / 3.6e9::DOUBLE) AS avg_hours_to_purchase FROM p GROUP BY 1, 2"""

# Exact, as the sketches are while a week has fewer users than they keep.
CLICKSTREAM_RETURNING_USERS_SQL = """WITH w AS (SELECT DISTINCT CAST(date_trunc('week', event_time) AS DATE) AS week, user_id FROM page_events JOIN users USING (cookie_id)),
n AS (SELECT week, COUNT(*) AS users FROM w GROUP BY 1)
SELECT a.week AS week_1, b.week AS week_2, a.users AS users_1, b.users AS users_2,
  (SELECT COUNT(*) FROM w x JOIN w y USING (user_id) WHERE x.week = a.week AND y.week = b.week) AS returning FROM n a JOIN n b ON a.week < b.week"""
