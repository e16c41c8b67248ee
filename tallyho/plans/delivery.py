"""Pizza delivery analyses: order cleaning, courier performance, recipes and pricing.

Raw inputs are hand-typed:
  customer_orders (order_id, customer_id, pizza_id, exclusions, extras, order_time): one row
      per pizza; identical rows are separate pizzas and are never de-duplicated; topping
      changes are comma-separated ids with "none" spelt '', 'null' or NULL
  runner_orders (order_id, runner_id, pickup_time, distance, duration, cancellation): one row
      per order handed to a courier, measures written with units ('20km', '32 minutes')

``clean_lines`` and ``clean_runs`` turn them into typed tables (a projection, plus one
de-duplication shuffle for runs); every other analysis works from those. A line is
*delivered* when its order has a cleaned run whose cancellation is NULL.

Lines are the big side. Analyses reduce them per order or per pizza type with a partial
aggregate before joining runs, and never explode and regroup whole lines (lines have no
key). Topping names reach the lines as a one-row id-to-name map built by an aggregate over
the toppings dimension, so labelling lines needs no shuffle of the lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions import first_digits, id_array, pct, round_half_up, unit_number
from tallyho.operators.topk import top_k

# Pizza names and base prices by pizza id.
PIZZA_NAMES = {1: "Meatlovers", 2: "Vegetarian"}
PIZZA_PRICES = {1: 12, 2: 10}
EXTRA_CHARGE_CAP = 2


def _lookup(c: Column, mapping: dict, kind: str) -> Column:
    expr = F.lit(None).cast(kind)
    for key, value in sorted(mapping.items(), reverse=True):
        expr = F.when(c == key, F.lit(value)).otherwise(expr)
    return expr


def pizza_name(c: Column) -> Column:
    return _lookup(c, PIZZA_NAMES, "string")


def pizza_price(c: Column) -> Column:
    return _lookup(c, PIZZA_PRICES, "int")


def _missing_word(c: Column) -> Column:
    """NULL when the text is NULL, '' or 'null'; otherwise the text unchanged."""
    return F.when(c.isNull() | c.isin("", "null"), F.lit(None).cast("string")).otherwise(c)


def clean_lines(orders: DataFrame) -> DataFrame:
    """Typed order lines: topping changes become integer arrays (NULL for "none")."""
    return orders.select("order_id", "customer_id", "pizza_id", "order_time",
                         id_array(F.col("exclusions")).alias("exclusions"),
                         id_array(F.col("extras")).alias("extras"))


def clean_recipes(recipes: DataFrame) -> DataFrame:
    """One row per pizza recipe with its topping ids as an array (NULL for "none" and for unreadable lists)."""
    return recipes.dropDuplicates().select("pizza_id", id_array(F.col("toppings")).alias("toppings"))


def clean_runs(runs: DataFrame) -> DataFrame:
    """One typed row per order: exact repeats dropped, units stripped, missing spellings NULL."""
    return typed_runs(runs.dropDuplicates())


# Raw run measure -> (its typed column name, how it is read from the text).
def _run_measures() -> dict:
    pickup = _missing_word(F.col("pickup_time"))
    # Read as a time without a zone; going through the session's zone would shift times that its clock changes skip.
    pickup = F.when(pickup.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), pickup.try_cast("timestamp_ntz"))
    return {
        "pickup_time": ("pickup_time", pickup),
        "distance": ("distance", unit_number(F.col("distance"), "km")),
        "duration": ("duration_minutes", first_digits(F.col("duration"))),
    }


def typed_runs(runs: DataFrame) -> DataFrame:
    """The row-by-row part of ``clean_runs`` (no de-duplication), usable on a stream."""
    typed = [expr.alias(name) for name, expr in _run_measures().values()]
    return runs.select("order_id", "runner_id", *typed, _missing_word(F.col("cancellation")).alias("cancellation"))


def runs_audit(runs: DataFrame) -> DataFrame:
    """Data-quality counts over the distinct raw courier runs: for each measure (pickup time,
    distance, duration) the values spelled as missing (NULL, '' or 'null') and the values
    present but unreadable, which cleaning turns into NULL. One aggregate, one pass."""
    counts = [F.count(F.lit(1)).cast("bigint").alias("runs")]
    for raw, (name, expr) in _run_measures().items():
        missing = _missing_word(F.col(raw)).isNull()
        counts.append(F.count_if(missing).cast("bigint").alias(f"{name}_missing"))
        counts.append(F.count_if(~missing & expr.isNull()).cast("bigint").alias(f"{name}_unreadable"))
    return runs.dropDuplicates().agg(*counts)


def delivered_orders(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("cancellation").isNull()).select("order_id")


def delivered_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    return lines.join(delivered_orders(runs), "order_id", "left_semi")


def _non_empty(c: Column) -> Column:
    return F.coalesce(F.size(c) > 0, F.lit(False))


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).cast("bigint").alias("total_pizzas_ordered"),
                     F.count_distinct("order_id").cast("bigint").alias("unique_customer_orders"))


def completed_by_runner(runs: DataFrame) -> DataFrame:
    return (runs.filter(F.col("cancellation").isNull()).groupBy("runner_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("successful_orders")))


def _per_order_type(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))


def items_by_type(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza type; unknown types left out."""
    per = _per_order_type(lines.filter(F.col("pizza_id").isin(*PIZZA_NAMES)))
    per = per.join(delivered_orders(runs), "order_id", "left_semi")
    return per.groupBy(pizza_name(F.col("pizza_id")).alias("pizza_name")).agg(
        F.sum("n").cast("bigint").alias("delivered_pizzas"))


def customer_mix(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and pizza type, cancelled orders included."""
    known = lines.filter(F.col("pizza_id").isin(*PIZZA_NAMES))
    return known.groupBy("customer_id", pizza_name(F.col("pizza_id")).alias("pizza_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pizzas_ordered"))


def largest_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    delivered = per_order.join(delivered_orders(runs), "order_id", "left_semi")
    return delivered.agg(F.max("n").cast("bigint").alias("max_pizzas_delivered"))


def changed_items(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with at least one topping change and with none."""
    changed = _non_empty(F.col("exclusions")) | _non_empty(F.col("extras"))
    return delivered_lines(lines, runs).groupBy("customer_id").agg(
        F.count_if(changed).cast("bigint").alias("with_changes"),
        F.count_if(~changed).cast("bigint").alias("without_changes"))


def both_changes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    both = _non_empty(F.col("exclusions")) & _non_empty(F.col("extras"))
    return delivered_lines(lines, runs).agg(F.count_if(both).cast("bigint").alias("pizza_count"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_pizzas_ordered"))


def weekday_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.date_format("order_time", "EEEE").alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"))


def runner_signups(runners: DataFrame, anchor: date | None = None) -> DataFrame:
    """Courier registrations per week, weeks starting on Monday; with ``anchor`` the weeks
    start on that date and every seventh day from it (before and after).

    runners (runner_id, registration_date)."""
    if anchor is None:
        week = F.date_trunc("week", F.col("registration_date")).cast("date")
    else:
        offset = F.floor(F.datediff("registration_date", F.lit(anchor)) / 7).cast("int") * 7
        week = F.date_add(F.lit(anchor), offset)
    return runners.groupBy(week.alias("week_start")).agg(F.count(F.lit(1)).cast("bigint").alias("runners_signed_up"))


def _minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes between two wall-clock timestamps (whole seconds / 60)."""
    return F.timestamp_diff("SECOND", start, end).cast("double") / 60.0


def _lines_per_order(lines: DataFrame) -> DataFrame:
    """One row per order: its line count and order time (the same on all its lines)."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.min("order_time").alias("order_time"),
                                         F.min("customer_id").alias("customer_id"))


def pickup_delay(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """Mean minutes from order to pickup per courier, weighted by the order's line count as
    published; ``per_order=True`` weighs every order once."""
    per_order_rows = (lines.filter(F.col("order_time").isNotNull()).groupBy("order_id", "order_time")
                      .agg(F.count(F.lit(1)).alias("n")))
    if per_order:
        per_order_rows = per_order_rows.withColumn("n", F.lit(1).cast("bigint"))
    picked = runs.filter(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    j = per_order_rows.join(picked, "order_id")
    minutes = _minutes_between(F.col("order_time"), F.col("pickup_time"))
    agg = j.groupBy("runner_id").agg(F.sum(minutes * F.col("n")).alias("s"), F.sum("n").alias("w"))
    return agg.select("runner_id", (F.col("s") / F.col("w")).alias("avg_pickup_time_minutes"))


def prep_time(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Size and order-to-pickup wait of each picked-up order."""
    per_order = _lines_per_order(lines)
    picked = runs.filter(F.col("pickup_time").isNotNull()).select("order_id", "pickup_time")
    j = per_order.join(picked, "order_id")
    return j.select("order_id", F.col("n").cast("bigint").alias("num_pizzas"),
                    _minutes_between(F.col("order_time"), F.col("pickup_time")).alias("preparation_time_minutes"))


def customer_distance(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """Mean delivery distance per customer over their lines (bigger orders weigh more), as
    published; ``per_order=True`` weighs every order once."""
    per = lines.groupBy("customer_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    if per_order:
        per = per.withColumn("n", F.lit(1).cast("bigint"))
    far = runs.filter(F.col("distance").isNotNull()).select("order_id", "distance")
    j = per.join(far, "order_id")
    agg = j.groupBy("customer_id").agg(F.sum(F.col("distance") * F.col("n")).alias("s"), F.sum("n").alias("w"))
    return agg.select("customer_id", (F.col("s").cast("double") / F.col("w")).alias("avg_distance_km"))


def duration_spread(runs: DataFrame) -> DataFrame:
    return runs.agg((F.max("duration_minutes") - F.min("duration_minutes")).cast("int")
                    .alias("delivery_time_difference_minutes"))


def _speed() -> Column:
    ok = F.col("distance").isNotNull() & (F.col("duration_minutes") > 0)
    return F.when(ok, F.col("distance").cast("double") / (F.col("duration_minutes").cast("double") / 60.0))


def runner_speed(runs: DataFrame) -> DataFrame:
    """Unweighted mean km/h of each courier's runs with a distance and a positive duration."""
    return runs.groupBy("runner_id").agg(F.avg(_speed()).alias("avg_speed_kmh"))


def success_rate(runs: DataFrame) -> DataFrame:
    return runs.groupBy("runner_id").agg(
        pct(F.count_if(F.col("cancellation").isNull()), F.count(F.lit(1))).alias("successful_delivery_percentage"))


def runner_scorecard(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per courier in one aggregate: orders assigned and delivered, the delivered share (2 dp),
    pizzas delivered, and the unweighted mean distance (km) and speed (km/h) of delivered runs
    (2 dp). Pizzas are counted per order by a partial aggregate and joined to the runs, which
    hold one row per order."""
    pizzas = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas"))
    delivered = F.col("cancellation").isNull()
    agg = runs.join(pizzas, "order_id", "left").groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"), F.count_if(delivered).alias("delivered"),
        F.coalesce(F.sum(F.when(delivered, F.col("pizzas"))), F.lit(0)).alias("pizzas"),
        F.avg(F.when(delivered, F.col("distance").cast("double"))).alias("distance"),
        F.avg(F.when(delivered, _speed())).alias("speed"))
    return agg.select(
        "runner_id", F.col("assigned").cast("bigint").alias("orders_assigned"),
        F.col("delivered").cast("bigint").alias("orders_delivered"),
        round_half_up(pct(F.col("delivered"), F.col("assigned")), 2).alias("success_percentage"),
        F.col("pizzas").cast("bigint").alias("pizzas_delivered"),
        round_half_up(F.col("distance"), 2).alias("avg_distance_km"),
        round_half_up(F.col("speed"), 2).alias("avg_speed_kmh"))


def _delivered_per_type(lines: DataFrame, runs: DataFrame) -> DataFrame:
    per = _per_order_type(lines)
    return per.join(delivered_orders(runs), "order_id", "left_semi")


def revenue(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Revenue of delivered pizzas at the fixed price per type; other types earn nothing."""
    per = _delivered_per_type(lines, runs)
    return per.agg(F.coalesce(F.sum(F.col("n") * pizza_price(F.col("pizza_id"))), F.lit(0))
                   .cast("bigint").alias("total_revenue"))


def revenue_with_extras(lines: DataFrame, runs: DataFrame, extra_cap: int | None = EXTRA_CHARGE_CAP) -> DataFrame:
    """Delivered revenue plus 1 per extra topping, charged for at most ``extra_cap`` extras
    (by default 1 for one extra and 2 for two or more); ``extra_cap=None`` charges every extra."""
    d = delivered_lines(lines, runs).filter(F.col("pizza_id").isin(*PIZZA_PRICES))
    n_extras = F.greatest(F.coalesce(F.size("extras"), F.lit(0)), F.lit(0))
    charge = n_extras if extra_cap is None else F.least(n_extras, F.lit(extra_cap))
    return d.agg(F.sum(pizza_price(F.col("pizza_id")) + charge).cast("bigint").alias("total_earn"))


def profit(lines: DataFrame, runs: DataFrame, per_km: str = "0.30") -> DataFrame:
    """Delivered revenue less ``per_km`` per kilometre, charged once per delivered order that
    has a priced pizza. Exact decimals; cost and profit rounded to 2 places at the end."""
    per = _delivered_per_type(lines, runs)
    rev = per.agg(F.coalesce(F.sum(F.col("n") * pizza_price(F.col("pizza_id"))), F.lit(0)).alias("revenue"))
    priced_orders = per.filter(F.col("pizza_id").isin(*PIZZA_PRICES)).select("order_id").distinct()
    dist = runs.join(priced_orders, "order_id", "left_semi").filter(F.col("cancellation").isNull())
    km = dist.agg(F.coalesce(F.sum("distance"), F.lit(0))).scalar()
    rate = F.lit(per_km).cast("decimal(10,4)")
    exact_cost = km * rate
    return rev.select(
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.round(exact_cost, 2).cast("decimal(38,2)").alias("total_cost"),
        F.round(F.col("revenue").cast("decimal(38,4)") - exact_cost, 2).cast("decimal(38,2)").alias("profit"))


def topping_names(toppings: DataFrame) -> Column:
    """The id-to-name map of the toppings dimension (topping_id, topping_name) as a scalar
    subquery. The dimension is a menu's topping list, a few dozen rows at most."""
    return toppings.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar()


def recipe_listing(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each pizza's standard toppings by name, distinct, in ascending binary order.

    recipes (pizza_id, toppings array<int>)."""
    by_id = F.col("__names")
    names = F.filter(F.transform("toppings", lambda t: F.element_at(by_id, t)), lambda x: x.isNotNull())
    out = recipes.withColumn("__names", topping_names(toppings)).select(
        pizza_name(F.col("pizza_id")).alias("pizza_name"),
        F.array_join(F.array_sort(F.array_distinct(names)), ", ").alias("topping_names"))
    return out.filter(F.col("pizza_name").isNotNull())


def _top_modifier(lines: DataFrame, toppings: DataFrame, column: str) -> DataFrame:
    per_id = (lines.select(F.explode(column).alias("topping_id")).groupBy("topping_id")
              .agg(F.count(F.lit(1)).alias("n")))
    named = per_id.join(toppings.select("topping_id", "topping_name"), "topping_id")
    per_name = named.groupBy("topping_name").agg(F.sum("n").cast("bigint").alias("count"))
    return top_k(per_name, "count", 1, ["topping_name"])


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most frequently added extra topping (every array element counts)."""
    return _top_modifier(lines, toppings, "extras")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most frequently excluded topping (every array element counts)."""
    return _top_modifier(lines, toppings, "exclusions")


def item_labels(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """A readable label per ordered pizza: 'Name - Exclude a, b - Extra c'.

    Each list holds the line's own distinct topping names in ascending binary order; unknown
    ids are skipped and an empty part is left out.
    """
    by_id = F.col("__names")

    def names_of(col):
        named = F.filter(F.transform(col, lambda t: F.element_at(by_id, t)), lambda x: x.isNotNull())
        return F.array_join(F.array_sort(F.array_distinct(named)), ", ")

    def part(prefix, col):
        listed = names_of(col)
        return F.when(F.coalesce(listed, F.lit("")) != "", F.concat(F.lit(prefix), listed)).otherwise(F.lit(""))

    known = lines.filter(F.col("pizza_id").isin(*PIZZA_NAMES))
    labelled = known.withColumn("__names", topping_names(toppings)).select(
        "order_id",
        F.concat(pizza_name(F.col("pizza_id")), part(" - Exclude ", F.col("exclusions")),
                 part(" - Extra ", F.col("extras"))).alias("order_item"))
    return labelled


def ingredient_usage(lines: DataFrame, recipes: DataFrame, toppings: DataFrame,
                     delivered_runs: DataFrame | None = None, apply_changes: bool = False) -> DataFrame:
    """Uses of each topping by the standard recipes of all ordered pizzas (modifiers ignored),
    as published.

    ``delivered_runs`` (cleaned runs) restricts the count to delivered pizzas, and
    ``apply_changes=True`` uses each pizza's own toppings: its recipe less its exclusions,
    plus every extra. Lines are first counted per (pizza, exclusions, extras), so toppings
    are expanded once per distinct combination, not once per line.
    """
    known = lines.filter(F.col("pizza_id").isin(*PIZZA_NAMES))
    if delivered_runs is not None:
        known = delivered_lines(known, delivered_runs)
    if not apply_changes:
        per_type = known.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n"))
        recipe_items = recipes.select("pizza_id", F.explode("toppings").alias("topping_id"))
        uses = per_type.join(recipe_items, "pizza_id")
    else:
        none = F.array().cast("array<int>")
        combos = known.groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("n"))
        used = F.concat(F.array_except("toppings", F.coalesce("exclusions", none)), F.coalesce("extras", none))
        uses = combos.join(recipes, "pizza_id").select("n", F.explode(used).alias("topping_id"))
    named = uses.join(toppings.select("topping_id", "topping_name"), "topping_id")
    return named.groupBy("topping_name").agg(F.sum("n").cast("bigint").alias("total_quantity"))


def order_summary(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per ordered order that was not cancelled, with courier, rating, wait, duration,
    speed (2 dp) and size. Orders without a run keep NULL run columns. ratings (order_id, rating)."""
    per_order = _lines_per_order(lines)
    j = per_order.join(runs, "order_id", "left").filter(F.col("cancellation").isNull())
    j = j.join(ratings, "order_id", "left")
    speed = round_half_up(_speed(), 2)
    return j.select("customer_id", "order_id", "runner_id", F.col("rating").cast("int"), "order_time", "pickup_time",
                    _minutes_between(F.col("order_time"), F.col("pickup_time")).alias("time_order_pickup"),
                    F.col("duration_minutes").alias("duration"), speed.alias("avg_speed_kmh"),
                    F.col("n").cast("bigint").alias("pizza_count"))


def rating_stats(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per courier with a delivered order: mean customer rating (1 to 5) and number of rated orders."""
    rated = ratings.dropDuplicates().filter(F.col("rating").between(1, 5)).select("order_id", "rating")
    delivered = runs.filter(F.col("cancellation").isNull()).select("order_id", "runner_id")
    return delivered.join(rated, "order_id", "left").groupBy("runner_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").cast("bigint").alias("rating_count"))


def kitchen_tickets(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each ordered pizza's ingredients by name after its exclusions and extras, like 'Meatlovers: 2xBacon, Beef'.

    The recipes of the few pizzas on the menu and the topping list reach the lines as scalar subqueries, so
    the lines are not shuffled. Toppings without a name are skipped.
    """
    house = recipes.filter(F.col("pizza_id").isin(*PIZZA_NAMES) & F.col("toppings").isNotNull())
    by_pizza = house.agg(F.map_from_entries(F.collect_list(F.struct(F.col("pizza_id").cast("int"), "toppings")))).scalar()
    listed = toppings.agg(F.array_sort(F.collect_list(F.struct("topping_name", "topping_id")))).scalar()
    none = F.array().cast("array<int>")
    rows = lines.filter(F.col("pizza_id").isin(*PIZZA_NAMES)).select(
        "order_id", pizza_name(F.col("pizza_id")).alias("pizza"), listed.alias("listed"), F.coalesce("exclusions", none).alias("out"),
        F.coalesce("extras", none).alias("more"), by_pizza.alias("recipes"), F.col("pizza_id").cast("int").alias("pizza_id"))
    standard = F.coalesce(F.element_at("recipes", F.col("pizza_id")), none)

    def portions(topping: Column) -> Column:
        base = F.array_contains(standard, topping) & ~F.array_contains("out", topping)
        return base.cast("int") + F.size(F.filter("more", lambda x: x == topping))

    def line(t: Column) -> Column:
        n = portions(t["topping_id"])
        return F.when(n > 1, F.concat(n.cast("string"), F.lit("x"), t["topping_name"])).when(n == 1, t["topping_name"])

    named = F.array_join(F.transform("listed", line), ", ")
    return rows.select("order_id", F.concat("pizza", F.when(named != "", F.concat(F.lit(": "), named)).otherwise("")).alias("ingredients"))


# ---------------------------------------------------------------- jobs over a table folder

def raw_lines(spark, root):
    from tallyho.sources import read_table
    return read_table(spark, root, "customer_orders")


def raw_runs(spark, root):
    from tallyho.sources import read_table
    return read_table(spark, root, "runner_orders")


def lines_of(spark, root):
    return clean_lines(raw_lines(spark, root))


def runs_of(spark, root):
    return clean_runs(raw_runs(spark, root))


def delivery_clean_lines(spark, root):
    """Cleans the order lines and stores them as the current cleaned lines table."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(lines_of(spark, root), f"{shared_dir(spark)}/tables", "delivery_lines")


def delivery_clean_runs(spark, root):
    """Cleans the courier runs and stores them as the current cleaned runs table."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(runs_of(spark, root), f"{shared_dir(spark)}/tables", "delivery_runs")


def delivery_order_totals(spark, root):
    return order_totals(lines_of(spark, root))


def delivery_completed_by_runner(spark, root):
    return completed_by_runner(runs_of(spark, root))


def delivery_items_by_type(spark, root):
    return items_by_type(lines_of(spark, root), runs_of(spark, root))


def delivery_customer_mix(spark, root):
    return customer_mix(lines_of(spark, root))


def delivery_largest_order(spark, root):
    return largest_order(lines_of(spark, root), runs_of(spark, root))


def delivery_changed_items(spark, root):
    return changed_items(lines_of(spark, root), runs_of(spark, root))


def delivery_both_changes(spark, root):
    return both_changes(lines_of(spark, root), runs_of(spark, root))


def delivery_hourly_volume(spark, root):
    return hourly_volume(lines_of(spark, root))


def delivery_weekday_volume(spark, root):
    return weekday_volume(lines_of(spark, root))


def delivery_pickup_delay(spark, root):
    return pickup_delay(lines_of(spark, root), runs_of(spark, root))


def delivery_prep_time(spark, root):
    return prep_time(lines_of(spark, root), runs_of(spark, root))


def delivery_customer_distance(spark, root):
    return customer_distance(lines_of(spark, root), runs_of(spark, root))


def delivery_duration_spread(spark, root):
    return duration_spread(runs_of(spark, root))


def delivery_runner_speed(spark, root):
    return runner_speed(runs_of(spark, root))


def delivery_runs_audit(spark, root):
    return runs_audit(raw_runs(spark, root))


def delivery_success_rate(spark, root):
    return success_rate(runs_of(spark, root))


def delivery_runner_scorecard(spark, root):
    return runner_scorecard(lines_of(spark, root), runs_of(spark, root))


def delivery_revenue(spark, root):
    return revenue(lines_of(spark, root), runs_of(spark, root))


def delivery_revenue_with_extras(spark, root):
    return revenue_with_extras(lines_of(spark, root), runs_of(spark, root))


def delivery_profit(spark, root):
    return profit(lines_of(spark, root), runs_of(spark, root))


def recipes_of(spark, root):
    from tallyho.sources import read_table
    return clean_recipes(read_table(spark, root, "pizza_recipes"))


def delivery_clean_recipes(spark, root):
    """Cleans the pizza recipes and stores them as the current cleaned recipes table."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(recipes_of(spark, root), f"{shared_dir(spark)}/tables", "delivery_recipes")


def delivery_rating_stats(spark, root):
    from tallyho.sources import read_table
    return rating_stats(read_table(spark, root, "order_ratings"), runs_of(spark, root))


# ------------------------------------ the same results as SQL (DuckDB dialect), for the tests

_IDS = """CASE WHEN {c} IS NULL OR trim({c}) = '' OR lower(trim({c})) = 'null' THEN NULL
  WHEN list_bool_and(list_transform(string_split({c}, ','),
         lambda p: regexp_full_match(trim(p), '[+-]?[0-9]+') AND TRY_CAST(trim(p) AS INTEGER) IS NOT NULL))
  THEN list_transform(string_split({c}, ','), lambda p: TRY_CAST(trim(p) AS INTEGER)) END"""

LINES_CTE = f"""lines AS (SELECT order_id, customer_id, pizza_id, order_time,
  {_IDS.format(c='exclusions')} AS exclusions, {_IDS.format(c='extras')} AS extras FROM customer_orders)"""

_PICKUP_SQL = r"""CASE WHEN pickup_time IS NULL OR pickup_time IN ('', 'null') THEN NULL
       ELSE TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') END"""
_DISTANCE_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(regexp_replace(distance, '\s+', '', 'g'), '(?i)km$', ''),
                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(regexp_replace(regexp_replace(distance, '\s+', '', 'g'), '(?i)km$', '') AS DECIMAL(18,4)) END"""
_DURATION_SQL = r"""TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS INTEGER)"""

RUNS_CTE = f"""r0 AS (SELECT DISTINCT * FROM runner_orders),
runs AS (SELECT order_id, runner_id,
  {_PICKUP_SQL} AS pickup_time,
  {_DISTANCE_SQL}
    AS distance,
  {_DURATION_SQL} AS duration_minutes,
  CASE WHEN cancellation IS NULL OR cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
  FROM r0)"""

_MISSING_SQL = "({c} IS NULL OR {c} IN ('', 'null'))"
DELIVERY_RUNS_AUDIT_SQL = f"""WITH r0 AS (SELECT DISTINCT * FROM runner_orders),
t AS (SELECT pickup_time AS rp, distance AS rd, duration AS ru, {_PICKUP_SQL} AS p, {_DISTANCE_SQL} AS d,
             {_DURATION_SQL} AS u FROM r0)
SELECT CAST(COUNT(*) AS BIGINT) AS runs,
  CAST(COUNT(*) FILTER (WHERE {_MISSING_SQL.format(c='rp')}) AS BIGINT) AS pickup_time_missing,
  CAST(COUNT(*) FILTER (WHERE NOT {_MISSING_SQL.format(c='rp')} AND p IS NULL) AS BIGINT) AS pickup_time_unreadable,
  CAST(COUNT(*) FILTER (WHERE {_MISSING_SQL.format(c='rd')}) AS BIGINT) AS distance_missing,
  CAST(COUNT(*) FILTER (WHERE NOT {_MISSING_SQL.format(c='rd')} AND d IS NULL) AS BIGINT) AS distance_unreadable,
  CAST(COUNT(*) FILTER (WHERE {_MISSING_SQL.format(c='ru')}) AS BIGINT) AS duration_minutes_missing,
  CAST(COUNT(*) FILTER (WHERE NOT {_MISSING_SQL.format(c='ru')} AND u IS NULL) AS BIGINT) AS duration_minutes_unreadable
FROM t"""

_BOTH = "WITH " + LINES_CTE + ", " + RUNS_CTE + """,
dl AS (SELECT l.* FROM lines l WHERE l.order_id IN (SELECT order_id FROM runs WHERE cancellation IS NULL))"""

_NAMES = "CASE pizza_id WHEN 1 THEN 'Meatlovers' WHEN 2 THEN 'Vegetarian' END"
_PRICE = "CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END"

DELIVERY_CLEAN_LINES_SQL = "WITH " + LINES_CTE + " SELECT * FROM lines"
DELIVERY_CLEAN_RUNS_SQL = "WITH " + RUNS_CTE + " SELECT * FROM runs"

DELIVERY_ORDER_TOTALS_SQL = """SELECT CAST(COUNT(*) AS BIGINT) AS total_pizzas_ordered,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS unique_customer_orders FROM customer_orders"""

DELIVERY_COMPLETED_BY_RUNNER_SQL = "WITH " + RUNS_CTE + """
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS successful_orders FROM runs WHERE cancellation IS NULL GROUP BY 1"""

DELIVERY_ITEMS_BY_TYPE_SQL = _BOTH + f"""
SELECT {_NAMES} AS pizza_name, CAST(COUNT(*) AS BIGINT) AS delivered_pizzas FROM dl
WHERE pizza_id IN (1, 2) GROUP BY 1"""

DELIVERY_CUSTOMER_MIX_SQL = f"""SELECT customer_id, {_NAMES} AS pizza_name, CAST(COUNT(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders WHERE pizza_id IN (1, 2) GROUP BY 1, 2"""

DELIVERY_LARGEST_ORDER_SQL = _BOTH + """
SELECT CAST(MAX(n) AS BIGINT) AS max_pizzas_delivered FROM (SELECT order_id, COUNT(*) AS n FROM dl GROUP BY 1)"""

DELIVERY_CHANGED_ITEMS_SQL = _BOTH + """,
f AS (SELECT customer_id, COALESCE(len(exclusions) > 0, false) OR COALESCE(len(extras) > 0, false) AS changed FROM dl)
SELECT customer_id, CAST(COUNT(*) FILTER (WHERE changed) AS BIGINT) AS with_changes,
       CAST(COUNT(*) FILTER (WHERE NOT changed) AS BIGINT) AS without_changes FROM f GROUP BY 1"""

DELIVERY_BOTH_CHANGES_SQL = _BOTH + """
SELECT CAST(COUNT(*) FILTER (WHERE COALESCE(len(exclusions) > 0, false) AND COALESCE(len(extras) > 0, false)) AS BIGINT)
  AS pizza_count FROM dl"""

DELIVERY_HOURLY_VOLUME_SQL = """SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day,
  CAST(COUNT(*) AS BIGINT) AS total_pizzas_ordered FROM customer_orders GROUP BY 1"""

DELIVERY_WEEKDAY_VOLUME_SQL = """SELECT strftime(order_time, '%A') AS day_of_week,
  CAST(COUNT(*) AS BIGINT) AS total_orders FROM customer_orders GROUP BY 1"""

DELIVERY_PICKUP_DELAY_SQL = _BOTH + """
SELECT r.runner_id, AVG(date_diff('second', l.order_time, r.pickup_time) / 60.0)::DOUBLE AS avg_pickup_time_minutes
FROM lines l JOIN runs r USING (order_id) WHERE r.pickup_time IS NOT NULL GROUP BY 1"""

DELIVERY_PREP_TIME_SQL = _BOTH + """
SELECT l.order_id, CAST(COUNT(*) AS BIGINT) AS num_pizzas,
       (date_diff('second', MIN(l.order_time), MIN(r.pickup_time)) / 60.0)::DOUBLE AS preparation_time_minutes
FROM lines l JOIN runs r USING (order_id) WHERE r.pickup_time IS NOT NULL GROUP BY 1"""

DELIVERY_CUSTOMER_DISTANCE_SQL = _BOTH + """
SELECT l.customer_id, AVG(r.distance)::DOUBLE AS avg_distance_km
FROM lines l JOIN runs r USING (order_id) WHERE r.distance IS NOT NULL GROUP BY 1"""

DELIVERY_DURATION_SPREAD_SQL = "WITH " + RUNS_CTE + """
SELECT CAST(MAX(duration_minutes) - MIN(duration_minutes) AS INTEGER) AS delivery_time_difference_minutes FROM runs"""

DELIVERY_RUNNER_SPEED_SQL = "WITH " + RUNS_CTE + """
SELECT runner_id, AVG(CASE WHEN distance IS NOT NULL AND duration_minutes > 0
                           THEN distance::DOUBLE / (duration_minutes::DOUBLE / 60.0) END) AS avg_speed_kmh
FROM runs GROUP BY 1"""

DELIVERY_SUCCESS_RATE_SQL = "WITH " + RUNS_CTE + """
SELECT runner_id, 100.0::DOUBLE * COUNT(*) FILTER (WHERE cancellation IS NULL) / COUNT(*) AS successful_delivery_percentage
FROM runs GROUP BY 1"""

DELIVERY_RUNNER_SCORECARD_SQL = "WITH " + LINES_CTE + ", " + RUNS_CTE + """,
p AS (SELECT order_id, COUNT(*) AS pizzas FROM lines GROUP BY 1),
j AS (SELECT r.*, p.pizzas FROM runs r LEFT JOIN p USING (order_id))
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS orders_assigned,
  CAST(COUNT(*) FILTER (WHERE cancellation IS NULL) AS BIGINT) AS orders_delivered,
  ROUND(CAST(100.0::DOUBLE * COUNT(*) FILTER (WHERE cancellation IS NULL) / COUNT(*) AS DECIMAL(38,12)), 2)::DOUBLE
    AS success_percentage,
  CAST(COALESCE(SUM(pizzas) FILTER (WHERE cancellation IS NULL), 0) AS BIGINT) AS pizzas_delivered,
  ROUND(CAST(AVG(distance::DOUBLE) FILTER (WHERE cancellation IS NULL) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_distance_km,
  ROUND(CAST(AVG(CASE WHEN distance IS NOT NULL AND duration_minutes > 0
                      THEN distance::DOUBLE / (duration_minutes::DOUBLE / 60.0) END) FILTER (WHERE cancellation IS NULL)
             AS DECIMAL(38,12)), 2)::DOUBLE AS avg_speed_kmh
FROM j GROUP BY 1"""

DELIVERY_REVENUE_SQL = _BOTH + f"""
SELECT CAST(COALESCE(SUM({_PRICE}), 0) AS BIGINT) AS total_revenue FROM dl"""

DELIVERY_REVENUE_WITH_EXTRAS_SQL = _BOTH + f"""
SELECT CAST(SUM({_PRICE} + LEAST(COALESCE(len(extras), 0), 2)) AS BIGINT) AS total_earn FROM dl WHERE pizza_id IN (1, 2)"""

DELIVERY_PROFIT_SQL = _BOTH + f""",
rev AS (SELECT COALESCE(SUM({_PRICE}), 0) AS revenue FROM dl),
cost AS (SELECT COALESCE(SUM(distance), 0) * 0.30 AS c FROM runs
         WHERE cancellation IS NULL AND order_id IN (SELECT order_id FROM lines WHERE pizza_id IN (1, 2)))
SELECT CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(ROUND(c, 2) AS DECIMAL(38,2)) AS total_cost,
       CAST(ROUND(revenue - c, 2) AS DECIMAL(38,2)) AS profit FROM rev, cost"""

RECIPES_CTE = r"""recipes AS (SELECT pizza_id, CASE WHEN t IS NULL OR t = '' OR lower(t) = 'null' THEN NULL
    WHEN regexp_full_match(t, '\s*[+-]?[0-9]+\s*(,\s*[+-]?[0-9]+\s*)*') THEN list_transform(string_split(regexp_replace(t, '\s', '', 'g'), ','), lambda x: CAST(x AS INTEGER)) END AS toppings
  FROM (SELECT DISTINCT pizza_id, toppings, regexp_replace(toppings, '^\s+|\s+$', '', 'g') AS t FROM pizza_recipes))"""
DELIVERY_CLEAN_RECIPES_SQL = "WITH " + RECIPES_CTE + " SELECT * FROM recipes"
DELIVERY_RATING_STATS_SQL = "WITH " + RUNS_CTE + """,
g AS (SELECT DISTINCT order_id, rating FROM order_ratings WHERE rating BETWEEN 1 AND 5)
SELECT runner_id, AVG(rating) AS avg_rating, CAST(COUNT(rating) AS BIGINT) AS rating_count
FROM runs LEFT JOIN g USING (order_id) WHERE cancellation IS NULL GROUP BY 1"""
