"""Declared schemas of the raw input tables.

Reading with a declared schema (instead of inferring one) pins column types, so a
drifting upstream file fails loudly at the scan instead of silently changing results.
Every column is nullable: the feeds promise little beyond what each job checks itself.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DT = T.DateType()
_B = T.BooleanType()


def _struct(*cols):
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


SCHEMAS = {
    # clickstream
    "page_events": _struct(("visit_id", _S), ("cookie_id", _S), ("page_id", _I), ("event_type", _I),
                           ("sequence_number", _I), ("event_time", _TS)),
    "users": _struct(("user_id", _L), ("cookie_id", _S), ("start_date", _TS)),
    "page_hierarchy": _struct(("page_id", _I), ("page_name", _S), ("product_category", _S), ("product_id", _I)),
    # retail
    "basket_lines": _struct(("prod_id", _S), ("qty", _I), ("price", _I), ("discount", _I), ("member", _B),
                            ("txn_id", _S), ("start_txn_time", _TS)),
    "product_details": _struct(("product_id", _S), ("price", _I), ("product_name", _S), ("category_id", _I),
                               ("segment_id", _I), ("style_id", _I), ("category_name", _S),
                               ("segment_name", _S), ("style_name", _S)),
    # banking
    "customer_transactions": _struct(("customer_id", _L), ("txn_date", _DT), ("txn_type", _S), ("txn_amount", _I)),
    "customer_nodes": _struct(("customer_id", _L), ("region_id", _I), ("node_id", _I), ("start_date", _DT),
                              ("end_date", _DT)),
    # subscriptions
    "subscriptions": _struct(("customer_id", _L), ("plan_id", _I), ("start_date", _DT)),
    # delivery
    "customer_orders": _struct(("order_id", _L), ("customer_id", _L), ("pizza_id", _I), ("exclusions", _S),
                               ("extras", _S), ("order_time", _TS)),
    "runner_orders": _struct(("order_id", _L), ("runner_id", _I), ("pickup_time", _S), ("distance", _S),
                             ("duration", _S), ("cancellation", _S)),
    "order_ratings": _struct(("order_id", _L), ("rating", _I)),
    "pizza_recipes": _struct(("pizza_id", _L), ("toppings", _S)),
    # audience interests
    "interest_metrics": _struct(("_month", _S), ("_year", _S), ("month_year", _S), ("interest_id", _S),
                                ("composition", _D), ("index_value", _D), ("ranking", _I),
                                ("percentile_ranking", _D)),
    "interest_map": _struct(("id", _L), ("interest_name", _S), ("interest_summary", _S), ("created_at", _TS),
                            ("last_modified", _TS)),
    # shared star-schema tables that some jobs derive their inputs from
    "region": _struct(("r_regionkey", _I), ("r_name", _S)),
    "nation": _struct(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _struct(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "supplier": _struct(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D)),
    "part": _struct(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
                    ("p_retailprice", _D)),
    "orders": _struct(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
                      ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _struct(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
                        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
                        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
}
