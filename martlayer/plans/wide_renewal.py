"""The user topic wide table of a day from that of the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlayer.operators.materialize import checkpointed
from martlayer.plans import dws
from martlayer.plans.user_totals import recent_loads

YESTERDAY = ["is_current_order_ct", "is_current_order_amout", "is_current_pay_ct", "is_current_pay_amout", "is_current_avg_price"]
SEGMENT = ["r", "f", "user_segment", "user_operation_strategy"]
LASTING = [c for c in dws.WIDE_COLUMNS if c not in (*YESTERDAY, *SEGMENT)]


def renewed_topic_wide(previous: DataFrame, fact: DataFrame, changed_users: DataFrame, as_of: str) -> DataFrame:
    """The wide table of ``as_of``, of which only the changed users are computed from the fact.

    ``previous`` is the table of an earlier day, ``changed_users`` has the ``user_id`` of
    everyone whose fact rows are not the same since. The others keep their profile, sums and
    favourites. Recency, value segment and yesterday's counters are new for everyone; the
    counters need the recent load days only.
    """
    own = fact.join(changed_users, "user_id", "left_semi")
    fresh = (dws.user_profiles(own).join(dws.user_order_metrics(own, as_of), "user_id", "left")
             .join(dws.user_favourites(own), "user_id", "left"))
    lasting = previous.join(changed_users, "user_id", "left_anti").select(*LASTING).unionByName(fresh.select(*LASTING))
    recent = dws.user_order_metrics(recent_loads(fact, dws.shift_day(as_of, -1)), as_of).select("user_id", *YESTERDAY)
    types = dict(recent.dtypes)
    # A user without recent orders has no average price, but zeros elsewhere.
    users = checkpointed(lasting.join(recent, "user_id", "left").withColumns({
        c: F.coalesce(c, F.lit(0).cast(types[c])) for c in YESTERDAY if c != "is_current_avg_price"}).withColumns({
            "r": F.datediff(F.to_date(F.lit(as_of)), F.col("last_order_date")).cast("int"),
            "f": F.col("order_count").cast("bigint"), "m": F.col("total_pay_amount")}), "wide-users")
    segments = dws.rfm_segments(users.select("user_id", "r", "f", "m")).select("user_id", "user_segment", "user_operation_strategy")
    return users.join(segments, "user_id", "left").select(*dws.WIDE_COLUMNS)
