"""Order totals of the clean fact and landing-line checks against brute-force answers.

The orders, lines and landing lines below are made up for these tests; they
carry the awkward cases (copied order rows, orders without lines, NULL
amounts, a hot order, malformed fields) that the sample tables hold rarely.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from martlayer.plans import ads, dwd, dws
from martlayer.quality import rules
from martlayer.quality.runner import CheckPaths, QualityCheckFailed, run_check
from martlayer.sources import landing
from martlayer.sources.schemas import ORDER_DETAIL
from martlayer.sources.tables import read_table, read_tables

D1, D2 = "2026-10-30", "2026-10-31"


def _rows(schema, items):
    names = schema.fieldNames()
    return [Row(**{n: item.get(n) for n in names}) for item in items]


def _order(order_id, day, status=2, created="2026-10-30 08:00:00", paid="2026-10-30 09:00:00"):
    return {"order_id": order_id, "order_no": f"NO{order_id}", "user_id": 1, "dt": day,
            "total_amount": Decimal("0.00"), "pay_amount": Decimal("0.00"),
            "freight_amount": Decimal("5.00"), "discount_amount": Decimal("1.50"),
            "order_status": status, "payment_method": "1", "payment_time": paid,
            "create_time": created, "update_time": created}


def _line(detail_id, order_id, price, qty):
    return {"detail_id": detail_id, "order_id": order_id, "product_id": 1, "dt": D1,
            "product_price": price, "product_quantity": qty, "total_amount": Decimal("0.00"),
            "create_time": "2026-10-30 08:00:00"}


def _brute_force_totals(orders, lines):
    """(order_id, dt, line amount, order total, order payable) per fact row."""
    valid = [o for o in orders if 1 <= o["order_status"] <= 3
             and (o["payment_time"] or "") > o["create_time"]]
    copies = Counter((o["order_id"], o["dt"]) for o in valid)
    out = Counter()
    for o in valid:
        mine = [ln for ln in lines if ln["order_id"] == o["order_id"]]
        amounts = [None if ln["product_price"] is None or ln["product_quantity"] is None
                   else ln["product_price"] * ln["product_quantity"] for ln in mine]
        present = [a for a in amounts if a is not None]
        total = sum(present) * copies[(o["order_id"], o["dt"])] if present else None
        pay = None if total is None else total - o["discount_amount"] + o["freight_amount"]
        for a in amounts or [None]:
            out[(o["order_id"], o["dt"], _n(a), _n(total), _n(pay))] += 1
    return out


def _n(v):
    return None if v is None else format(Decimal(v).normalize(), "f")


def test_order_totals_match_brute_force(spark, data_root):
    t = read_tables(spark, f"{data_root}/sf0.001")
    orders = [
        _order(1, D1), _order(1, D2),              # two load days of one order
        _order(2, D1), _order(2, D1),              # a copied order row
        _order(3, D1),                             # no lines at all
        _order(4, D1, status=5),                   # not paid
        _order(5, D1, paid="2026-10-30 07:00:00"),  # paid before created
        _order(6, D1),                             # lines without amounts
        _order(7, D2),                             # a hot order
    ]
    lines = [_line(1, 1, Decimal("10.00"), 2), _line(2, 1, Decimal("3.25"), 1),
             _line(3, 1, Decimal("8.00"), None),
             _line(4, 2, Decimal("1.10"), 3), _line(5, 2, Decimal("2.00"), 1),
             _line(6, 4, Decimal("9.00"), 1), _line(7, 5, Decimal("9.00"), 1),
             _line(8, 6, None, 2), _line(9, 6, None, 1),
             _line(10, 99, Decimal("4.00"), 1)]
    lines += [_line(100 + i, 7, Decimal(i % 13) + Decimal("0.99"), 1 + i % 4) for i in range(400)]

    o_df = spark.createDataFrame(_rows(t["ods_order_info"].schema, orders),
                                 t["ods_order_info"].schema)
    l_df = spark.createDataFrame(_rows(t["ods_order_detail"].schema, lines),
                                 t["ods_order_detail"].schema)
    fact = dwd.clean_orders(o_df, l_df, t["ods_user_info"], t["ods_product_info"],
                            t["ods_category_info"], t["ods_brand_info"], t["dim_code_value"])
    got = Counter((r["order_id"], r["dt"], _n(r["order_product_amount"]),
                   _n(r["order_total_amount"]), _n(r["order_pay_amount"]))
                  for r in fact.collect())
    assert got == _brute_force_totals(orders, lines)


INTEGER_RANGES = {"bigint": 63, "int": 31, "tinyint": 7, "smallint": 15}


def _brute_force_reason(line):
    fields = re.sub("\r$", "", line).split("\t")
    if len(fields) != len(ORDER_DETAIL):
        return "field_count"
    for raw, (name, dtype) in zip(fields, ORDER_DETAIL):
        if raw in ("", "\\N"):
            continue
        if dtype in INTEGER_RANGES:
            bits = INTEGER_RANGES[dtype]
            ok = bool(re.fullmatch(r"[+-]?[0-9]+", raw)) and -2**bits <= int(raw) < 2**bits
        elif dtype.startswith("decimal"):
            p, s = map(int, re.findall(r"\d+", dtype))
            ok = bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw)) and abs(
                Decimal(raw).quantize(Decimal(1).scaleb(-s), ROUND_HALF_UP)) < 10 ** (p - s)
        elif name == "create_time":
            try:
                ok = bool(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", raw)) and bool(
                    dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                ok = False
        else:
            ok = True
        if not ok:
            return name
    return None


def test_landing_reasons_match_brute_force(spark):
    good = ["1", "10", "100", "12.50", "2", "25.00", "2026-10-30 08:00:00"]

    def with_field(i, value):
        fields = list(good)
        fields[i] = value
        return "\t".join(fields)

    lines = ["\t".join(good), "\t".join(good) + "\r", "\t".join(good + ["extra"]),
             "\t".join(good[:-1]), "", "\\N"]
    odd_values = {
        0: ["\\N", "", "abc", "1.5", " 12", "+7", "-3", "99999999999999999999",
            "9223372036854775807", "9223372036854775808"],
        3: ["", "\\N", ".5", "5.", "-0.01", "1e3", "123456789.123", "12345678.999",
            "99999999.995", "99999999.994", "12,50"],
        4: ["3000000000", "2147483647", "-2147483648", "0x10"],
        6: ["2026-02-30 10:00:00", "2026-10-31 10:00", "2026-10-31 24:00:00",
            "2026-10-31T10:00:00", "", "\\N"],
    }
    for i, values in odd_values.items():
        lines += [with_field(i, v) for v in values]
    lines.append("\t".join(["x", "1", "1", "bad", "1", "1", "bad"]))  # order_id fails first

    df = spark.createDataFrame(
        [("order_detail", D1, "f.tsv", n, line) for n, line in enumerate(lines)],
        "source_table string, dt string, file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["reason"]
           for r in landing.with_reject_reason(df, "order_detail").collect()}
    want = {n: _brute_force_reason(line) for n, line in enumerate(lines)}
    assert got == want


def test_report_backfill_sees_only_lines_loaded_before_each_run(spark, data_root):
    """Every backfilled row is the report of that day's run, though lines were loaded later.

    A third of the sample lines get a load day up to four days later, made up for the test.
    """
    t = read_tables(spark, f"{data_root}/sf0.001")
    late = F.when(F.col("detail_id") % 3 == 0, F.col("detail_id") % 5).otherwise(0).cast("int")
    orders = t["ods_order_info"]
    lines = t["ods_order_detail"].withColumn("dt", F.date_format(F.date_add(F.to_date("dt"), late), "yyyy-MM-dd"))
    got = {r["stat_date"]: r for r in ads.report_backfill(orders, lines, "2026-10-28", "2026-10-31").collect()}
    for as_of in ("2026-10-28", "2026-10-31"):
        loaded = F.col("dt") < as_of
        rows = dwd.order_totals(orders.where(loaded), lines.where(loaded))
        want = ads.daily_report(dws.user_order_metrics(rows, as_of),
                                dws.user_day_snapshot(rows, dws.shift_day(as_of, -2)), as_of).first()
        assert got[as_of] == want


def test_check_run_numbers_its_history_and_can_block(spark, data_root, tmp_path):
    """History rows get ids after the last one; error rows are written before a block."""
    data = f"{data_root}/sf0.001"
    history = str(tmp_path / "history")
    read_table(spark, data, "dq_statistics_value").write.parquet(history)
    before = spark.read.parquet(history).agg(F.max("id")).first()[0]
    paths = CheckPaths(history, str(tmp_path / "results"), str(tmp_path / "errors"))
    blanks = rules.null_check(read_table(spark, data, "ods_user_info"), "city")
    with pytest.raises(QualityCheckFailed):
        run_check(blanks, 0.0, check_type=1, operator=3, threshold=0.0, failure_strategy="block",
                  unique_code="blank_city", data_time="2026-10-31 12:00:00", paths=paths)
    added = spark.read.parquet(history).where("unique_code = 'blank_city'").collect()
    assert [r["id"] for r in added] == [before + 1]
    assert spark.read.parquet(f"{paths.errors}/blank_city").count() == added[0]["statistics_value"]


def test_landing_lines_give_back_awkward_text(spark):
    """Texts made up for the test survive the way into a landing line and back."""
    columns = [("n", "bigint"), ("a", "string"), ("b", "string")]
    texts = [None, "", "\\N", "\\", "\\\\t", "\\t", "\t", "a\nb\r", "\\\t\\", " x "]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "n bigint, a string, b string")
    lines = df.select(F.lit(D1).alias("dt"), landing.line_text(columns).alias("line"))
    back = landing.parse_escaped(lines, columns).collect()
    assert {(r["n"], r["a"], r["b"]) for r in back} == set(rows)
    assert all(r["line"].count("\t") == 2 and not set("\r\n") & set(r["line"]) for r in back)


def test_category_ancestors_with_a_loop_and_a_missing_parent(spark):
    from martlayer.plans.category_sales import category_ancestors

    tree = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99)], "category_id int, parent_id int")
    assert sorted(tuple(r) for r in category_ancestors(tree).collect()) == [
        (1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 4), (4, 5), (5, 4), (5, 5), (6, 6)]
