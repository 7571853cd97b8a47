"""Every column of the order fact on one hand-built order, and reruns that replace only their own days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakesync.plans import reports

DAY = dt.date(2024, 3, 5)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 5, hour)


# Made-up orders: each column's type and value. The second order leaves out all that an order may lack.
ORDER = {
    "id": ("string", "A1"), "importdatetime": ("timestamp_ntz", at(1)), "sysevent": ("string", "INSERT"),
    "flytdetailshop": ("string", " first shop "), "ebayuserid": ("string", " buyer "), "totalprice": ("decimal(19,4)", Decimal("14.0000")),
    "freight": ("decimal(19,4)", Decimal("1.5000")), "weight2": ("double", 0.25), "volumeweight": ("double", 0.5), "countryid": ("long", 3),
    "state": ("int", 4), "posttype": ("int", 5), "processcenterid": ("int", 6), "paymenttype": ("int", 7), "productmanagerid": ("long", 21),
    "salesuserid": ("long", 22), "productspecialerid": ("long", 23), "deliverywarehouse": ("int", 2), "channeltrackstatus": ("int", 1),
    "ordersourcetype": ("int", 2), "setting": ("string", "repeat"), "shipworksstoreid": ("string", "Market.example"),
    "jjdate": ("timestamp_ntz", at(2)), "sortgentime": ("timestamp_ntz", at(3)), "receivetime": ("timestamp_ntz", at(4)),
    "saletime": ("timestamp_ntz", at(5)), "paytime": ("timestamp_ntz", at(6)), "senddate": ("timestamp_ntz", at(7)),
    "location": ("string", "north"), "ordertype": ("string", "retail"), "receivename": ("string", "R. Receiver"), "phone": ("string", "000-1"),
    "city": ("string", "Town"), "zip": ("string", "01234"), "traceid": ("string", "T9"), "paypaltransactionid": ("string", "P8"),
    "isrepeatsent": ("int", 1), "isdelivery": ("int", 1),
}
NEEDED = {"id": "A2", "importdatetime": at(1), "flytdetailshop": "FIRST SHOP"}


def fact(spark, orders, as_of=DAY):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in ORDER.items())
    managers = ", ".join(f"{prefix}_manager_id long, {prefix}_manager_name string" for prefix in ("bg", "ys", "nc", "secrexy", "koyye", "ae", "dev"))
    return reports.order_fact(
        table(schema, *orders),
        table("ebayid long, ebayname string, category int, companyid int", (11, "First Shop", 18, 6), (12, "First Shop", 18, 5)),
        table("kind string, code int, name string", ("country", 3, "Land"), ("state", 4, "sent"), ("posttype", 5, "air"),
              ("processcenter", 6, "East"), ("paymenttype", 7, "card"), ("platform", 18, "Market")),
        table("code string, name string, updatetime timestamp_ntz, ratecn decimal(18,6)",
              ("USD", "dollar", at(1), Decimal(5)), ("USD", "dollar", at(9), Decimal(7)), ("EUR", "euro", at(9), Decimal(8))),
        table("userid long, username string", (21, "Manager"), (22, "Seller"), (23, "Specialist")),
        table("part_dt date, order_id string, product_id long, platform_id int, sale_amount decimal(18,4), sale_amount_rank int",
              (DAY, "A1", 31, 18, Decimal(14), 1), (DAY, "A1", 32, 18, Decimal(1), 2)),
        table(f"product_id long, product_code string, {managers}", (31, "X31", 41, "bg", 42, "Owner", *[None] * 10)),
        as_of=as_of)


def test_every_column_of_one_order(spark):
    row = fact(spark, [tuple(value for _, value in ORDER.values())]).first().asDict()
    assert len(row.pop("ins_date")) >= 19
    assert row == {
        "part_dt": DAY, "order_id": "A1", "importdatetime": at(1), "shop_id": 11, "shop_name": "first shop", "platform_id": 18,
        "platform_name": "Market", "company_id": 6, "customer_id": "buyer", "pay_amount": 14, "rate": 7, "pay_amount_cn": 2,
        "freight": Decimal("1.5"), "weight2": Decimal("0.25"), "volume_weight": Decimal("0.5"), "state_name": "sent", "country_name": "Land",
        "post_type_name": "air", "processcenter_name": "East", "pay_type_name": "card", "product_manager_name": "Manager",
        "sales_user_name": "Seller", "product_specialer_name": "Specialist", "item_product_id": 31, "product_code": "X31",
        "order_manager_id": 42, "order_manager_name": "Owner", "jiaoji_time": at(2), "sort_time": "2024-03-05 03:00:00",
        "receive_time": "2024-03-05 04:00:00", "site": "north", "setting_code": "repeat", "post_type_id": 5, "is_repeat_sent": 1,
        "is_delivery": 1, "setting_name": "resend requested", "delivery_warehouse": "premium goods", "channel_track_status": "trackable",
        "order_source_type": "manual import", "is_fba": "FBM", "sale_time": at(5), "pay_time": at(6), "send_time": at(7), "pay_type_id": 7,
        "order_status_id": 4, "country_id": 3, "processcenter_id": 6, "delivery_warehouse_id": 2, "channel_track_status_id": 1,
        "receive_name": "R. Receiver", "phone": "000-1", "city": "Town", "zip_code": "01234", "trace_id": "T9", "product_manager_id": 21,
        "order_type": "retail", "order_source_type_id": 2, "sales_user_id": 22, "product_specialer_id": 23, "paypal_transaction_id": "P8"}


def test_an_order_with_little_known_gets_the_defaults(spark):
    row = fact(spark, [tuple(NEEDED.get(name) for name in ORDER)]).first()
    assert (row.customer_id, row.order_type, row.paypal_transaction_id, row.site, row.setting_name) == ("A2", "", "", "", "")
    assert (row.order_source_type_id, row.sales_user_id, row.product_specialer_id, row.order_manager_id) == (0, 0, 0, 0)
    assert row.sort_time == row.receive_time == "1900-01-01 00:00:00" and row.pay_amount is None and row.sale_time is None


def test_a_later_run_replaces_only_its_own_days(spark, tmp_path):
    def orders(*found):
        return [tuple({**NEEDED, "id": name, "importdatetime": dt.datetime(2024, 3, day)}.get(c) for c in ORDER) for name, day in found]

    path = str(tmp_path / "fact")
    reports.write_by_day(spark, fact(spark, orders(("old", 5), ("kept", 4))), path, "part_dt")
    result = reports.write_by_day(spark, fact(spark, orders(("new", 5), ("next", 6))), path, "part_dt")
    assert sorted((r.order_id, r.part_dt.day) for r in result.collect()) == [("kept", 4), ("new", 5), ("next", 6)]
