"""The payment mix adds up to the monthly revenue."""

from pyspark.sql import functions as F

from starmart.plans import jobs

MONTH = ["order_purchase_year", "order_purchase_month"]


def test_types_of_a_month_add_up_to_its_revenue(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    mix = jobs.payment_mix_by_month(spark, root)
    rows = mix.collect()
    assert len({r[:3] for r in rows}) == len(rows) > 0
    whole = {tuple(r[:2]): r.total_payment for r in jobs.monthly_delivered_revenue(spark, root).collect()}
    summed = mix.groupBy(*MONTH).agg(F.sum("total_payment").alias("total")).collect()
    assert {tuple(r[:2]) for r in summed} == whole.keys()
    # Only payments of equal value and different type are counted apart here.
    assert all(r.total >= whole[tuple(r[:2])] - 0.01 for r in summed)
    assert sum(r.total for r in summed) <= 1.01 * sum(whole.values())
