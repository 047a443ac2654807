"""Hand-built cases of city names, complaint words and product versions. All names and texts are made up."""

from __future__ import annotations

import datetime as dt

from starmart.plans.versioned_facts import VERSION_COLUMNS, versions_on
from starmart.plans.wording import complaint_words_by_category, conform_city_names

D = dt.date


def cities(spark, places):
    buyers = spark.createDataFrame(places, "customer_state string, customer_city string")
    return conform_city_names(buyers, spark.createDataFrame([("SP", "são paulo")], "seller_state string, seller_city string"))


def test_spellings_of_a_city_get_its_most_common_name(spark):
    places = [("SP", "são paulo"), ("SP", " SAO  PAULO"), ("SP", "SAO PAULO"), ("SP", "sa\u0303o paulo"), ("RJ", "SAO PAULO"), (None, "sao paulo"), ("SP", None)]
    found = cities(spark, places)
    names = {(r.state, r.city): (r.conformed_city, r.source_rows) for r in found.collect()}
    assert names == {
        ("SP", "são paulo"): ("são paulo", 2), ("SP", " SAO  PAULO"): ("são paulo", 1), ("SP", "SAO PAULO"): ("são paulo", 1),
        ("SP", "sa\u0303o paulo"): ("são paulo", 1), ("RJ", "SAO PAULO"): ("SAO PAULO", 1), (None, "sao paulo"): ("sao paulo", 1),
    }


def test_ties_take_the_shorter_then_the_last_name(spark):
    found = cities(spark, [("X", "Ab"), ("X", "aB"), ("Y", "x\u0302"), ("Y", "X")])
    assert {(r.state, r.conformed_city) for r in found.collect() if r.state != "SP"} == {("X", "aB"), ("Y", "X")}


def test_complaint_words_count_reviews_once_per_category(spark):
    orders = spark.createDataFrame([("o1", "toys"), ("o1", "toys"), ("o1", "art"), ("o2", "toys"), ("o3", "toys")], "order_id string, product_category_name_english string")
    reviews = [
        ("r1", "o1", 1, None, "Péssimo, PÉSSIMO! 2 dias"), ("r1", "o1", 1, None, "Péssimo, PÉSSIMO! 2 dias"),
        ("r1", "o2", 5, "dias", None), ("r2", "o3", 5, None, None), ("r3", "o9", 1, "lost", None),
    ]
    schema = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"
    found = complaint_words_by_category(orders, spark.createDataFrame(reviews, schema))
    assert sorted(map(tuple, found.collect())) == [
        ("art", "2", 1, 1, 1.0), ("art", "dias", 1, 1, 1.0), ("art", "péssimo", 1, 1, 1.0),
        ("toys", "2", 1, 1, 2.0), ("toys", "dias", 2, 1, 1.0), ("toys", "péssimo", 1, 1, 2.0),
    ]


def test_a_day_has_one_version_however_many_there_are(spark):
    spans = [(D(2022, 3, 1), D(2022, 3, 1), 1), (D(2022, 3, 1), D(2022, 5, 1), 2), (D(2022, 5, 1), D(2022, 5, 1), 1),
             (D(2022, 5, 1), D(9999, 12, 31), 2)]
    rows = [("p", n, 1.0, 1.0, 1.0, 1.0, 1.0, start, end, seq) for n, (start, end, seq) in enumerate(spans)]
    schema = "product_id string, product_unique_id long, " + ", ".join(f"{c} double" for c in VERSION_COLUMNS[1:-2])
    history = spark.createDataFrame(rows, schema + ", rowstartdate date, rowenddate date, change_seq long")
    days = [D(2021, 1, 1), D(2022, 3, 1), D(2022, 4, 30), D(2022, 5, 1), D(2023, 1, 1)]
    asked = spark.createDataFrame([("p", d) for d in days + days] + [("unknown", days[0])], "product_id string, day date")
    assert sorted((r.day, r.product_unique_id) for r in versions_on(history, asked).collect()) == list(zip(days, [1, 1, 1, 3, 3]))
