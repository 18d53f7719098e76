"""Field uniformity, health, yield and revenue."""

import pytest
from pyspark.sql import functions as F

from fieldscope.operators import agronomy


def _constants(spark, region="Custom Setup"):
    fields = spark.createDataFrame([("F1", region, None, None, None, None, None)],
                                   "field_id string, region string, tgw_grams double, grains_per_head int, "
                                   "price_per_tonne double, currency string, tile_area_m2 double")
    return agronomy.field_constants(spark, fields)


def test_report_example(spark):
    counts = spark.createDataFrame([("F1", n) for n in (42, 37, 51, 44)], "field_id string, n bigint")
    r = agronomy.field_report(counts, _constants(spark)).first()
    assert (r.n_images, r.total_count, r.mean_count) == (4, 174, 43.5)
    assert r.cv == pytest.approx(11.5516, abs=1e-4)
    assert r.health == "Green" and r.yield_t_ha == 1.4616
    assert r.revenue_per_ha == pytest.approx(321.552)
    assert r.currency == "USD" and r.region == "Custom Setup"


@pytest.mark.parametrize("pair,cv,health", [((85, 115), 15.0, "Yellow"), ((70, 130), 30.0, "Yellow"),
                                            ((69, 131), 31.0, "Red"), ((0, 0), 0.0, "Green")])
def test_uniformity_bands(spark, pair, cv, health):
    counts = spark.createDataFrame([("F1", n) for n in pair], "field_id string, n bigint")
    r = agronomy.field_uniformity(counts).withColumn("h", agronomy.health_status(F.col("cv"))).first()
    assert r.cv == pytest.approx(cv) and r.h == health


def test_region_matching_and_overrides(spark):
    fields = spark.createDataFrame(
        [("A", " fRaNcE ", None, None, None, None, None), ("B", "Atlantis", None, None, None, None, None),
         ("C", None, 47.5, None, 300.0, "EUR", 0.25)],
        "field_id string, region string, tgw_grams double, grains_per_head int, price_per_tonne double, "
        "currency string, tile_area_m2 double")
    uploads = spark.createDataFrame([("D",)], "field_id string")
    rows = {r.field_id: r for r in agronomy.field_constants(spark, fields, uploads).collect()}
    assert rows["A"].region == "France" and rows["A"].tgw_grams == 50.0 and rows["A"].currency == "EUR"
    assert rows["B"].region == "Custom Setup" and rows["D"].region == "Custom Setup"
    assert (rows["C"].tgw_grams, rows["C"].grains_per_head, rows["C"].price_per_tonne,
            rows["C"].currency, rows["C"].tile_area_m2) == (47.5, 40, 300.0, "EUR", 0.25)
