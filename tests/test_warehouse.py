"""Tables and reports published by name: later sessions, reruns and a load that fails."""

from __future__ import annotations

import pytest

from caretrail.plans import flat
from tests.compare import assert_same


def test_later_sessions_read_all_names_and_a_failed_load_changes_none(spark, sf001, odd, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS wards")
    spark.sql("CREATE OR REPLACE VIEW wards.top_diagnoses AS SELECT 1 AS old")
    spark.range(3).write.mode("overwrite").saveAsTable("wards.other")
    assert assert_same(flat.publish_flat_warehouse(spark, odd, "wards"), odd, flat.PUBLISH_FLAT_WAREHOUSE_SQL) == 16
    assert assert_same(flat.publish_flat_warehouse(spark, sf001, "wards"), sf001, flat.PUBLISH_FLAT_WAREHOUSE_SQL) == 16

    later = spark.newSession()
    assert_same(later.table("wards.top_diagnoses"), sf001, flat.FLAT_TOP_DIAGNOSES_SQL)
    assert_same(later.table("wards.patients"), sf001, flat.FLATTEN_PATIENTS_SQL)
    assert later.table("wards.other").count() == 3

    models = flat.flat_models
    failing = spark.range(1).selectExpr("assert_true(id > 0) is null as broken")
    monkeypatch.setattr(flat, "flat_models", lambda tables: models(tables) | {"repeat_visits": failing})
    with pytest.raises(Exception, match="is not true"):
        flat.publish_flat_warehouse(spark, odd, "wards")
    assert_same(later.table("wards.patients"), sf001, flat.FLATTEN_PATIENTS_SQL)
    assert_same(later.table("wards.top_diagnoses"), sf001, flat.FLAT_TOP_DIAGNOSES_SQL)
