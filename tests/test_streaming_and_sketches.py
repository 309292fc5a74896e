"""Streaming restarts and the approximate reports, checked against exact batch answers."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caretrail.operators import reports, sketches
from caretrail.plans import flat as flat_plans
from caretrail.session import read_table
from caretrail.streaming import aggregates, ingest
from tests.conftest import data_dir


def split_table(source: str, parts: int) -> list[str]:
    """Copies of ``source`` cut into ``parts`` Parquet files, to arrive one by one (test input)."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="caretrail-arrivals-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(paths: list[str], upto: int, folder: str) -> None:
    """Make the first ``upto`` parts appear in ``folder``, as links."""
    os.makedirs(folder, exist_ok=True)
    for path in paths[:upto]:
        link = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(link):
            os.symlink(path, link)


def test_stream_repeat_visits_resumes_after_a_stop(spark):
    source = os.path.join(data_dir("sf0.01"), "fhir_encounter.parquet")
    parts = split_table(source, 4)
    schema = spark.read.parquet(source).schema
    arrivals = os.path.join(os.path.dirname(parts[0]), "arrivals")
    work = tempfile.mkdtemp(prefix="caretrail-stream-")
    checkpoint = os.path.join(work, "_checkpoint")
    for upto in (2, 4):  # stop after two files, then restart once all four have arrived
        arrive(parts, upto, arrivals)
        stream = ingest.read_stream(spark, arrivals, schema, files_per_trigger=1)
        aggregates.maintain_upserts(
            aggregates.visit_spans(stream), work, checkpoint, keep=F.col("num_visits") > 1
        ).awaitTermination()
    result = aggregates.latest_upserts(
        spark, work, "patient_id", "patient_id string, num_visits bigint, first_visit timestamp, last_visit timestamp"
    )
    expected = reports.nested_repeat_visits(spark.read.parquet(source))
    assert sorted(result.collect(), key=str) == sorted(expected.collect(), key=str)


def test_stream_bundle_ingest_resumes_and_equals_batch_load(spark):
    source = os.path.join(data_dir("sf0.01"), "bundle_files.parquet")
    parts = split_table(source, 3)
    schema = spark.read.parquet(source).schema
    arrivals = os.path.join(os.path.dirname(parts[0]), "arrivals")
    work = tempfile.mkdtemp(prefix="caretrail-ingest-")
    checkpoint = os.path.join(work, "_checkpoint")
    for upto in (1, 3, 3):  # one file, then the rest, then a rerun with nothing new
        arrive(parts, upto, arrivals)
        stream = ingest.read_stream(spark, arrivals, schema, files_per_trigger=1)
        ingest.ingest_bundles(stream, work, checkpoint).awaitTermination()
    batch = flat_plans.load_bundles(read_table(spark, data_dir("sf0.01"), "bundle_files"), tempfile.mkdtemp())
    for table in ("patients", "conditions", "encounters", "medications", "immunizations", "observations"):
        streamed = ingest.appended_table(spark, work, table, "id string")
        assert sorted(streamed.collect(), key=str) == sorted(spark.read.parquet(batch[table]).collect(), key=str)


def test_approx_top_diagnoses_bounds(spark):
    condition = read_table(spark, data_dir("sf0.01"), "fhir_condition")
    # A small summary capacity makes the bounds bite on this table.
    capacity = 40
    approx = {r["condition"]: r["occurrences"] for r in sketches.approx_top_diagnoses(condition, capacity=capacity).collect()}
    exact = {r[0]: r[1] for r in condition.where(F.col("code.text").isNotNull()).groupBy("code.text").count().collect()}
    total = sum(exact.values())
    error = total / (capacity + 1)
    assert len(approx) <= 10
    for label, estimate in approx.items():
        assert exact[label] - error <= estimate <= exact[label]
    tenth = sorted(exact.values(), reverse=True)[9]
    for label, count in exact.items():
        if count > tenth + 2 * error:
            assert label in approx
    # With the default capacity the counts are exact on a table this size.
    default = {r["condition"]: r["occurrences"] for r in sketches.approx_top_diagnoses(condition).collect()}
    assert all(default[label] == exact[label] for label in default)


def test_approx_quantiles_and_distinct_counts(spark):
    encounter = read_table(spark, data_dir("sf0.01"), "fhir_encounter")
    stays = encounter.select(
        F.col("class.code").alias("encounter_type"), reports.nested_stay_hours(encounter).alias("h")
    ).where(F.col("h").isNotNull())
    by_type: dict = {}
    for row in stays.collect():
        by_type.setdefault(row["encounter_type"], []).append(row["h"])
    for row in sketches.approx_length_of_stay_quantiles(encounter).collect():
        hours = by_type[row["encounter_type"]]
        assert row["encounter_count"] == len(hours)
        for q, value in ((0.5, row["p50_hours"]), (0.9, row["p90_hours"])):
            below = sum(h < value for h in hours) / len(hours)
            at_or_below = sum(h <= value for h in hours) / len(hours)
            assert below <= q + 0.01 and at_or_below >= q - 0.01

    condition = read_table(spark, data_dir("sf0.01"), "fhir_condition")
    exact = {
        r[0]: r[1]
        for r in condition.where(F.col("code.text").isNotNull() & F.col("subject.reference").isNotNull())
        .groupBy("code.text").agg(F.count_distinct("subject.reference")).collect()
    }
    approx = dict(sketches.approx_patients_per_diagnosis(condition).collect())
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


STREAM_PAIRS = [
    ("stream_weekday_volume", "nested_weekday_volume"),
    ("stream_high_utilizers", "nested_high_utilizers"),
    ("stream_monthly_blood_pressure", "nested_blood_pressure"),
    ("stream_repeat_visits", "nested_repeat_visits"),
    ("stream_bundle_ingest", "bundle_load"),
    ("stream_export_ingest", "export_load"),
]


@pytest.mark.parametrize("stream_job, batch_job", STREAM_PAIRS, ids=[p[0] for p in STREAM_PAIRS])
def test_stream_final_state_equals_batch(spark, stream_job, batch_job):
    from caretrail.plans import export as export_plans
    from caretrail.plans import nested as nested_plans
    from caretrail.plans import streams

    tables = data_dir("odd")
    batch_fn = next(getattr(m, batch_job) for m in (nested_plans, flat_plans, export_plans) if hasattr(m, batch_job))

    def rows(df):
        cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(df.select(*cols).collect(), key=str)

    assert rows(getattr(streams, stream_job)(spark, tables)) == rows(batch_fn(spark, tables))


def test_raw_bundle_files_stream_in_and_resume(spark, tmp_path):
    import json

    from caretrail.sources import bundles

    # Made-up bundles arriving as raw files, one per patient, in two waves.
    arrivals = tmp_path / "incoming"
    arrivals.mkdir()
    work = str(tmp_path / "out")
    checkpoint = str(tmp_path / "out" / "_checkpoint")

    def bundle(n):
        return {"resourceType": "Bundle", "entry": [
            {"resource": {"resourceType": "Patient", "id": f"p{n}"}},
            {"resource": {"resourceType": "Encounter", "id": f"e{n}", "subject": {"reference": f"urn:uuid:p{n}"},
                          "period": {"start": "2021-01-0%dT10:00:00Z" % (n + 1)}}},
        ]}

    for wave in ([0, 1], [2, 3, 4]):
        for n in wave:
            (arrivals / f"patient-{n}.json").write_text(json.dumps(bundle(n)), encoding="utf-8")
        stream = bundles.read_bundle_stream(spark, str(arrivals), files_per_trigger=2)
        ingest.ingest_bundles(stream, work, checkpoint).awaitTermination()
    encounters = ingest.appended_table(spark, work, "encounters", "id string")
    assert sorted((r["id"], r["patient_id"]) for r in encounters.collect()) == [(f"e{n}", f"p{n}") for n in range(5)]


def test_export_files_stream_in_with_line_numbers(spark, tmp_path):
    import json

    from caretrail.sources import export

    # Made-up export files arriving in two waves; one line is blank and one is cut short.
    arrivals = tmp_path / "export"
    arrivals.mkdir()
    work = str(tmp_path / "out")
    checkpoint = str(tmp_path / "out" / "_checkpoint")
    first = [json.dumps({"resourceType": "Patient", "id": f"p{i}"}) for i in range(3)]
    second = [json.dumps({"resourceType": "Condition", "id": "c1"}), "", '{"resourceType": "Cond']
    for name, lines in (("Patient-1.ndjson", first), ("Condition-1.ndjson", second)):
        (arrivals / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        stream = export.read_ndjson_stream(spark, str(arrivals), files_per_trigger=1)
        ingest.ingest_export(stream, work, checkpoint).awaitTermination()
    patients = ingest.appended_table(spark, work, "fhir_patient", "id string")
    assert sorted(r["id"] for r in patients.collect()) == ["p0", "p1", "p2"]
    quarantine = ingest.appended_table(spark, work, "quarantine", "path string, line_number bigint, reason string")
    assert sorted((r["path"].rsplit("/", 1)[-1], r["line_number"], r["reason"]) for r in quarantine.collect()) == [
        ("Condition-1.ndjson", 2, "blank"), ("Condition-1.ndjson", 3, "invalid")
    ]


def test_stream_jobs_read_tables_stored_as_folders(spark, tmp_path):
    from caretrail.plans import nested as nested_plans
    from caretrail.plans import streams

    # The same table written the usual Spark way, as a folder of part files.
    tables = str(tmp_path / "tables")
    read_table(spark, data_dir("sf0.01"), "fhir_encounter").repartition(3).write.parquet(
        os.path.join(tables, "fhir_encounter.parquet")
    )
    streamed = sorted(streams.stream_weekday_volume(spark, tables).collect())
    assert streamed == sorted(nested_plans.nested_weekday_volume(spark, tables).collect())
    assert sum(r["encounters"] for r in streamed) > 0


@pytest.mark.parametrize("stream_job, table", [
    ("stream_weekday_volume", "fhir_encounter"),
    ("stream_high_utilizers", "fhir_observation"),
    ("stream_monthly_blood_pressure", "fhir_observation"),
    ("stream_repeat_visits", "fhir_encounter"),
    ("stream_bundle_ingest", "bundle_files"),
    ("stream_export_ingest", "export_lines"),
])
def test_streams_follow_tables_that_grow_or_are_replaced(spark, tmp_path, stream_job, table):
    from caretrail.plans import export as export_plans
    from caretrail.plans import nested as nested_plans
    from caretrail.plans import streams

    batch_job = dict(STREAM_PAIRS)[stream_job]
    batch_fn = next(getattr(m, batch_job) for m in (nested_plans, flat_plans, export_plans) if hasattr(m, batch_job))
    tables = str(tmp_path / "tables")
    rows = read_table(spark, data_dir("odd"), table)
    steps = [("overwrite", 1), ("append", 1), ("overwrite", 2)]  # first load, more rows, another load in their place
    runs = set()
    for mode, parts in steps:
        rows.repartition(parts).write.mode(mode).parquet(os.path.join(tables, f"{table}.parquet"))
        streamed = sorted(getattr(streams, stream_job)(spark, tables).collect(), key=str)
        expected = sorted(batch_fn(spark, tables).collect(), key=str)
        if stream_job == "stream_monthly_blood_pressure":  # a mean may differ in its last digit by the order of rows
            assert [r[0] for r in streamed] == [r[0] for r in expected]
            assert [r[1] for r in streamed] == pytest.approx([r[1] for r in expected])
        else:
            assert streamed == expected
        runs.add(streams._folders(spark, stream_job, tables, table)[0])
    assert len(runs) == 2  # rows added went to the run that was there
