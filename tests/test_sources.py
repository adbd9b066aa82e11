import json
import os

import pytest
from pyspark.errors import AnalysisException

from squall.ml.models import export_csv
from squall.operators.storms import clean_observations
from squall.plans.storms import csv_schema_check
from squall.sources.files import csv_scan_infer
from squall.sources.kafka import kafka_stream


def test_csv_with_inference_cleans_like_parquet(spark, odd_dir, scratch):
    # Null text would come back as the ordinary text NA, so keep rows whose text columns are set.
    raw = spark.read.parquet(f"{odd_dir}/storm_observations.parquet").dropna(
        subset=["storm_id", "name", "Status", "obs_time"])
    # Write the table as the exporter would: a header CSV whose nulls read NA.
    (raw.write.option("header", "true").option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch}/storms"))
    inferred = csv_scan_infer(spark, f"{scratch}/storms")
    assert dict(inferred.dtypes)["InitialMax"] == "string"
    want = sorted(tuple(r) for r in clean_observations(raw).drop("obs_time", "name", "Status", "storm_id").collect())
    got = sorted(tuple(r) for r in clean_observations(inferred).drop("obs_time", "name", "Status", "storm_id").collect())
    assert got == want


def test_export_csv_writes_vectors_as_json_arrays(spark, scratch):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, Vectors.dense([0.25, 0.75]), [1.0, 2.0])],
                               ["_c0", "probability", "features"])
    export_csv(df, f"{scratch}/export")
    row = spark.read.option("header", "true").csv(f"{scratch}/export").first()
    assert json.loads(row.probability) == [0.25, 0.75] and json.loads(row.features) == [1.0, 2.0]


def test_kafka_stream_uses_the_kafka_source(spark):
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        kafka_stream(spark, "localhost:9092", "payments", max_offsets_per_trigger=100)


def test_offset_specs_are_kafka_json():
    from squall.sources.kafka import offset_specs

    start, end = offset_specs("payments", {3: (10, 200), 0: (0, 5)})
    assert json.loads(start) == {"payments": {"0": 0, "3": 10}}
    assert json.loads(end) == {"payments": {"0": 5, "3": 200}}


def test_csv_schema_check_judges_trimmed_filled_fields(spark, scratch):
    os.makedirs(scratch)
    with open(f"{scratch}/old.csv", "w") as f:
        f.write(",a,b,c,when\n1, 5 ,1.5,NA,2026-01-02T03:00:00Z\n2,  ,7,3,2026-01-02T09:00:00Z\n")
    with open(f"{scratch}/new.csv", "w") as f:
        f.write(",a,c\n1,3000000000,\n2,4,\n")
    found = {r.column_name: tuple(r)[1:] for r in csv_schema_check(spark, f"{scratch}/old.csv", f"{scratch}/new.csv").collect()}
    assert found == {"_c0": ("int", "int", 2, 2, True), "a": ("int", "bigint", 1, 2, False), "b": ("double", None, 2, None, False),
                     "c": ("string", "string", 2, 0, True), "when": ("timestamp", None, 2, None, False)}
