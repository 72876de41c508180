"""CSV ingestion and submissions: null tokens, header check and exact round trips."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from valora.plans.ingest import DRUG_FACT_SCHEMA, SUBMISSION_SCHEMA, ingest_csv, write_submission
from valora.sources.csv import HeaderMismatch, read_csv
from valora.sources.models import UnknownModelVersion, load_bundle


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_null_tokens_and_quoted_fields(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(f.name for f in DRUG_FACT_SCHEMA.fields)
    # Made-up rows for the test: quoted comma, doubled quote, line break, tab, null tokens.
    rows = [
        'd1," a, b ","x ""y""",NA,,null,NULL,N/A,NaN,"line\nbreak","\ttab",v,1.5',
        "d2,desc,comp,65%,2020-01-01,2019-01-01,a,b,c,d,e,f,",
    ]
    _write(os.path.join(base, "in"), header + "\n" + "\n".join(rows) + "\n")
    got = {r["drug_id"]: r for r in ingest_csv(spark, os.path.join(base, "in"), os.path.join(base, "t")).collect()}
    assert got["d1"]["description"] == " a, b " and got["d1"]["pharmaceutical_companies"] == 'x "y"'
    assert got["d1"]["reimbursement_rate"] is None and got["d1"]["marketing_declaration_date"] is None
    assert got["d1"]["marketing_status"] is None and got["d1"]["approved_for_hospital_use"] is None
    assert got["d1"]["marketing_authorization_process"] == "line\nbreak" and got["d1"]["dosage_form"] == "\ttab"
    assert got["d1"]["route_of_administration"] == "v" and got["d1"]["price"] == 1.5
    assert got["d2"]["price"] is None and got["d2"]["reimbursement_rate"] == "65%"


def test_header_mismatch_fails(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(base, "drug_id,other\nd1,x\n")
    schema = T.StructType([T.StructField("drug_id", T.StringType()), T.StructField("price", T.DoubleType())])
    with pytest.raises(HeaderMismatch):
        read_csv(spark, base, schema)


def test_submission_round_trip(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("a", 0.1 + 0.2), ("b", None), ("c", 1e-300), ("a", 12345.678901234567)]
    df = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    write_submission(spark, df, base, "latest")
    again = write_submission(spark, df, base, "latest")
    assert sorted(again.collect(), key=repr) == sorted(df.collect(), key=repr)
    with open(next(os.path.join(base, "submission_latest", f) for f in os.listdir(os.path.join(base, "submission_latest"))
                   if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "drug_id,price"


def test_unknown_model_version(spark):
    with pytest.raises(UnknownModelVersion):
        load_bundle(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "nope")
