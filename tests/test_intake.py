"""Tests for capture files, uploads and JSON requests. All inputs are synthetic; many are intentionally malformed."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowwarden.jobs.scoring import score_uploads
from flowwarden.models.detectors import Detectors
from flowwarden.schema import HEADER_NAMES
from flowwarden.sources import requests
from flowwarden.sources.storage import SnapshotTable
from flowwarden.sources.uploads import check_columns, parse_upload_lines
from tests.support import INF, NAN, assert_rows, timestamp_at, table

HEADER = ",".join(" " + name.removesuffix(".1") for name in (*HEADER_NAMES, "Label"))


def line(first_field: str = "1", label: str = "BENIGN") -> str:
    return ",".join([first_field, *["0"] * 77, label])


def build_capture_csv(*lines: str) -> str:
    return "\r\n".join([HEADER, *lines]) + "\r\n"


UPLOAD_CSV = """Note, Flow Duration ,Fwd Header Length,Fwd Header Length,idle min
say "hi",1e2,3,4,5

x,,3,4,5
x,1
"""


def test_each_upload_is_parsed_with_its_own_header(spark):
    uploads_df = table(
        spark,
        "uploads",
        [
            (1, timestamp_at(0), UPLOAD_CSV),
            (2, timestamp_at(0), None),
            (3, timestamp_at(0), "\n1"),
        ],
    )
    features = F.col("features")
    parsed_df = parse_upload_lines(uploads_df).select(
        "upload_id", "line_no", *(features[i] for i in (1, 34, 55, 77))
    )
    malformed_rows = [
        (upload_id, line_no, None, None, None, None)
        for upload_id, line_no in ((1, 4), (1, 5), (3, 2))
    ]
    assert_rows(parsed_df, [(1, 2, 100.0, 3.0, 4.0, 0.0), *malformed_rows])
    checks_df = check_columns(uploads_df).select(
        "upload_id", "n_missing", "n_extra", "is_compatible"
    )
    assert_rows(checks_df, [(1, 75, 2, False), (2, 78, 0, False), (3, 78, 0, False)])


def test_export_preserves_original_fields(spark, tiny_dir, folder):
    score_uploads(
        table(spark, "uploads", [(1, timestamp_at(0), UPLOAD_CSV)]),
        Detectors.load(spark, tiny_dir),
        folder,
    )
    export = pd.concat(
        pd.read_csv(path, dtype=str) for path in Path(folder).glob("export/*/*.csv")
    )
    first_row = export.set_index("line_no").loc["2"]
    assert (first_row["Flow Duration"], first_row["Fwd Header Length.1"]) == (
        "1e2",
        "4",
    )
    assert json.loads(first_row.other_columns)[0] == {
        "column": "Note",
        "value": 'say "hi"',
    }
    summary_df = SnapshotTable(spark, f"{folder}/summary").read()
    assert_rows(summary_df.select("upload_id", "n_flows", "n_errors"), [(1, 3, 2)])


def vector(*leading_values) -> list:
    return [*leading_values, *[1] * (78 - len(leading_values))]


def create_requests_df(spark, request_type: str, bodies: list):
    payloads = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return table(
        spark,
        "score_requests",
        [
            (i, 1, timestamp_at(0), request_type, payload)
            for i, payload in enumerate(payloads)
        ],
    )


def test_single_requests_get_first_matching_status(spark):
    named_features = dict(zip(HEADER_NAMES, vector("2.5")))
    valid_json = json.dumps({"features": vector()})
    cases = [
        *(
            (body, "bad_body")
            for body in (
                None,
                "",
                "{}",
                "[1]",
                valid_json[:-1],
                valid_json + " x",
                f"[{valid_json}]",
            )
        ),
        ({"features": json.dumps(vector())}, "wrong_length"),
        ({"features": None, **named_features}, "wrong_length"),
        ({"Flow Duration": "text"}, "missing_features"),
        *(
            ({"features": vector(NAN, value)}, "non_numeric")
            for value in (None, True, "", "1f", "1,2", [1], {})
        ),
        ({**named_features, "Idle Min": None}, "non_numeric"),
        *(
            ({"features": vector(value)}, "not_finite")
            for value in (NAN, -INF, "NaN", "Infinity", "1e999")
        ),
        ({**named_features, "remark": "extra"}, "ok"),
        ({"features": vector("2.5")}, "ok"),
    ]
    parsed = requests.parse_single_requests(
        create_requests_df(spark, "single", [body for body, _ in cases])
    )
    parsed = parsed.orderBy("request_id").collect()
    assert [row.status for row in parsed] == [status for _, status in cases]
    assert [row.features for row in parsed if row.features] == [vector(2.5)] * 2


def test_invalid_vector_does_not_invalidate_batch(spark):
    flows = [
        vector(),
        None,
        [1],
        vector(1, None, *[NAN] * 6),
        vector("x")[:5],
        vector(1, "-Infinity"),
    ]
    batches_df = create_requests_df(
        spark, "batch", [{"flows": flows}, {"flows": []}, {"flows": [vector()] * 7}]
    )
    statuses_df = (
        requests.parse_batch_requests(batches_df)
        .where("request_id < 2")
        .orderBy("request_id", "flow_index")
    )
    expected = [
        "ok",
        "wrong_length",
        "wrong_length",
        "non_numeric",
        "wrong_length",
        "not_finite",
        "bad_body",
    ]
    assert [row.status for row in statuses_df.collect()] == expected
    assert_rows(
        requests.find_batch_errors(batches_df.union(batches_df), max_flows=6),
        [
            (0, 1, "non_numeric", []),
            (0, 2, "wrong_length", []),
            (0, 3, "nan", [1, 2, 3, 4, 5]),
            (0, 4, "non_numeric", []),
            (0, 5, "infinite", [1]),
            (1, -1, "bad_body", []),
            (2, -1, "too_large", []),
        ],
    )


def test_nested_duplicate_keys_invalidate_one_flow_and_trailing_text_invalidates_batch(
    spark,
):
    bodies = [
        f'{{"flows":[{vector()},{{"a":1,"a":2}}]}}',
        f'{{"flows":[{vector()}]}},{{}}] junk',
    ]
    statuses_df = requests.parse_batch_requests(
        create_requests_df(spark.newSession(), "batch", bodies)
    ).drop("features")
    assert_rows(
        statuses_df, [(0, 0, "ok"), (0, 1, "wrong_length"), (1, -1, "bad_body")]
    )


@pytest.mark.parametrize(
    ("allowed", "left"), [("allow_nan", "infinite"), ("allow_infinite", "nan")]
)
def test_non_finite_values_can_be_allowed(spark, allowed, left):
    batches_df = create_requests_df(
        spark, "batch", [{"flows": [vector(NAN), vector(INF)]}]
    )
    assert_rows(
        requests.find_batch_errors(batches_df, **{allowed: True}).select("problem"),
        [(left,)],
    )
