"""Tests for schema drift between versions of a document collection. All documents are synthetic."""

import json
from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from spendlake import cli, runtime
from spendlake.documents import drift
from tests.support import assert_rows

JSON_TYPES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    str: "string",
}
ESCAPED_NAMES = {
    "a": "a",
    "A": "A",
    "b-2": "b-2",
    'q":': 'q":',
    "é\\": "é\\",
    "a.A": "`a.A`",
    "": "``",
}
SCALARS = [None, True, False, 0, -12, 1.5e-30, "", "12", 'a":{"b', "\\", "x\ny"]


def generate_json_value(rng: Random, depth: int):
    if depth < 4 and rng.random() < 0.25:
        return [generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    if not depth or depth < 4 and rng.random() < 0.3:
        return {
            name: generate_json_value(rng, depth + 1)
            for name in rng.sample(list(ESCAPED_NAMES), rng.randrange(4))
        }
    return rng.choice(SCALARS)


def iter_json_paths(value, path: str = ""):
    children = (
        [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
    )
    if isinstance(value, dict):
        children = [
            (f"{path}.{ESCAPED_NAMES[name]}".removeprefix("."), item)
            for name, item in value.items()
        ]
    for child_path, child in children:
        yield child_path, JSON_TYPES.get(type(child))
        yield from iter_json_paths(child, child_path)


def write_editions(tmp_path, **versions: list[str]) -> dict[str, str]:
    for name, lines in versions.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    return {name: str(tmp_path / name) for name in versions}


def test_profiled_paths_match_python_traversal(spark, tmp_path):
    rng = Random(6)
    doc_ids_by_path = defaultdict(set)
    types_by_path = defaultdict(set)
    documents = [generate_json_value(rng, 0) for _ in range(600)] * 2 + [
        {"a": "\\" * 200_000, "A": list(range(20_000))}
    ]
    for doc_id, document in enumerate(documents):
        for path, json_type in iter_json_paths(document):
            doc_ids_by_path[path].add(doc_id)
            types_by_path[path].add(json_type)
    profile = drift.profile_json_paths(
        drift.read_document_versions(
            spark, write_editions(tmp_path, one=[" ", *map(json.dumps, documents)])
        )
    )
    assert_rows(
        profile,
        [
            ("one", path, len(doc_ids), sorted(types_by_path[path] - {None}))
            for path, doc_ids in doc_ids_by_path.items()
        ],
    )


def test_optional_fields_do_not_inflate_materialized_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path / "shared"))
    names = "abcdefghij"
    documents = [
        {name: "x" for bit, name in enumerate(names) if mask >> bit & 1}
        for mask in range(1024)
    ]
    profile = drift.profile_json_paths(
        drift.read_document_versions(
            spark, write_editions(tmp_path, one=[*map(json.dumps, documents)])
        )
    )
    assert_rows(profile, [("one", name, 512, ["string"]) for name in names])
    assert spark.read.parquet(str(tmp_path / "shared" / "*")).count() == len(names)


def test_supports_top_level_arrays_and_scalars(spark, tmp_path):
    lines = [
        '["x", "y", 1, {"a": 1}, {"a": null}]',
        "[null]",
        "[]",
        '"x"',
        "null",
        "7",
        '{"[]": true}',
    ]
    profile = drift.profile_json_paths(
        drift.read_document_versions(spark, write_editions(tmp_path, one=lines))
    )
    expected = [
        ("[]", 2, ["number", "object", "string"]),
        ("[].a", 1, ["number"]),
        ("`[]`", 1, ["boolean"]),
    ]
    assert_rows(profile.drop("edition"), expected)


def test_reports_schema_drift_and_parses_without_data_loss(spark, tmp_path):
    old = ['{"id": "007", "amount": "9999999999999999.99", "work": "w", "note": null}']
    new = [
        '{"id": "008", "amount": 9999999999999999.98, "works": ["x"], "note": "n"}',
        '{"works": []}',
    ]
    version_paths = write_editions(tmp_path, old=old, new=new)
    cli.main(
        [
            "document-drift",
            *version_paths.values(),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    expected = [
        ("id", 1, 1, ["string"], ["string"], "same"),
        ("amount", 1, 1, ["string"], ["number"], "retyped"),
        ("note", 1, 1, [], ["string"], "same"),
        ("work", 1, 0, ["string"], [], "removed"),
        ("works", 0, 2, [], ["array"], "added"),
        ("works[]", 0, 1, [], ["string"], "added"),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "report")), expected)
    schema = StructType.fromDDL("id string, amount decimal(18,2), work string")
    max_amount = Decimal("9999999999999999.99")
    records = drift.parse_documents(
        drift.read_document_versions(spark, version_paths),
        schema,
        {"work": ["works[0]"]},
    )
    assert_rows(
        records,
        [
            ("old", "007", max_amount, "w"),
            ("new", "008", max_amount - Decimal("0.01"), "x"),
            ("new", *[None] * 3),
        ],
    )


def test_empty_input_has_no_paths_and_malformed_json_raises(spark, tmp_path):
    assert_rows(
        drift.profile_json_paths(
            drift.read_document_versions(spark, write_editions(tmp_path, empty=[]))
        ),
        [],
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        drift.profile_json_paths(
            drift.read_document_versions(
                spark, write_editions(tmp_path, damaged=['{"a": '])
            )
        )
