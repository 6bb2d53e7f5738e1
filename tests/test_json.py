"""The strict one-object test on hand-written lines."""

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import is_json_object, json_trim

# Lines made up for the test, broken ones included.
CASES = [
    ('{"a":1}', True),
    ("{}", True),
    ('  {"a": [1, {"b": "}"}]}\t\r\n', True),
    ('{"a":"caf\\u00e9 ü"}', True),
    ('{"a":1} trailing', False),
    ('{"a":1} {"b":2}', False),
    ('{"a":1}}', False),
    ('{"a":1}, {"b":2}', False),
    ('{"a":1}]', False),
    ('{"a":1}] , [{"b":1}', False),
    ("{'a':1}", False),
    ("\ufeff{}", False),
    ("null", False),
    ("[]", False),
    ('[{"order_id": "a"}]', False),
    ('{"order": {"name": "#', False),
    ("", False),
    ("   ", False),
    ("not json at all", False),
    ('{"a":NaN}', False),
    ('{"a":01}', False),
    ('{"a":1,}', False),
    ('{"a":"\x01"}', False),
    ('{"a":1,"a":2}', True),
    (" {}", False),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i INT, body STRING")
    rows = df.select("i", is_json_object(json_trim(F.col("body"))).alias("ok")).collect()
    return {r.i: r.ok for r in rows}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_strict_object(verdicts, index):
    text, expected = CASES[index]
    assert verdicts[index] is expected, text
