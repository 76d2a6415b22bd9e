"""Values of legal but unusual review lines come through as they are written."""

from __future__ import annotations

import pytest

from termselect.sources.review_lines import quarantine_review_lines, scan_reviews, typed_reviews

# Lines made up for the test, with the category and text they hold.
WRITTEN = [
    ('{"reviewText":5,"reviewText":"5 stars"}', "Unknown", "5 stars"),
    ('{"category":7,"category":"3D"}', "3D", ""),
    ('{"category":"3D","meta":{"category":5}}', "3D", ""),
    ('{"category":"5.0","meta":{"category":5.00}}', "5.0", ""),
    ('{"category":[1e-05, "a 1e-05"]}', '[1e-05,"a 1e-05"]', ""),
    ('{"reviewText":{"a":1.50},"category":1.50}', "1.50", '{"a":1.50}'),
    ('{"category":1e-05,"reviewText":"say \\"2.50\\" \\\\"}', "1e-05", 'say "2.50" \\'),
    ('{"category":"[1.50] B","reviewText":true}', "[1.50] B", "true"),
    ('{"category":NaN,"reviewText":Infinity}', "NaN", "Infinity"),
    ('{"category":-Infinity,"reviewText":[NaN, "NaN"]}', "-Infinity", '[NaN,"NaN"]'),
    ('{"category":"\\"NaN\\"","reviewText":"NaN"}', '"NaN"', "NaN"),
    (r'{"category":["caf\u00e9"],"reviewText":"caf\u00e9"}', r'["caf\u00e9"]', "café"),
    (r'{"category":["a\/b", "\\", "\\\"\\"],"reviewText":"a\/b"}', r'["a\/b","\\","\\\"\\"]', "a/b"),
    (r'{"category":{"\u0061":1 , "n\n": [ "x\t" ]}}', r'{"\u0061":1,"n\n":["x\t"]}', ""),
    (r'{"c\u0061tegory":["Toys"],"reviewText":"[\"1\"]"}', '["Toys"]', '["1"]'),
    ('{"category":"B","overall":-Infinity,"reviewText":"-INF"}', "B", "-INF"),
]


@pytest.fixture
def written(spark):
    return spark.createDataFrame([(i, w[0]) for i, w in enumerate(WRITTEN)], "line_id long, line string")


def test_values_as_written(written):
    got = {r.line_id: (r.category, r.text) for r in scan_reviews(written).collect()}
    assert got == {i: w[1:] for i, w in enumerate(WRITTEN)}


def test_typed_values_as_written(written):
    got = {r.line_id: (r.category, r.review_text) for r in typed_reviews(written).collect()}
    assert got == {i: w[1:] for i, w in enumerate(WRITTEN)}


def test_other_spellings_of_infinity_are_invalid(spark):
    lines = [(i, f'{{"category":"B","overall":{v}}}') for i, v in enumerate(["-INF", "+Infinity", "+INF", "NaN", "Infinity"])]
    bad = quarantine_review_lines(spark.createDataFrame(lines, "line_id long, line string")).collect()
    assert {r.line_id: r.reason for r in bad} == dict.fromkeys(range(3), "invalid_json")


def test_wrongly_typed_members_are_null(spark):
    members = ['"overall":"NaN"', '"overall":"4.5"', '"overall":4.5', '"overall":4', '"overall":-Infinity', '"helpful":[1,null]', '"helpful":[1,2]']
    lines = spark.createDataFrame([(i, f'{{"category":"B",{m}}}') for i, m in enumerate(members)], "line_id long, line string")
    got = [(r.overall, r.helpful) for r in typed_reviews(lines).orderBy("line_id").collect()]
    assert got == [(None, None), (None, None), (4.5, None), (4.0, None), (float("-inf"), None), (None, None), (None, [1, 2])]


def test_very_long_line_with_many_escapes(spark):
    text = "\\u00e9\\n" * 100_000
    lines = spark.createDataFrame([(f'{{"reviewText":"{text}","category":1.50}}',)], "line string")
    row = scan_reviews(lines).first()
    assert (row.category, row.text) == ("1.50", "é\n" * 100_000)
