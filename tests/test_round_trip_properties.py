"""Round trips keep rows: random text through the CSV, JSON and XML writers and readers."""

import os
import uuid

from hypothesis import given, settings, strategies as st

from tablekit.sinks.files import write, write_csv
from tablekit.sources.files import read_csv, read_json
from tests.conftest import rows_of

text = st.one_of(
    st.none(),
    st.just("\\N"),
    st.text(alphabet=st.sampled_from(list('ab ,;|"\'\\\nßΣǅ€')), max_size=8),
)
rows = st.lists(st.tuples(st.integers(-5, 5), text, text), min_size=1, max_size=6)
SCHEMA = "k int, a string, b string"


@settings(max_examples=10, deadline=None)
@given(rows)
def test_csv_round_trip_keeps_rows(spark, tmp_path_factory, data):
    df = spark.createDataFrame(data, SCHEMA)
    path = os.path.join(str(tmp_path_factory.mktemp("csv")), uuid.uuid4().hex)
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, header=True, multiline=True, keep_empty=True)
    assert rows_of(back) == rows_of(df)


@settings(max_examples=10, deadline=None)
@given(rows)
def test_json_round_trip_keeps_rows(spark, tmp_path_factory, data):
    df = spark.createDataFrame(data, SCHEMA)
    path = os.path.join(str(tmp_path_factory.mktemp("json")), uuid.uuid4().hex)
    write(df, path, fmt="json")
    assert rows_of(read_json(spark, path, schema=df.schema)) == rows_of(df)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_xml_round_trip_keeps_rows(spark, tmp_path_factory, data):
    from tablekit.sources.files import read_xml

    df = spark.createDataFrame(data, SCHEMA)
    path = os.path.join(str(tmp_path_factory.mktemp("xml")), uuid.uuid4().hex)
    df.write.option("rowTag", "r").xml(path)
    assert rows_of(read_xml(spark, path, "r", schema=df.schema)) == rows_of(df)
