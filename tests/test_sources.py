"""Sources and sinks: file topics, text lines with carriage returns, console output."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import lines, rows, topic


def test_file_topic_round_trip_keeps_values_exactly(spark):
    # made-up log lines for the test: empty, padded, carriage return, non-ASCII junk
    values = ["1,2,3,pv,100", "", " 1,2,3,pv,100 ", "1,2,3,pv,100\r", "ünïcødé ☃ junk", "x" * 4000]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    path = os.path.join(tempfile.mkdtemp(prefix="tidemark-topic-"), "topic")
    messages = topic.as_messages(df)
    assert [r.key for r in messages.collect()] == [None] * len(values)
    topic.write_topic(messages, path=path)
    assert sorted(r.value for r in spark.read.parquet(path).collect()) == sorted(values)


def test_behaviour_lines_are_judged_whole_and_kept_verbatim(spark):
    # made-up log lines for the test; the last number is the smallest that 64 bits hold
    good = ["1,2,3,pv,100", ",,,,-5", " 1,2\n,é,pv ,9223372036854"]
    bad = [None, "", "1,2,3,pv", "1,2,3,pv,100,", "1,2,3,pv,100\n", "1,2,3,pv,-", "1,2,3,pv,9223372036855", "1,2,3,pv,-9223372036854775808"]
    parsed = lines.parse_behavior(spark.createDataFrame([(v,) for v in good + bad], "value string"))
    got = lines.behavior_rows(parsed).select("user_id", "item_id", "category_id", "behavior", F.unix_seconds("ts").cast("string")).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(v.split(",")) for v in good)
    rejected = {r.line: r.reason for r in lines.rejected_lines(parsed).collect()}
    assert rejected.keys() == set(bad) and rejected[bad[-1]] == "epoch seconds out of range"


def test_text_lines_split_on_newline_only(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-text-")
    with open(os.path.join(folder, "part.txt"), "w", newline="") as f:
        f.write("a,b\r\nplain\n\nlast")
    got = [r.value for r in lines.read_lines(spark, folder).collect()]
    assert got == ["a,b\r", "plain", "", "last"]


def test_console_prints_a_table(spark, capsys):
    rows.write_console(spark.createDataFrame([(1, "a")], "n int, s string"), label="sample")
    out = capsys.readouterr().out
    assert "sample" in out
    assert "|1  |a  |" in out


def test_only_a_missing_folder_reads_as_empty(spark, tmp_path):
    from tidemark.sources.tables import read_if_written

    assert read_if_written(spark, f"{tmp_path}/none", "a int").count() == 0
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "part-0.parquet").write_text("made up for the test: no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, f"{tmp_path}/store", "a int").collect()
