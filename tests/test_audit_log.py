from surgeline.sources.feeds import read_audit_log, write_audit_log


def test_audit_lines_round_trip_losslessly(spark, scratch):
    # Made-up field values chosen to break naive CSV.
    rows = [("a,b", "happy", '1704067201.5'), ('say "hi"', "sad", None), ("line\nbreak", "unknown", ""),
            ("  padded  ", "positive", " 12:30 "), (None, "negative", "x"), ("", "", ""),
            ("a\rb", "c\r\nd", "\\N"), ("\\", "\\\\N", "N")]
    df = spark.createDataFrame(rows, "user_id string, emoji_type string, timestamp string")
    path = f"{scratch}/audit"
    write_audit_log(df, path)
    back = read_audit_log(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
