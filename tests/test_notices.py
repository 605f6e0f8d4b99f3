from fundtide import notices


def test_warnings_are_written_to_parquet_when_log_limit_is_exceeded(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(notices, "MAX_LOGGED", 2)
    notices.log_warnings(spark.range(5), "case %s")
    *warning_messages, path_message = caplog.messages
    assert warning_messages == ["case 0", "case 1"]
    assert spark.read.parquet(path_message.split()[-1]).count() == 5
