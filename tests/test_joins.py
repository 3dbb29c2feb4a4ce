from tallyrank.operators.joins import broadcast_if_bounded


def _is_broadcast(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_follows_the_size_of_the_rows_not_of_their_files(spark, tmp_path):
    path = str(tmp_path / "words")
    spark.range(20_000).selectExpr("repeat('x', 100) AS word").coalesce(1).write.parquet(path)
    assert sum(f.stat().st_size for f in (tmp_path / "words").glob("*.parquet")) < 100_000
    words = spark.read.parquet(path)
    assert _is_broadcast(broadcast_if_bounded(words))
    assert not _is_broadcast(broadcast_if_bounded(words, max_bytes=100_000))


def test_empty_side_is_broadcast(spark):
    assert _is_broadcast(broadcast_if_bounded(spark.createDataFrame([], "page_id bigint")))
