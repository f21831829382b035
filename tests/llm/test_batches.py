import pyarrow as pa
import pytest

from ridespan.llm import batches
from ridespan.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF, map_texts
from ridespan.session import session_settings


def collect_batch_sizes(spark, n_rows, text_bytes):
    def count_batch_rows(record_batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in record_batches)

    texts = spark.range(0, n_rows, numPartitions=1).selectExpr(
        f"repeat('a', {text_bytes}) AS text"
    )
    return [
        row.n_rows
        for row in map_texts(texts, count_batch_rows, "n_rows bigint").collect()
    ]


def test_batches_respect_byte_limit_and_isolate_oversized_texts(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    assert collect_batch_sizes(spark, 10, BATCH_BYTES // 4) == [4, 4, 2]
    assert collect_batch_sizes(spark, 2, BATCH_BYTES + 1) == [1, 1]


def test_user_configured_batch_limit_is_preserved(spark):
    with session_settings(spark, {BATCH_BYTES_CONF: str(2 * BATCH_BYTES)}):
        assert collect_batch_sizes(spark, 10, BATCH_BYTES // 4) == [8, 2]


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_SHARED_BYTES", 1000)
    with pytest.raises(ValueError, match="too large to broadcast"):
        batches.share(spark, bytes(1000))
