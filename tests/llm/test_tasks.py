import pytest

from flatworth.llm.tasks import BATCH_BYTES, flat_map_batches, text_bytes

ROW_BYTES = 10_000


@pytest.mark.parametrize("chosen", [None, 100_000])
def test_arrow_batch_size_is_bounded(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)

    def measure_batch(texts):
        return {"rows": [len(texts)], "bytes": [texts.get_total_buffer_size()]}

    df = session.range(0, 2000, 1, 1).selectExpr(
        f"rpad(string(id), {ROW_BYTES}, 'x') AS text"
    )
    batch_stats = flat_map_batches(
        df, measure_batch, "rows bigint, bytes bigint", text_bytes()
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert (
        max(batch.bytes for batch in batch_stats)
        <= (chosen or BATCH_BYTES) + 2 * ROW_BYTES
    )
