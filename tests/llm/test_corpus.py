import pytest

import corpus_pipeline
from gaugecast.llm.corpus import ARROW_BATCH_BYTES, configure_arrow_batch_size


@pytest.mark.parametrize("own_limit, used_limit", [(None, "4m"), ("1m", "1m")])
def test_interrupted_pipeline_restores_arrow_batch_size(
    spark, tiny, monkeypatch, own_limit, used_limit
):
    def interrupt_pipeline(session, docs, data_dir):
        configure_arrow_batch_size(session)
        raise InterruptedError(session.conf.get(ARROW_BATCH_BYTES))

    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES, own_limit)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("stop", interrupt_pipeline), *corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError, match=used_limit):
        corpus_pipeline.run(session, tiny)
    assert session.conf.get(ARROW_BATCH_BYTES, None) == own_limit
