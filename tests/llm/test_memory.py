"""What Python workers hold stays bounded, however long and varied the texts are."""

import os

import numpy as np
import pyarrow as pa

import corpus_pipeline
from docharvest.llm.packing import Encoder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_stages_hand_long_texts_to_python_in_small_batches(spark):
    text_bytes, texts = 1 << 20, 12
    docs = spark.range(texts).selectExpr("id as doc_id", f"repeat(chr(97 + id), {text_bytes}) as text").coalesce(1)

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["texts", "bytes"])

    before = spark.conf.get(BATCH_SETTING)
    try:
        kept = corpus_pipeline.distinct_texts(spark, docs, "")
        found = kept.coalesce(1).mapInArrow(measure, "texts bigint, bytes bigint").collect()
    finally:
        spark.conf.set(BATCH_SETTING, before)
    assert sum(r.texts for r in found) == texts
    assert max(r.bytes for r in found) < corpus_pipeline.BATCH_BYTES + 2 * text_bytes


def test_tokenizer_keeps_a_bounded_number_of_pieces():
    encoder = Encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = [" ".join(f"w{1000 * i + k}" for k in range(1000)) for i in range(120)]
    texts += texts[:2]
    got = list(encoder.encode(texts))
    assert len(encoder.known) < 60_000
    for i in (0, 60, 119, 121):
        assert np.frombuffer(got[i], "<u4").tolist() == encoder.tokenizer.encode(texts[i], add_special_tokens=False).ids
