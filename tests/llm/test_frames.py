"""Tests for the size of the Arrow batches that text transformations pass to Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsim.llm.frames import (
    BATCH_BYTES,
    flat_map_texts,
    make_text_udf,
    with_struct_fields,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_processes_all_texts_in_size_limited_batches(spark, configure, own_limit):
    def get_batch_bytes(texts):
        return [np.full(len(texts), texts.get_total_buffer_size())]

    limit = own_limit or BATCH_BYTES
    configure({MAX_BATCH_BYTES_KEY: str(limit)})
    docs = spark.range(3000, numPartitions=1).selectExpr(
        "id AS doc_id", "rpad(id, 10000, ' word') AS text"
    )
    for transform in (
        lambda: with_struct_fields(
            docs, make_text_udf(get_batch_bytes, "held BIGINT")("text")
        ),
        lambda: flat_map_texts(
            docs, lambda batch: get_batch_bytes(batch["text"]), "held BIGINT"
        ),
    ):
        if own_limit is None:
            spark.conf.unset(MAX_BATCH_BYTES_KEY)
        n_rows, max_batch_bytes = (
            transform().select(F.count("*"), F.max("held")).first()
        )
        assert n_rows == 3000 and max_batch_bytes == pytest.approx(limit, rel=0.05)
