"""Test encoder cache retention between tasks."""

from dataclasses import replace

import pyarrow as pa
import pytest

from chartloom.llm.encoder import Encoder
from tests.llm.corpus import generate_prose


@pytest.mark.parametrize("keep_warm", [True, False])
def test_cache_is_retained_after_task_only_with_keep_warm(spark, keep_warm):
    encoder = replace(Encoder.default(spark), keep_warm=keep_warm)
    texts = pa.array([generate_prose(1, 2000)])
    initial_ids = [ids.tolist() for ids, _ in encoder.encode(texts)]
    allocated_bytes = pa.total_allocated_bytes()
    encoder.end_task()
    assert (pa.total_allocated_bytes() == allocated_bytes) == keep_warm
    assert [ids.tolist() for ids, _ in encoder.encode(texts)] == initial_ids
