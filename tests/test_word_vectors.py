"""Tests for training, saving and reusing word vectors, using synthetic integer term IDs."""

import numpy as np
import pyarrow as pa
import pytest

from chartloom.models.embedding import Embedding
from chartloom.models.terms import TermMatrix
from chartloom.plans import prediction
from chartloom.runtime import files
from chartloom.runtime.workspace import stage

# The term IDs of the two topics differ only in their high bits.
TOPICS = (2**40, 2**41)


def test_term_matrix_matches_dense_multiplication_and_skips_unknown_terms():
    rng = np.random.default_rng(0)
    vocabulary = rng.permutation(np.arange(-20, 20))
    docs = [rng.choice(60, i % 9, False) - 30 for i in range(50)]
    dense = np.array([np.isin(vocabulary, doc) for doc in docs[5:]])
    matrix = TermMatrix(pa.array(docs, pa.list_(pa.int64()))[5:], vocabulary)
    term_vectors = rng.normal(size=(40, 3))
    doc_vectors = rng.normal(size=(45, 3))
    assert matrix.times(term_vectors) == pytest.approx(dense @ term_vectors)
    assert matrix.transposed_times(doc_vectors) == pytest.approx(dense.T @ doc_vectors)


def test_embedding_load_rejects_legacy_format_without_vocabulary(spark, tmp_path):
    files.write_arrays(spark, str(tmp_path / "vectors.npz"), vectors=np.zeros((4, 2)))
    with pytest.raises(ValueError, match="older format"):
        Embedding.load(spark, str(tmp_path / "vectors.npz"))
