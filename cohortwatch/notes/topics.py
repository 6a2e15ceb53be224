"""Latent semantic analysis (LSA): a truncated SVD of the TF-IDF matrix X, without centring.

X has one row per student but only one column per vocabulary term. Its right singular vectors are
the eigenvectors of the Gram matrix X'X, which the executors aggregate in one pass and whose size
depends only on the vocabulary. The decomposition is therefore exact for any number of students.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.names import STUDENT
from cohortwatch.notes.documents import Documents
from cohortwatch.notes.terms import VOCABULARY_SIZE, Vocabulary
from cohortwatch.operators.matrices import sum_arrays, to_list_array
from cohortwatch.operators.small_tables import local_table
from cohortwatch.session import ship_package
from cohortwatch.sources.scratch import materialize

TOPIC_VECTOR = "tfidf_svd"
COMPONENTS = 60

# Maximum dimension of X'X, which every task holds in memory (128 MB at this size).
_MAX_TERMS = 4096
_DENSE_ROWS = 1024
# Eigenvalues below this fraction of the largest are rounding error, beyond the rank of X.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and its SVD components. ``loadings`` has one row per fitted component."""

    vocabulary: Vocabulary
    loadings: list[list[float]]
    singular_values: list[float]
    components: int

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, vectors: DataFrame, components: int = COMPONENTS
    ) -> TopicModel:
        """Fit a truncated SVD to the matrix whose rows are the vocabulary's TF-IDF ``vectors``."""
        num_terms = len(vocabulary.terms)
        if num_terms > _MAX_TERMS:
            raise ValueError(f"components can be fitted on at most {_MAX_TERMS} terms")
        singular_values, loadings = _decompose(
            _gram_matrix(vectors, num_terms), components
        )
        return cls(vocabulary, loadings.tolist(), singular_values.tolist(), components)

    def project(
        self, documents: Documents, vectors: DataFrame | None = None
    ) -> DataFrame:
        """Project each document onto the components, producing ``tfidf_svd``.

        Components beyond the rank are 0, and a document with no vocabulary terms gets a zero
        vector. Pass the documents' ``vectors`` if they are already computed.
        """
        basis = np.zeros((len(self.vocabulary.terms), self.components))
        for component, loadings in enumerate(self.loadings):
            basis[:, component] = loadings

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, matrix in _iter_dense_chunks(batch, len(basis)):
                    yield pa.record_batch(
                        {STUDENT: ids, TOPIC_VECTOR: to_list_array(matrix @ basis)}
                    )

        vectors = self.vocabulary.vectors(documents) if vectors is None else vectors
        ship_package(vectors.sparkSession)
        schema = (
            f"{STUDENT} {dict(vectors.dtypes)[STUDENT]}, {TOPIC_VECTOR} array<double>"
        )
        return vectors.mapInArrow(project_batches, schema)

    def term_loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and term, for interpreting the components."""
        rows = [
            (component, term, loading, self.singular_values[component])
            for component, loadings in enumerate(self.loadings)
            for term, loading in zip(self.vocabulary.terms, loadings, strict=True)
        ]
        schema = "component int, term string, loading double, singular_value double"
        return local_table(spark, rows, schema)


def fit_and_project(
    documents: Documents,
    stop_words: Sequence[str],
    train_students: DataFrame | None = None,
    components: int = COMPONENTS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> tuple[TopicModel, DataFrame]:
    """Return a model fitted on ``train_students`` (default: all) and every document's projection.

    Both steps use the TF-IDF vectors, so they are materialized to avoid recomputation.
    """
    train_documents = (
        documents if train_students is None else documents.of_students(train_students)
    )
    vocabulary = Vocabulary.fit(train_documents, stop_words, vocabulary_size)
    vectors = materialize(vocabulary.vectors(documents), "tfidf-vectors")
    train_vectors = (
        vectors
        if train_students is None
        else vectors.join(train_students, STUDENT, "left_semi")
    )
    model = TopicModel.fit(vocabulary, train_vectors, components)
    return model, model.project(documents, vectors)


def _iter_dense_chunks(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the batch's student IDs and their dense rows of X, in chunks of ``_DENSE_ROWS``."""
    for start in range(0, batch.num_rows, _DENSE_ROWS):
        chunk = batch.slice(start, _DENSE_ROWS)
        lengths = chunk["indices"].value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(chunk.num_rows), lengths)
        matrix = np.zeros((chunk.num_rows, width))
        matrix[row_indices, chunk["indices"].flatten().to_numpy()] = (
            chunk["weights"].flatten().to_numpy()
        )
        yield chunk[STUDENT], matrix


def _gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    def partial_gram_matrices(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for _, matrix in _iter_dense_chunks(batch, width):
            yield 0, matrix.T @ matrix

    return (
        sum_arrays(vectors, partial_gram_matrices)
        .get(0, np.zeros(width * width))
        .reshape(width, width)
    )


def _decompose(gram: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and vectors, with each vector's largest-magnitude entry > 0."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero_indices = np.flatnonzero(
        eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0.0)
    )
    top_indices = nonzero_indices[::-1][:components]
    vectors = eigenvectors[:, top_indices].T
    signs = np.array(
        [np.sign(vector[np.abs(vector).round(12).argmax()]) for vector in vectors]
    )
    return np.sqrt(eigenvalues[top_indices]), vectors * signs[:, None]
