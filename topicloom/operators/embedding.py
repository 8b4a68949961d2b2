"""Apply an embedding model to a text column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.models.embedders import EmbedFn, Embedder
from topicloom.operators.batches import to_list_array, slice_batches

_TEXTS_PER_CALL = 512


def embed_batch(embed: EmbedFn, texts: pa.Array, dims: int) -> np.ndarray:
    """Return one embedding row per text, with zeros for nulls. Duplicates within the batch are embedded once."""
    encoded = texts.dictionary_encode()
    unique_texts = encoded.dictionary.to_pylist()
    matrix = np.zeros((len(unique_texts) + 1, dims), np.float32)
    if unique_texts:
        vectors = np.asarray(embed(unique_texts))
        if vectors.shape != (len(unique_texts), dims):
            raise ValueError(
                f"The model answered {len(unique_texts)} texts with shape {vectors.shape}; dims is {dims}."
            )
        matrix[:-1] = vectors
    return matrix[np.asarray(encoded.indices.fill_null(len(unique_texts)))]


def embedding(text: Column | str, model: Embedder) -> Column:
    """The model's vector of each whole text as ``array<float>``; null for null."""

    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embed = model.load()
        for texts in slice_batches(batches, _TEXTS_PER_CALL):
            yield to_list_array(embed_batch(embed, texts, model.dims), texts.is_null())

    return F.arrow_udf(embed_texts, "array<float>").asNondeterministic()(text)
