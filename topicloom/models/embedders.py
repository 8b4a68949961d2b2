"""Embedding models. Any object with ``name``, ``dims`` and ``load`` can be used as an embedder."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np

EmbedFn = Callable[[Sequence[str]], np.ndarray]

# The instruction that instruction-tuned embedding models expect before every text.
RETRIEVAL_INSTRUCTION = "Represent the query for retrieval: "


class Embedder(Protocol):
    """A lightweight, picklable model configuration. Weights are loaded on the executors, once per task."""

    name: str
    dims: int

    def load(self) -> EmbedFn:
        """Return a function that maps texts to a matrix of shape ``(len(texts), dims)``."""


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@dataclass(frozen=True)
class FakeEmbedder:
    """A fake model for dry runs that derives full-size, deterministic pseudo-random vectors from the text.

    Component ``i`` (1-based) is ``(a*i*i + b*i) mod 65521 - 32760``, where ``a`` and ``b`` are the first and the
    next seven hex digits of the text's MD5.
    """

    dims: int = 1352
    name: str = "Fake Embeddings"

    def load(self) -> EmbedFn:
        modulus = 65521
        index = np.arange(1, self.dims + 1, dtype=np.uint32) % modulus

        def fast_mod(values: np.ndarray) -> np.ndarray:
            # NumPy has a vectorised division but no vectorised remainder.
            return values - values // modulus * modulus

        def embed(texts: Sequence[str]) -> np.ndarray:
            seeds = np.array(
                [
                    (int(digest[:7], 16), int(digest[7:14], 16))
                    for digest in map(_md5, texts)
                ],
                np.uint32,
            )
            a, b = np.hsplit(fast_mod(seeds.reshape(-1, 2)), 2)
            return np.subtract(
                fast_mod(fast_mod(a * index + b) * index),
                modulus // 2,
                dtype=np.float32,
            )

        return embed


@dataclass(frozen=True)
class DigestEmbedder:
    """A small fake model whose output is easy to reproduce in SQL.

    Component ``i`` (0-based) is the first four hex digits of ``MD5(MD5(text) + ':' + i)``, minus 32768.
    """

    dims: int = 16
    name: str = "Digest Embeddings"

    def load(self) -> EmbedFn:
        suffixes = [b":%d" % index for index in range(self.dims)]

        def embed(texts: Sequence[str]) -> np.ndarray:
            seeds = [_md5(text).encode() for text in texts]
            digests = b"".join(
                [
                    hashlib.md5(seed + suffix).digest()
                    for seed in seeds
                    for suffix in suffixes
                ]
            )
            return (
                np.frombuffer(digests, ">u2")[::8]
                .reshape(-1, self.dims)
                .astype(np.float32)
                - 32768
            )

        return embed


@dataclass(frozen=True)
class HashedWordsEmbedder:
    """Signed feature hashing of distinct words. Needs no weights, and texts that share words get similar vectors."""

    dims: int = 1024
    name: str = "Hashed Words"

    def load(self) -> EmbedFn:
        punctuation_to_spaces = bytes.maketrans(
            string.punctuation.encode(), b" " * len(string.punctuation)
        )

        def embed(texts: Sequence[str]) -> np.ndarray:
            word_sets = [
                set(text.lower().encode().translate(punctuation_to_spaces).split())
                for text in texts
            ]
            hashes = np.fromiter(
                map(zlib.crc32, chain.from_iterable(word_sets)), np.int64
            )
            rows = np.repeat(np.arange(len(texts)), [len(words) for words in word_sets])
            sums = np.bincount(
                rows * self.dims + hashes % self.dims,
                2 * (hashes >> 31) - 1,
                len(texts) * self.dims,
            )
            return sums.reshape(-1, self.dims).astype(np.float32)

        return embed


@dataclass(frozen=True)
class InstructedEmbedder:
    """A wrapper that prepends an instruction to every text, including topics, and delegates to another model."""

    model: Embedder
    instruction: str = RETRIEVAL_INSTRUCTION
    name: str = "Instruct Embeddings"

    @property
    def dims(self) -> int:
        return self.model.dims

    def load(self) -> EmbedFn:
        embed = self.model.load()
        return lambda texts: embed([self.instruction + text for text in texts])


@dataclass(frozen=True)
class OnnxEmbedder:
    """A pretrained sentence encoder such as ``all-MiniLM-L6-v2``, exported to ONNX.

    ``folder`` contains ``model.onnx`` and ``tokenizer.json`` and must exist on every executor, for example via
    ``--archives``. The model's first output must be the token embeddings. A text longer than ``window`` tokens is split
    into multiple windows, and its embedding is mean-pooled over all its tokens.
    """

    folder: str
    dims: int = 384
    name: str = "Sentence Transformers Embeddings"
    window: int = 256
    windows_per_call: int = 32
    threads: int = 1

    def load(self) -> EmbedFn:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "OnnxEmbedder needs onnxruntime and tokenizers on every executor."
            ) from error

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)
        input_names = [model_input.name for model_input in session.get_inputs()]

        def split_into_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(self.window - tokenizer.num_special_tokens_to_add(False))
            encoding = tokenizer.post_process(tokens)
            return [
                window.ids for window in (encoding, *encoding.overflowing) if window.ids
            ]

        def sum_token_embeddings(batch: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(ids) for ids in batch])
            mask = np.arange(lengths.max()) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(batch)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            return (
                session.run(None, {name: inputs[name] for name in input_names})[0]
                * mask[:, :, None]
            ).sum(axis=1)

        def embed(texts: Sequence[str]) -> np.ndarray:
            windows = [
                (row, ids)
                for row, text in enumerate(texts)
                for ids in split_into_windows(text)
            ]
            # Batch windows of similar length together to reduce padding.
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(texts), self.dims))
            token_counts = np.zeros(len(texts))
            for start in range(0, len(windows), self.windows_per_call):
                rows, batch = zip(*windows[start : start + self.windows_per_call])
                np.add.at(sums, list(rows), sum_token_embeddings(batch))
                np.add.at(token_counts, list(rows), [len(ids) for ids in batch])
            return (sums / np.maximum(token_counts, 1)[:, None]).astype(np.float32)

        return embed
