"""The real models that a session's ``spark.topicloom.*`` settings name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from topicloom.models.completers import HttpCompleter
from topicloom.models.embedders import OnnxEmbedder

_CONF_PREFIX = "spark.topicloom."


class ModelNotConfiguredError(LookupError):
    """Raised when the session has no model of the requested type configured."""


def _get_required_conf(spark: SparkSession, name: str) -> str:
    value = spark.conf.get(_CONF_PREFIX + name, None)
    if value is None:
        raise ModelNotConfiguredError(f"{_CONF_PREFIX}{name} is not set")
    return value


def get_configured_embedder(spark: SparkSession) -> OnnxEmbedder:
    """The encoder given by ``embedding.folder`` and, optionally, ``embedding.dims`` and ``embedding.name``."""
    return OnnxEmbedder(
        _get_required_conf(spark, "embedding.folder"),
        int(spark.conf.get(f"{_CONF_PREFIX}embedding.dims", str(OnnxEmbedder.dims))),
        spark.conf.get(f"{_CONF_PREFIX}embedding.name", OnnxEmbedder.name),
    )


def get_configured_completer(spark: SparkSession) -> HttpCompleter:
    """The service given by ``completion.url``, ``completion.model`` and, optionally, ``completion.keyVariable``."""
    url = _get_required_conf(spark, "completion.url")
    model = spark.conf.get(f"{_CONF_PREFIX}completion.model", None)
    if model is None:
        raise ValueError(
            f"{_CONF_PREFIX}completion.url is set, so {_CONF_PREFIX}completion.model must be set too."
        )
    return HttpCompleter(
        url, model, spark.conf.get(f"{_CONF_PREFIX}completion.keyVariable", None)
    )
