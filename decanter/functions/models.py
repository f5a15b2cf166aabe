"""Admission of model updates and a per-process cache of loaded models.

``model_type`` follows the service's enum: 0 is a frozen graph (also the value
when the field is absent), 1 is PMML.  An update is admitted with status

* ``not_inline``    it carries no bytes (only a location, or nothing),
* ``unknown_type``  its format number is neither 0 nor 1,
* ``ok``            its bytes load as a supported model,
* ``load_failed``   otherwise.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict

import numpy as np

from decanter.functions.graphdef import DenseGraph
from decanter.functions.pmml import FEATURE_FIELDS, ModelLoadError, load_pmml

GRAPH, PMML = 0, 1
FAMILIES = ("regression", "general_regression", "tree", "mining", "neural_network", "graph")
CLASSIFIER_FAMILIES = ("tree", "mining", "neural_network")


def load_model(model_type: int, data: bytes, formats: dict | None = None):
    """Load model bytes of the given format, raising ``ModelLoadError``.

    ``formats`` maps extra format numbers to a user's loader: a callable taking
    the bytes and returning an object with ``family``, ``fields`` (indexes of the
    features it reads), ``classifier``, ``labels`` and ``predict(x)`` returning
    ``(scores, probabilities or None)`` for a float64 matrix of the eleven features.
    """
    if formats and model_type in formats:
        return formats[model_type](data)
    if model_type == PMML:
        return load_pmml(data)
    if model_type == GRAPH:
        return DenseGraph(data)
    raise ModelLoadError(f"unknown model type {model_type}")


def admit(model_type: int | None, data: bytes | None,
          formats: dict | None = None) -> tuple[str, str | None, str | None, dict | None]:
    """``(status, family, reason, info)`` of one update.

    ``info`` describes a loaded model: whether it is a classifier, its declared
    class labels, and the PMML names of the features it reads.
    """
    if data is None:
        return "not_inline", None, "no inline model bytes", None
    if model_type not in (GRAPH, PMML) and not (formats and model_type in formats):
        return "unknown_type", None, f"unknown model type {model_type}", None
    try:
        model = load_model(model_type, data, formats)
    except ModelLoadError as exc:
        return "load_failed", None, str(exc), None
    except RecursionError:
        return "load_failed", None, "model nesting too deep", None
    info = {
        "classifier": is_classifier(model),
        "labels": list(model.labels) if is_classifier(model) else None,
        "fields": [FEATURE_FIELDS[i] for i in sorted(model.fields)],
    }
    return "ok", model.family, None, info


def is_classifier(model) -> bool:
    return bool(getattr(model, "classifier", False))


class ModelCache:
    """Loaded models by SHA-256, least recently used evicted first.

    Python workers are reused across tasks, so a model is parsed once per
    worker, not once per batch.
    """

    def __init__(self, capacity: int = 256):
        self.capacity = capacity
        self._items: OrderedDict[str, object] = OrderedDict()

    def get(self, sha: str, model_type: int, data_source, formats: dict | None = None):
        key = (sha, model_type)
        model = self._items.get(key)
        if model is None:
            data = data_source() if callable(data_source) else data_source
            model = load_model(model_type, data, formats)
            self._items[key] = model
            if len(self._items) > self.capacity:
                self._items.popitem(last=False)
        else:
            self._items.move_to_end(key)
        return model


WORKER_CACHE = ModelCache()


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def score_matrix(model, x: np.ndarray, with_proba: bool = False):
    """Scores of a model for a float64 feature matrix ``x`` (n x 11).

    Rows where a feature the model reads is NaN or infinite get a NaN score
    (null once back in Spark); ``valid`` marks the other rows.
    """
    valid = np.isfinite(x[:, model.fields]).all(axis=1) if model.fields else np.ones(x.shape[0], bool)
    score = np.full(x.shape[0], np.nan)
    proba = None
    if valid.any():
        sub = x[valid]
        s, p = model.predict(sub)
        score[valid] = s
        if with_proba and p is not None:
            proba = np.full((x.shape[0], p.shape[1]), np.nan)
            proba[valid] = p
    elif with_proba and is_classifier(model):
        proba = np.full((x.shape[0], len(model.labels)), np.nan)
    return score, valid, proba
