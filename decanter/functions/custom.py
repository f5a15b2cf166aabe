"""An example of a user's own model format plugged in beside PMML and graphs.

A format is a number and a loader.  The loader turns model bytes into an object
with ``family``, ``fields``, ``classifier``, ``labels`` and ``predict``; the
registry admits updates of that number through it and the scorer uses it, with
no change to the service itself.

``BoundedRegression`` is a quality regression whose bytes are a PMML
``RegressionModel`` and whose scores are clipped to the grading scale.
"""

from __future__ import annotations

import numpy as np

from decanter.functions.pmml import ModelLoadError, load_pmml

BOUNDED_REGRESSION = 7
QUALITY_SCALE = (0.0, 10.0)  # wine quality is graded from 0 to 10


class BoundedRegression:
    family = "bounded_regression"
    classifier = False
    labels = None
    label_values = None

    def __init__(self, data: bytes, lo: float = QUALITY_SCALE[0], hi: float = QUALITY_SCALE[1]):
        inner = load_pmml(data)
        if inner.family != "regression":
            raise ModelLoadError("a bounded regression must hold a RegressionModel")
        self.inner = inner
        self.fields = inner.fields
        self.lo, self.hi = lo, hi

    def predict(self, x):
        score, _ = self.inner.predict(x)
        return np.clip(score, self.lo, self.hi), None


EXAMPLE_FORMATS = {BOUNDED_REGRESSION: BoundedRegression}
