"""Check a PMML model against the verification rows that it carries."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import numpy as np

from decanter.functions.models import is_classifier, score_matrix
from decanter.functions.pmml import FEATURE_FIELDS, parse_label

PRECISION, ZERO_THRESHOLD = 1e-6, 1e-16


def _number(text: str | None) -> float:
    try:
        return float(text)
    except (TypeError, ValueError):
        return float("nan")


def failed_rows(model, data: bytes) -> int:
    """How many rows of the model's ModelVerification it doesn't reproduce; 0 if it has none.

    If the document names no target field, or gives limits that are no numbers, no row
    counts as reproduced.  A number may differ by the target field's ``precision`` times the expected
    magnitude, or both may be within its ``zeroThreshold``.  A class label must
    be the expected one.
    """
    root = ET.fromstring(data)
    check = root.find("./*/{*}ModelVerification")
    if check is None:
        return 0
    fields = {f.get("field"): f for f in check.iterfind("{*}VerificationFields/{*}VerificationField")}
    columns = {name: f.get("column") or name.replace(" ", "_") for name, f in fields.items()}
    rows = [{cell.tag.rpartition("}")[2]: cell.text for cell in row} for row in check.iterfind("{*}InlineTable/{*}row")]
    if not rows:
        return 0
    target = next((name for name in fields if name not in FEATURE_FIELDS), None)
    if target is None:
        return len(rows)
    x = np.array([[_number(row.get(columns.get(name))) for name in FEATURE_FIELDS] for row in rows])
    scores, expected = score_matrix(model, x)[0], [row.get(columns[target]) for row in rows]
    if is_classifier(model):
        labels = {parse_label(label): label for label in reversed(list(model.labels))}
        return sum(labels.get(score) != (want or "").strip() for score, want in zip(scores, expected))
    precision = _number(fields[target].get("precision", PRECISION))
    zero = _number(fields[target].get("zeroThreshold", ZERO_THRESHOLD))
    if np.isnan([precision, zero]).any():
        return len(rows)
    wanted = np.array([_number(want) for want in expected])
    close = np.abs(scores - wanted) <= precision * np.abs(wanted)
    return int((~(close | ((np.abs(scores) <= zero) & (np.abs(wanted) <= zero)))).sum())
