"""Model families scored by hand-worked cases, and admission rules."""

import numpy as np
import pytest
from hypothesis import strategies as st
from decanter.functions.models import admit, load_model, score_matrix
from models_for_tests import LIN_A, forest

NAMES = ["fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
         "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol"]


def row(**kw):
    x = np.zeros((1, 11))
    for k, v in kw.items():
        name = "pH" if k == "ph" else k.replace("_", " ")
        x[0, NAMES.index(name)] = v
    return x


@pytest.mark.parametrize("data, status", [
    (None, "not_inline"),
    (b"", "load_failed"),
    (LIN_A[:40], "load_failed"),
    (b'<?xml version="1.0"?><!DOCTYPE x [<!ENTITY a "b">]>' + LIN_A, "load_failed"),
    (LIN_A.replace(b'"alcohol"', b'"color"'), "load_failed"),
    (forest([(1, 2)], labels=("low", "high")), "load_failed"),
    (b"\x00\x01 not xml", "load_failed"),
])
def test_admission(data, status):
    assert admit(1, data)[0] == status


def test_unknown_format_and_random_graph():
    assert admit(7, LIN_A)[0] == "unknown_type"
    assert admit(0, bytes(range(200)))[0] == "load_failed"
    assert admit(0, LIN_A)[0] == "load_failed"  # PMML sent with the format left absent


def test_plugged_in_format():
    from decanter.functions.custom import EXAMPLE_FORMATS
    status, family, _, _ = admit(7, LIN_A, EXAMPLE_FORMATS)
    assert (status, family) == ("ok", "bounded_regression")
    model = load_model(7, LIN_A, EXAMPLE_FORMATS)
    assert score_matrix(model, row(alcohol=100))[0][0] == 10.0


def _random_tree(draw, depth, counter):
    counter[0] += 1
    nid = counter[0]
    if depth == 0 or draw(st.booleans()):
        return f'<Node id="{nid}" score="{draw(st.integers(0, 9))}">{{pred}}</Node>', None
    f = draw(st.sampled_from(NAMES))
    t = draw(st.sampled_from([0.0, 0.5, 1.0, 2.5]))
    left, _ = _random_tree(draw, depth - 1, counter)
    right, _ = _random_tree(draw, depth - 1, counter)
    left = left.replace("{pred}", f'<SimplePredicate field="{f}" operator="lessOrEqual" value="{t}"/>', 1)
    right = right.replace("{pred}", f'<SimplePredicate field="{f}" operator="greaterThan" value="{t}"/>', 1)
    return f'<Node id="{nid}">{{pred}}{left}{right}</Node>', (f, t)


@st.composite
def trees(draw):
    body, _ = _random_tree(draw, 4, [0])
    body = body.replace("{pred}", "<True/>", 1)
    return (f'<PMML><TreeModel functionName="regression"><MiningSchema>'
            f'<MiningField name="quality" usageType="target"/></MiningSchema>{body}</TreeModel></PMML>').encode()


def _walk(el, x):
    import xml.etree.ElementTree as ET
    node = ET.fromstring(el).find("TreeModel/Node")
    while True:
        kids = node.findall("Node")
        if not kids:
            return float(node.get("score"))
        for k in kids:
            p = k.find("SimplePredicate")
            v = x[NAMES.index(p.get("field"))]
            t = float(p.get("value"))
            if (p.get("operator") == "lessOrEqual" and v <= t) or (p.get("operator") == "greaterThan" and v > t):
                node = k
                break


def test_document_types_are_refused_in_any_encoding():
    # Documents made up for the test.
    plain = LIN_A.decode()
    declared = '<!DOCTYPE PMML [<!ENTITY e "3">]>' + plain
    for data in (declared.encode(), ('<?xml version="1.0" encoding="UTF-16"?>' + declared).encode("utf-16")):
        assert admit(1, data)[0] == "load_failed"
    described = plain.replace("</MiningSchema>", "</MiningSchema><ModelStats/>").replace(
        "<DataDictionary>", "<!-- no <!DOCTYPE here --><DataDictionary>")
    assert admit(1, described.encode())[0] == "ok"
