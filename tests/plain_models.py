"""The models' arithmetic once more: one record at a time, straight from the documents."""

import math
import struct
import xml.etree.ElementTree as ET

import numpy as np

COLUMNS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
           "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
COMPARE = {"lessOrEqual": lambda a, b: a <= b, "greaterThan": lambda a, b: a > b, "lessThan": lambda a, b: a < b,
           "greaterOrEqual": lambda a, b: a >= b, "equal": lambda a, b: a == b, "notEqual": lambda a, b: a != b}


def column(field):
    return field.lower().replace(" ", "_")


def document(data):
    """(kind, model element, declared labels) of a PMML document; kind is the query that scores with it."""
    root = ET.fromstring(data)
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    model = next(x for x in root if x.tag.endswith(("Model", "Network")))
    labels = [v.get("value") for f in root.iter("DataField") if f.get("name") == "quality" for v in f.iter("Value")]
    kind = {"RegressionModel": "linear", "GeneralRegressionModel": "glm", "MiningModel": "forest", "NeuralNetwork": "mlp",
            "TreeModel": "tree_" + model.get("functionName")}[model.tag]
    return kind, model, labels


def leaf(node, x):
    """The node at which a record ends."""
    for child in node.findall("Node"):
        test = child.find("SimplePredicate")
        if test is None or COMPARE[test.get("operator")](x[column(test.get("field"))], float(test.get("value"))):
            return leaf(child, x)
    return node


def score(kind, model, labels, x):
    read = [column(f.get("name")) for f in model.find("MiningSchema") if f.get("usageType", "active") == "active"]
    if not all(math.isfinite(x[name]) for name in read):
        return None
    if kind == "linear":
        table = model.find("RegressionTable")
        return float(table.get("intercept")) + sum(
            float(p.get("coefficient")) * x[column(p.get("name"))] for p in table.findall("NumericPredictor"))
    if kind == "glm":
        total = 0.0
        for parameter in model.iter("PCell"):
            term = float(parameter.get("beta"))
            for cell in model.iter("PPCell"):
                if cell.get("parameterName") == parameter.get("parameterName"):
                    term *= x[column(cell.get("predictorName"))] ** float(cell.get("value"))
            total += term
        return total
    if kind.startswith("tree"):
        return float(leaf(model.find("Node"), x).get("score"))
    if kind == "forest":
        shares, trees = dict.fromkeys(labels, 0.0), model.findall("Segmentation/Segment/TreeModel")
        for tree in trees:
            counts = {d.get("value"): float(d.get("recordCount")) for d in leaf(tree.find("Node"), x).findall("ScoreDistribution")}
            for label, count in counts.items():
                shares[label] += count / sum(counts.values()) / len(trees)
        return first_best(shares)
    values = {i.get("id"): x[column(i.find(".//FieldRef").get("field"))] for i in model.iter("NeuralInput")}
    for layer in model.findall("NeuralLayer"):
        own = {}
        for neuron in layer.findall("Neuron"):
            z = float(neuron.get("bias", 0)) + sum(float(c.get("weight")) * values[c.get("from")] for c in neuron.findall("Con"))
            function = layer.get("activationFunction") or model.get("activationFunction")
            own[neuron.get("id")] = 1 / (1 + math.exp(-z)) if function == "logistic" else z
        values |= own
    return first_best({o.find(".//NormDiscrete").get("value"): values[o.get("outputNeuron")] for o in model.iter("NeuralOutput")})


def first_best(shares):
    best = max(shares.values())
    return float(next(label for label, share in shares.items() if share >= best - 1e-12))


def fields(data):
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


def graph(data):
    """The nodes of a frozen graph: name -> (operation, inputs, constant)."""
    nodes = {}
    for _, raw in (f for f in fields(data) if f[0] == 1):
        name, operation, inputs, constant = "", "", [], None
        for number, value in fields(raw):
            if number == 1:
                name = value.decode()
            elif number == 2:
                operation = value.decode()
            elif number == 3:
                inputs.append(value.decode().lstrip("^").split(":")[0])
            elif number == 5:
                for tensor in (t for n, v in fields(value) if n == 2 for m, t in fields(v) if m == 8):
                    parts = list(fields(tensor))
                    shape = [next((s for k, s in fields(d) if k == 1), 0) for n, v in parts if n == 2 for m, d in fields(v) if m == 2]
                    content = b"".join(v for n, v in parts if n == 4) or b"".join(v for n, v in parts if n == 5)
                    constant = np.array(struct.unpack(f"<{len(content) // 4}f", content), np.float32)
                    constant = np.broadcast_to(constant, shape) if constant.size == 1 else constant.reshape(shape)
        nodes[name] = operation, inputs, constant
    return nodes


def graph_score(nodes, x):
    """Index of the first largest output."""
    record = np.array([[x[name] for name in COLUMNS]], np.float32)

    def value(name):
        operation, inputs, constant = nodes[name]
        if operation == "Placeholder":
            return record
        if constant is not None:
            return constant
        a = [value(i) for i in inputs]
        return {"MatMul": lambda: a[0] @ a[1], "BiasAdd": lambda: a[0] + a[1], "Add": lambda: a[0] + a[1],
                "AddV2": lambda: a[0] + a[1], "Identity": lambda: a[0], "Relu": lambda: np.maximum(a[0], 0),
                "Tanh": lambda: np.tanh(a[0]), "Sigmoid": lambda: 1 / (1 + np.exp(-a[0]))}[operation]()

    with np.errstate(over="ignore"):
        return float(np.argmax(value("dense_3/Sigmoid")[0])) if np.isfinite(record).all() else None
