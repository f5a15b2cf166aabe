"""Small PMML documents and graphs built for the tests (made up, not real models)."""

import struct

LIN_A = b"""<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3">
<DataDictionary><DataField name="quality" optype="continuous" dataType="double"/></DataDictionary>
<RegressionModel functionName="regression"><MiningSchema><MiningField name="quality" usageType="target"/>
<MiningField name="volatile acidity"/><MiningField name="sulphates"/><MiningField name="alcohol"/></MiningSchema>
<RegressionTable intercept="3"><NumericPredictor name="volatile acidity" coefficient="-1"/>
<NumericPredictor name="sulphates" coefficient="0.5"/><NumericPredictor name="alcohol" coefficient="0.25"/>
</RegressionTable></RegressionModel></PMML>"""

TREE_A = b"""<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3">
<DataDictionary><DataField name="quality" optype="continuous" dataType="double"/></DataDictionary>
<TreeModel functionName="regression"><MiningSchema><MiningField name="quality" usageType="target"/>
<MiningField name="sulphates"/><MiningField name="pH"/><MiningField name="alcohol"/></MiningSchema>
<Node id="1"><True/>
 <Node id="2"><SimplePredicate field="alcohol" operator="lessOrEqual" value="11"/>
  <Node id="3" score="4"><SimplePredicate field="sulphates" operator="lessOrEqual" value="0.75"/></Node>
  <Node id="4" score="5"><SimplePredicate field="sulphates" operator="greaterThan" value="0.75"/></Node></Node>
 <Node id="5"><SimplePredicate field="alcohol" operator="greaterThan" value="11"/>
  <Node id="6" score="7"><SimplePredicate field="pH" operator="lessOrEqual" value="3.25"/></Node>
  <Node id="7" score="6"><SimplePredicate field="pH" operator="greaterThan" value="3.25"/></Node></Node>
</Node></TreeModel></PMML>"""


def _leaf(counts, labels, op, value):
    dists = "".join(f'<ScoreDistribution value="{lab}" recordCount="{c}"/>' for lab, c in zip(labels, counts) if c)
    best = labels[max(range(len(counts)), key=lambda i: (counts[i], -i))]
    return (f'<Node score="{best}"><SimplePredicate field="alcohol" operator="{op}" value="{value}"/>'
            f"{dists}</Node>")


def forest(leaves, labels=("5", "6")):
    """A forest whose trees each split alcohol at 10: every row reaches the left leaf listed."""
    values = "".join(f'<Value value="{lab}"/>' for lab in labels)
    segs = ""
    for i, counts in enumerate(leaves):
        segs += (f'<Segment id="{i + 1}"><True/><TreeModel functionName="classification">'
                 '<MiningSchema><MiningField name="quality" usageType="target"/><MiningField name="alcohol"/></MiningSchema>'
                 '<Node><True/>' + _leaf(counts, labels, "lessOrEqual", 100) + _leaf(counts, labels, "greaterThan", 100)
                 + "</Node></TreeModel></Segment>")
    return (f'<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3"><DataDictionary>'
            f'<DataField name="quality" optype="categorical" dataType="string">{values}</DataField></DataDictionary>'
            '<MiningModel functionName="classification"><MiningSchema><MiningField name="quality" usageType="target"/>'
            '<MiningField name="alcohol"/></MiningSchema><Segmentation multipleModelMethod="average">'
            f"{segs}</Segmentation></MiningModel></PMML>").encode()


def mlp(weights_out, labels=("5", "6", "7")):
    """A network with one identity input layer passing alcohol to a softmax output layer."""
    values = "".join(f'<Value value="{lab}"/>' for lab in labels)
    neurons = "".join(f'<Neuron id="2/{j}" bias="{b}"><Con from="1/1" weight="{w}"/></Neuron>'
                      for j, (w, b) in enumerate(weights_out))
    outs = "".join(f'<NeuralOutput outputNeuron="2/{j}"><DerivedField><NormDiscrete field="quality" value="{lab}"/>'
                   "</DerivedField></NeuralOutput>" for j, lab in enumerate(labels))
    return (f'<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3"><DataDictionary>'
            f'<DataField name="quality" optype="categorical" dataType="string">{values}</DataField></DataDictionary>'
            '<NeuralNetwork functionName="classification" activationFunction="logistic"><MiningSchema>'
            '<MiningField name="quality" usageType="target"/><MiningField name="alcohol"/></MiningSchema>'
            '<NeuralInputs><NeuralInput id="0/1"><DerivedField><FieldRef field="alcohol"/></DerivedField></NeuralInput>'
            '</NeuralInputs><NeuralLayer activationFunction="identity"><Neuron id="1/1" bias="0"><Con from="0/1" weight="1"/>'
            f'</Neuron></NeuralLayer><NeuralLayer activationFunction="identity" normalizationMethod="softmax">{neurons}'
            f"</NeuralLayer><NeuralOutputs>{outs}</NeuralOutputs></NeuralNetwork></PMML>").encode()


# --- a tiny GraphDef writer (protobuf wire format) for dense graphs
def _varint(v):
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        out.append(b | (0x80 if v else 0))
        if not v:
            return bytes(out)


def _ld(field, raw):
    return _varint((field << 3) | 2) + _varint(len(raw)) + raw


def _attr(key, value):
    return _ld(5, _ld(1, key.encode()) + _ld(2, value))


def _shape(dims):
    return b"".join(_ld(2, _varint((1 << 3) | 0) + _varint(d & ((1 << 64) - 1))) for d in dims)


def _const(name, array):
    import numpy as np
    arr = np.asarray(array, dtype="<f4")
    tensor = _varint(8) + _varint(1) + _ld(2, _shape(arr.shape)) + _ld(4, arr.tobytes())
    return _ld(1, _ld(1, name.encode()) + _ld(2, b"Const") + _attr("dtype", _varint(6 << 3) + _varint(1))
               + _attr("value", _ld(8, tensor)))


def _op(name, op, inputs):
    return _ld(1, _ld(1, name.encode()) + _ld(2, op.encode()) + b"".join(_ld(3, i.encode()) for i in inputs)
               + _attr("T", _varint(6 << 3) + _varint(1)))


def dense_graph(layers, activations=("Relu", "Relu", "Sigmoid")):
    """GraphDef bytes of a dense chain from dense_1_input (width 11) to dense_3/Sigmoid."""
    nodes = _ld(1, _ld(1, b"dense_1_input") + _ld(2, b"Placeholder")
                + _attr("dtype", _varint(6 << 3) + _varint(1))
                + _attr("shape", _ld(7, _shape([-1, 11]))))
    prev = "dense_1_input"
    for i, ((w, b), act) in enumerate(zip(layers, activations), start=1):
        nodes += _const(f"dense_{i}/kernel", w) + _const(f"dense_{i}/bias", b)
        nodes += _op(f"dense_{i}/MatMul", "MatMul", [prev, f"dense_{i}/kernel"])
        nodes += _op(f"dense_{i}/BiasAdd", "BiasAdd", [f"dense_{i}/MatMul", f"dense_{i}/bias"])
        nodes += _op(f"dense_{i}/{act}", act, [f"dense_{i}/BiasAdd"])
        prev = f"dense_{i}/{act}"
    return nodes


def record_bytes(data_type, feats):
    out = b""
    for i, x in enumerate(feats):
        if x != 0.0:
            out += bytes([((i + 1) << 3) | 1]) + struct.pack("<d", x)
    if data_type:
        out += _ld(12, data_type.encode())
    return out
