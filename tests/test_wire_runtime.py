"""The decoders agree with the protobuf runtime on every message of the tables."""

import math

import pyarrow.parquet as pq
import pytest

from decanter.functions.wire import WireError, decode_model, decode_record

pytest.importorskip("google.protobuf")

NAMES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
         "total_sulfur_dioxide", "density", "pH", "sulphates", "alcohol"]


def _classes():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="wine.proto", package="wine", syntax="proto3")
    rec = fdp.message_type.add(name="WineRecord")
    for i, n in enumerate(NAMES, 1):
        rec.field.add(name=n, number=i, type=descriptor_pb2.FieldDescriptorProto.TYPE_DOUBLE, label=1)
    rec.field.add(name="dataType", number=12, type=descriptor_pb2.FieldDescriptorProto.TYPE_STRING, label=1)
    enum = fdp.enum_type.add(name="ModelType")
    enum.value.add(name="TENSORFLOW", number=0)
    enum.value.add(name="PMML", number=1)
    md = fdp.message_type.add(name="ModelDescriptor")
    md.oneof_decl.add(name="MessageContent")
    md.field.add(name="name", number=1, type=9, label=1)
    md.field.add(name="description", number=2, type=9, label=1)
    md.field.add(name="dataType", number=3, type=9, label=1)
    md.field.add(name="modeltype", number=4, type=14, type_name=".wine.ModelType", label=1)
    md.field.add(name="data", number=5, type=12, label=1, oneof_index=0)
    md.field.add(name="location", number=6, type=9, label=1, oneof_index=0)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return (message_factory.GetMessageClass(pool.FindMessageTypeByName("wine.WineRecord")),
            message_factory.GetMessageClass(pool.FindMessageTypeByName("wine.ModelDescriptor")))


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decoders_agree_with_runtime(request, which):
    folder = request.getfixturevalue(which)
    record_cls, model_cls = _classes()
    for r in pq.read_table(f"{folder}/record_messages.parquet").to_pylist():
        if r["value"] is None:
            continue
        try:
            msg = record_cls.FromString(r["value"])
            ref = (msg.dataType, [getattr(msg, n) for n in NAMES])
        except Exception:
            ref = None
        try:
            mine = decode_record(r["value"])
        except WireError:
            mine = None
        assert (ref is None) == (mine is None)
        if ref:
            assert ref[0] == mine[0] and all(_same(a, b) for a, b in zip(ref[1], mine[1]))
    for r in pq.read_table(f"{folder}/model_messages.parquet").to_pylist():
        if r["value"] is None:
            continue
        try:
            msg = model_cls.FromString(r["value"])
            which_one = msg.WhichOneof("MessageContent")
            ref = (msg.name, msg.description, msg.dataType, msg.modeltype,
                   msg.data if which_one == "data" else None, msg.location if which_one == "location" else None)
        except Exception:
            ref = None
        try:
            mine = decode_model(r["value"])
        except WireError:
            mine = None
        assert ref == mine


@pytest.mark.parametrize("which", ["small", "odd"])
def test_batch_decoder_equals_scalar(request, which):
    from decanter.functions.wire import decode_record_array
    values = pq.read_table(f"{request.getfixturevalue(which)}/record_messages.parquet",
                           columns=["value"]).column("value").combine_chunks()
    for chunk in (values, values.slice(7, 3001)):
        data_types, feats, errors, bad = decode_record_array(chunk)
        for i, raw in enumerate(chunk.to_pylist()):
            if raw is None:
                assert bad[i] and errors[i] == "null value"
                continue
            try:
                dt, row = decode_record(raw)
            except WireError as exc:
                assert bad[i] and errors[i] == str(exc) and data_types[i] is None
                continue
            assert not bad[i] and data_types[i] == dt
            assert all(_same(a, b) and math.copysign(1, a) == math.copysign(1, b) for a, b in zip(row, feats[i]))
