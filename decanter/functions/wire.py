"""Proto3 wire format: the two messages of the scoring service.

Spark has no built-in protobuf codec without an extra jar, so the decoders here
run inside ``mapInArrow`` tasks, one Arrow batch at a time.  They implement the
standard proto3 rules for exactly the two message types the service exchanges:

``WineRecord``        fields 1-11 doubles (the features), 12 string ``dataType``
``ModelDescriptor``   1 name, 2 description, 3 dataType (strings), 4 model type
                      (enum), oneof {5 data (bytes), 6 location (string)}

Decoding rules: absent fields read as proto3 defaults, unknown field numbers and
known numbers sent with another wire type are skipped, a repeated scalar keeps
its last value, and the message is malformed when it is truncated, uses wire
type 6 or 7, field number 0, an unbalanced group, or holds invalid UTF-8 in a
string field.
"""

from __future__ import annotations

import struct

import numpy as np

# Wire types of the protobuf encoding.
VARINT, FIXED64, LEN, SGROUP, EGROUP, FIXED32 = 0, 1, 2, 3, 4, 5

RECORD_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

_DOUBLE = struct.Struct("<d")


class WireError(ValueError):
    """A message that does not follow the protobuf wire format."""


def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    end = len(buf)
    while True:
        if pos >= end:
            raise WireError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7
        if shift >= 70:
            raise WireError("varint too long")


def _skip_group(buf: bytes, pos: int, field: int) -> int:
    while True:
        key, pos = read_varint(buf, pos)
        f, wt = key >> 3, key & 7
        if f == 0:
            raise WireError("field number 0")
        if wt == EGROUP:
            if f != field:
                raise WireError("mismatched end group")
            return pos
        pos = _skip_value(buf, pos, f, wt)


def _skip_value(buf: bytes, pos: int, field: int, wt: int) -> int:
    end = len(buf)
    if wt == VARINT:
        return read_varint(buf, pos)[1]
    if wt == FIXED64:
        pos += 8
    elif wt == FIXED32:
        pos += 4
    elif wt == LEN:
        n, pos = read_varint(buf, pos)
        pos += n
    elif wt == SGROUP:
        return _skip_group(buf, pos, field)
    elif wt == EGROUP:
        raise WireError("unexpected end group")
    else:
        raise WireError(f"invalid wire type {wt}")
    if pos > end:
        raise WireError("truncated field")
    return pos


def iter_fields(buf: bytes):
    """Yield ``(field_number, wire_type, value)`` for each field of a message.

    ``value`` is an int for varints, bytes for the other wire types.  Groups are
    skipped whole, as a proto3 parser does with unknown groups.
    """
    pos = 0
    end = len(buf)
    while pos < end:
        key, pos = read_varint(buf, pos)
        field, wt = key >> 3, key & 7
        if field == 0:
            raise WireError("field number 0")
        if wt == VARINT:
            value, pos = read_varint(buf, pos)
        elif wt == FIXED64:
            if pos + 8 > end:
                raise WireError("truncated fixed64")
            value = buf[pos:pos + 8]
            pos += 8
        elif wt == FIXED32:
            if pos + 4 > end:
                raise WireError("truncated fixed32")
            value = buf[pos:pos + 4]
            pos += 4
        elif wt == LEN:
            n, pos = read_varint(buf, pos)
            if pos + n > end:
                raise WireError("truncated length-delimited field")
            value = buf[pos:pos + n]
            pos += n
        elif wt == SGROUP:
            pos = _skip_group(buf, pos, field)
            continue
        elif wt == EGROUP:
            raise WireError("unexpected end group")
        else:
            raise WireError(f"invalid wire type {wt}")
        yield field, wt, value


def _utf8(raw: bytes, what: str) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise WireError(f"invalid UTF-8 in {what}") from exc


_UNPACK_DOUBLE = _DOUBLE.unpack_from


def decode_record(buf: bytes) -> tuple[str, list[float]]:
    """Decode a ``WineRecord`` into ``(data_type, [11 features])``.

    A single pass without per-field allocations: this runs once per record.
    """
    feats = [0.0] * 11
    data_type = ""
    pos = 0
    end = len(buf)
    while pos < end:
        key = buf[pos]
        if key < 0x80:
            pos += 1
        else:
            key, pos = read_varint(buf, pos)
        field = key >> 3
        wt = key & 7
        if field == 0:
            raise WireError("field number 0")
        if wt == FIXED64:
            if pos + 8 > end:
                raise WireError("truncated fixed64")
            if field <= 11:
                feats[field - 1] = _UNPACK_DOUBLE(buf, pos)[0]
            pos += 8
        elif wt == LEN:
            if pos < end and buf[pos] < 0x80:
                n = buf[pos]
                pos += 1
            else:
                n, pos = read_varint(buf, pos)
            if pos + n > end:
                raise WireError("truncated length-delimited field")
            if field == 12:
                data_type = _utf8(buf[pos:pos + n], "dataType")
            pos += n
        elif wt == VARINT:
            pos = read_varint(buf, pos)[1]
        elif wt == FIXED32:
            if pos + 4 > end:
                raise WireError("truncated fixed32")
            pos += 4
        elif wt == SGROUP:
            pos = _skip_group(buf, pos, field)
        elif wt == EGROUP:
            raise WireError("unexpected end group")
        else:
            raise WireError(f"invalid wire type {wt}")
    return data_type, feats


def _int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def decode_model(buf: bytes) -> tuple[str, str, str, int, bytes | None, str | None]:
    """Decode a ``ModelDescriptor`` into
    ``(name, description, data_type, model_type, data, location)``."""
    name = description = data_type = ""
    model_type = 0
    data: bytes | None = None
    location: str | None = None
    for field, wt, value in iter_fields(buf):
        if wt == LEN:
            if field == 1:
                name = _utf8(value, "name")
            elif field == 2:
                description = _utf8(value, "description")
            elif field == 3:
                data_type = _utf8(value, "dataType")
            elif field == 5:
                data, location = bytes(value), None
            elif field == 6:
                location, data = _utf8(value, "location"), None
        elif wt == VARINT and field == 4:
            model_type = _int32(value)
    return name, description, data_type, model_type, data, location


def _varint_bytes(v: int) -> bytes:
    v &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _len_field(field: int, raw: bytes) -> bytes:
    return _varint_bytes((field << 3) | LEN) + _varint_bytes(len(raw)) + raw


def encode_record(data_type: str | None, feats) -> bytes:
    """Canonical ``WineRecord``: fields in order, +0.0 and '' omitted."""
    parts = []
    for i, x in enumerate(feats):
        packed = _DOUBLE.pack(0.0 if x is None else float(x))
        if packed != b"\x00" * 8:
            parts.append(bytes([((i + 1) << 3) | FIXED64]) + packed)
    if data_type:
        parts.append(_len_field(12, data_type.encode("utf-8")))
    return b"".join(parts)


def encode_model(name, description, data_type, model_type, data, location) -> bytes:
    """Canonical ``ModelDescriptor`` in field order; data wins over location."""
    parts = []
    for field, text in ((1, name), (2, description), (3, data_type)):
        if text:
            parts.append(_len_field(field, text.encode("utf-8")))
    if model_type:
        parts.append(bytes([(4 << 3) | VARINT]) + _varint_bytes(int(model_type)))
    if data is not None:
        parts.append(_len_field(5, bytes(data)))
    elif location is not None:
        parts.append(_len_field(6, location.encode("utf-8")))
    return b"".join(parts)


# Tags of fields 1-11 sent as fixed64, and of field 12 sent length-delimited.
_DOUBLE_TAGS = np.array([(f << 3) | FIXED64 for f in range(1, 12)], dtype=np.uint8)
_DATA_TYPE_TAG = (12 << 3) | LEN
_EIGHT = np.arange(1, 9)


def decode_record_array(values) -> tuple[list, np.ndarray, list, np.ndarray]:
    """Decode an Arrow binary array of ``WineRecord`` messages at once.

    Returns ``(data_types, features (n x 11), errors, bad)``.  All messages of the
    batch advance field by field together with NumPy; a message whose layout
    leaves the common form (a varint, group or unknown field, a long string, a
    truncation) is decoded by ``decode_record`` instead, so results and errors
    are exactly the scalar decoder's.
    """
    import pyarrow as pa

    n = len(values)
    feats = np.zeros((n, 11), dtype=np.float64)
    data_types: list = [None] * n
    errors: list = [None] * n
    bad = np.zeros(n, dtype=bool)
    if n == 0:
        return data_types, feats, errors, bad
    if values.type != pa.binary():
        values = values.cast(pa.binary())
    nulls = values.is_null().to_numpy(zero_copy_only=False)
    _, off_buf, data_buf = values.buffers()
    offsets = np.frombuffer(off_buf, dtype=np.int32)[values.offset: values.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
    pos = offsets[:-1].copy()
    end = offsets[1:]
    slow = np.zeros(n, dtype=bool)
    dt_start = np.full(n, -1, dtype=np.int64)
    dt_len = np.zeros(n, dtype=np.int64)
    active = (pos < end) & ~nulls
    for _ in range(64):
        idx = np.nonzero(active)[0]
        if len(idx) == 0:
            break
        p = pos[idx]
        tag = data[p]
        is_double = np.isin(tag, _DOUBLE_TAGS) & (p + 9 <= end[idx])
        is_text = (tag == _DATA_TYPE_TAG) & (p + 2 <= end[idx])
        if is_text.any():
            t_idx = idx[is_text]
            length = data[pos[t_idx] + 1].astype(np.int64)
            fits = (length < 0x80) & (pos[t_idx] + 2 + length <= end[t_idx])
            is_text[np.nonzero(is_text)[0][~fits]] = False
        other = ~(is_double | is_text)
        slow[idx[other]] = True
        d_idx = idx[is_double]
        if len(d_idx):
            raw = data[pos[d_idx][:, None] + _EIGHT]
            feats[d_idx, (data[pos[d_idx]] >> 3).astype(np.int64) - 1] = np.ascontiguousarray(raw).view("<f8")[:, 0]
            pos[d_idx] += 9
        t_idx = idx[is_text]
        if len(t_idx):
            length = data[pos[t_idx] + 1].astype(np.int64)
            dt_start[t_idx] = pos[t_idx] + 2
            dt_len[t_idx] = length
            pos[t_idx] += 2 + length
        active = (pos < end) & ~nulls & ~slow
    slow |= active
    # Routing keys repeat: gather their bytes into one Arrow array, dictionary-encode
    # it, and decode each distinct key once.
    lengths = np.where(dt_start >= 0, dt_len, 0)
    key_offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=key_offsets[1:])
    total = int(key_offsets[-1])
    gather = np.repeat(dt_start - key_offsets[:-1], lengths) + np.arange(total)
    keys = pa.BinaryArray.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(key_offsets.tobytes()), pa.py_buffer(data[gather].tobytes())])
    encoded = keys.dictionary_encode()
    texts = []
    for raw in encoded.dictionary.to_pylist():
        try:
            texts.append(raw.decode("utf-8"))
        except UnicodeDecodeError:
            texts.append(None)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    names = np.array(texts + [None], dtype=object)[codes] if texts else np.full(n, "", dtype=object)
    good = ~slow & ~nulls
    slow |= good & np.equal(names, None)
    data_types = names.tolist()
    for i in np.nonzero(slow | nulls)[0]:
        data_types[i] = None
    for i in np.nonzero(slow)[0]:
        raw = values[int(i)].as_py()
        try:
            data_types[i], row = decode_record(raw)
            feats[i] = row
        except WireError as exc:
            errors[i] = str(exc)
            bad[i] = True
    for i in np.nonzero(nulls)[0]:
        errors[i] = "null value"
        bad[i] = True
    feats[bad] = 0.0
    return data_types, feats, errors, bad


def _varint_lengths(v: np.ndarray) -> np.ndarray:
    out = np.ones(len(v), dtype=np.int64)
    x = v >> 7
    while x.any():
        out += x > 0
        x = x >> 7
    return out


def encode_record_array(data_types, feats: np.ndarray):
    """Canonical ``WineRecord`` bytes for a batch, as an Arrow binary array.

    The same bytes as ``encode_record`` row by row: fields 1-11 in order, each
    omitted when it is +0.0 (bitwise; -0.0 is written), then the routing string
    when it is not empty.  Built with NumPy scatters into one buffer.
    """
    import pyarrow as pa

    n = feats.shape[0]
    bits = np.ascontiguousarray(feats, dtype="<f8").view("<u8")
    present = bits != 0
    text = pa.array(data_types, pa.string()) if not isinstance(data_types, pa.Array) else data_types
    text = text.cast(pa.large_string()).fill_null("")
    _, t_off_buf, t_data_buf = text.buffers()
    t_off = np.frombuffer(t_off_buf, dtype=np.int64)[text.offset: text.offset + n + 1]
    t_data = np.frombuffer(t_data_buf, dtype=np.uint8) if t_data_buf is not None else np.zeros(0, np.uint8)
    tlen = np.diff(t_off)
    has_text = tlen > 0
    head = np.where(has_text, 1 + _varint_lengths(tlen), 0)
    sizes = present.sum(axis=1) * 9 + head + tlen
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    buf = np.zeros(int(offsets[-1]), dtype=np.uint8)
    pos = offsets[:-1].copy()
    raw = np.ascontiguousarray(feats, dtype="<f8").view(np.uint8).reshape(n, 11, 8)
    for j in range(11):
        rows = np.nonzero(present[:, j])[0]
        if len(rows) == 0:
            continue
        p = pos[rows]
        buf[p] = ((j + 1) << 3) | FIXED64
        buf[p[:, None] + _EIGHT] = raw[rows, j, :]
        pos[rows] += 9
    rows = np.nonzero(has_text)[0]
    buf[pos[rows]] = _DATA_TYPE_TAG
    short = rows[tlen[rows] < 0x80]
    buf[pos[short] + 1] = tlen[short]
    for i in rows[tlen[rows] >= 0x80]:
        length = _varint_bytes(int(tlen[i]))
        buf[pos[i] + 1: pos[i] + 1 + len(length)] = np.frombuffer(length, dtype=np.uint8)
    starts = pos + head
    total = int(tlen.sum())
    dest = np.repeat(starts - np.concatenate([[0], np.cumsum(tlen)[:-1]]), tlen) + np.arange(total)
    src = np.repeat(t_off[:-1] - np.concatenate([[0], np.cumsum(tlen)[:-1]]), tlen) + np.arange(total)
    buf[dest] = t_data[src]
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets.tobytes()),
                                                        pa.py_buffer(buf.tobytes())]).cast(pa.binary())
