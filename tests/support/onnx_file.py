"""Serialize minimal ONNX models directly, so the tests need no model-building dependency."""

import numpy as np

_FLOAT, _INT64 = 1, 7


def build_linear_detector(
    weights: np.ndarray,
    biases: np.ndarray,
    input_shape: tuple[int | str, ...],
    channels: int = 8,
) -> bytes:
    """Build a model that flattens an image, applies ``weights`` (outputs x inputs) and adds ``biases``."""
    n_anchors = len(biases) // channels
    graph = _encode_message(
        (1, _encode_node("Flatten", ["pictures"], "flat")),
        (1, _encode_node("Gemm", ["flat", "weights", "biases"], "scores")),
        (1, _encode_node("Reshape", ["scores", "shape"], "tensor")),
        (2, "detector"),
        (5, _encode_tensor("weights", _FLOAT, weights.T.astype("<f4"))),
        (5, _encode_tensor("biases", _FLOAT, biases.astype("<f4"))),
        (
            5,
            _encode_tensor("shape", _INT64, np.array([-1, channels, n_anchors], "<i8")),
        ),
        (11, _encode_float_value_info("pictures", input_shape)),
        (12, _encode_float_value_info("tensor", (input_shape[0], channels, n_anchors))),
    )
    ir_version = 8
    opset_import = _encode_message((2, 13))
    return _encode_message((1, ir_version), (7, graph), (8, opset_import))


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def _encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    dims = [(1, dim) for dim in values.shape]
    return _encode_message(*dims, (2, data_type), (8, name), (9, values.tobytes()))


def _encode_float_value_info(name: str, shape: tuple[int | str, ...]) -> bytes:
    dims = [
        (1, _encode_message((2 if isinstance(dim, str) else 1, dim))) for dim in shape
    ]
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, _FLOAT), (2, _encode_message(*dims))))
            ),
        ),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
