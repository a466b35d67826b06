"""4-bit vector quantisation, to reduce storage and shuffle size."""

import numpy as np
import pyarrow as pa

from kioskflow.llm.core.texts import unflatten_bytes, flatten_bytes

LOWEST, HIGHEST = -8, 7

_BYTES = np.arange(256).astype(np.int8)
_BYTE_TO_NIBBLES = np.column_stack([_BYTES >> 4, _BYTES << 4 >> 4])


def pack(matrix: np.ndarray) -> pa.Array:
    """Pack each row of integers from `LOWEST` to `HIGHEST` into a byte string, two per byte.

    Odd-length rows are padded with a trailing zero.
    """
    padded = np.pad(matrix, ((0, 0), (0, matrix.shape[1] % 2))).astype(np.uint8)
    return matrix_to_binary(padded[:, ::2] << 4 | padded[:, 1::2] & 15)


def unpack(packed: np.ndarray) -> np.ndarray:
    """Invert `pack`, given its output converted to a byte matrix by `binary_to_matrix`."""
    return _BYTE_TO_NIBBLES.view(np.uint16).ravel()[packed].view(np.int8)


def pack_unit_vectors(vectors: np.ndarray) -> pa.Array:
    """Quantise each vector to the 4-bit range and pack it. Magnitude is not preserved."""
    return pack(quantise_rows(HIGHEST, vectors))


def unpack_unit_vectors(packed: np.ndarray) -> np.ndarray:
    """Unpack vectors and normalise them to unit length. Zero vectors stay zero."""
    return normalise_rows(unpack(packed).astype(np.float32))


def quantise_rows(max_level: int, vectors: np.ndarray) -> np.ndarray:
    """Scale each row so that its largest absolute value is `max_level`, then round to int8."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    return np.rint(vectors * (max_level / np.where(max_abs > 0, max_abs, 1))).astype(
        np.int8
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    return unflatten_bytes(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(binary_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow binary array to a byte matrix. Inverse of `matrix_to_binary`."""
    return flatten_bytes(binary_array)[0].reshape(len(binary_array), width)
