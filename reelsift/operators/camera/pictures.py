"""Image decoders. Each converts a payload to a height x width x RGB uint8 array or raises."""

import struct

import numpy as np

_THUMBNAIL_SIZE_OFFSET = 18
_THUMBNAIL_PIXELS_OFFSET = 20


def decode_thumbnail(payload: bytes) -> np.ndarray:
    """Extract the uncompressed thumbnail from a JPEG's JFIF header. No codec is required."""
    width, height = payload[_THUMBNAIL_SIZE_OFFSET:_THUMBNAIL_PIXELS_OFFSET]
    if width == 0 or height == 0:
        raise ValueError("the frame has no thumbnail")
    pixels = np.frombuffer(
        payload, np.uint8, height * width * 3, _THUMBNAIL_PIXELS_OFFSET
    )
    return pixels.reshape(height, width, 3)


def decode_bitmap(bitmap: bytes) -> np.ndarray:
    """Decode ``jpeg_to_bitmap`` output: int32 height and width, then grayscale or RGB pixels."""
    if not bitmap:
        raise ValueError("the picture was too large to decode")
    height, width = struct.unpack_from(">ii", bitmap)
    pixels = np.frombuffer(bitmap, np.uint8, offset=8).reshape(height, width, -1)
    return np.broadcast_to(pixels, (height, width, 3))
