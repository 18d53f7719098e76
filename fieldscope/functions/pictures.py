"""Pictures as NumPy arrays: reading and writing files without an imaging library.

Arrays are ``(height, width, channels)`` of unsigned bytes, with one channel for
grey and three, blue first, for colour.
"""

from __future__ import annotations

import io
import struct
import zlib
from functools import cache

import numpy as np

from fieldscope.functions.storage import read_file

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels by the colour type in a PNG header: grey, colour, grey and colour with opacity.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


class UnreadablePicture(ValueError):
    """The file is no picture, or one of a kind that cannot be read here."""


def png_bytes(picture: np.ndarray) -> bytes:
    """``picture`` as the content of a PNG file."""
    height, width, channels = picture.shape
    rows = picture[..., ::-1] if channels == 3 else picture
    raw = np.zeros((height, 1 + width * channels), np.uint8)
    raw[:, 1:] = rows.reshape(height, -1)

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2}[channels], 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw.tobytes(), 1)) + chunk(b"IEND", b"")


def _nearest(left: int, up: int, corner: int) -> int:
    """Whichever of the three neighbours is nearest to left + up - corner, in this order."""
    return min((left, up, corner), key=lambda v: abs(left + up - corner - v))


def _unfilter(raw: np.ndarray, step: int) -> np.ndarray:
    """Pixel bytes from the rows of a PNG file, each stored as differences by the method its first byte names."""
    if not raw[:, 0].any():
        return raw[:, 1:]
    out = np.zeros((len(raw), raw.shape[1] - 1), np.uint8)
    above = np.zeros(raw.shape[1] - 1, np.uint8)
    for y, (method, row) in enumerate(zip(raw[:, 0], raw[:, 1:])):
        if method == 0:
            above = row
        elif method == 1:
            above = np.cumsum(row.reshape(-1, step), axis=0, dtype=np.uint8).reshape(-1)
        elif method == 2:
            above = row + above
        elif method in (3, 4):
            own, up = row.tolist(), above.tolist()
            for i in range(len(own)):
                left, corner = (own[i - step], up[i - step]) if i >= step else (0, 0)
                own[i] = own[i] + ((left + up[i]) // 2 if method == 3 else _nearest(left, up[i], corner)) & 255
            above = np.array(own, np.uint8)
        else:
            raise UnreadablePicture(f"row method {method}")
        out[y] = above
    return out


def read_png(content: bytes) -> np.ndarray:
    """The picture in a PNG file of 8 bits a channel; opacity is dropped."""
    if content[:8] != SIGNATURE:
        raise UnreadablePicture("not a PNG file")
    at, header, data = 8, None, []
    try:
        while at < len(content):
            size, kind = struct.unpack(">I4s", content[at:at + 8])
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", content[at + 8:at + 8 + size])
            elif kind == b"IDAT":
                data.append(content[at + 8:at + 8 + size])
            at += size + 12
        width, height, depth, colour, _, _, interlaced = header
        if depth != 8 or interlaced or colour not in CHANNELS:
            raise UnreadablePicture(f"depth {depth}, colour type {colour}, interlaced {interlaced}")
        raw = np.frombuffer(zlib.decompress(b"".join(data)), np.uint8).reshape(height, 1 + width * CHANNELS[colour])
    except (struct.error, zlib.error, TypeError, ValueError) as problem:
        raise UnreadablePicture(str(problem)) from problem
    picture = _unfilter(raw, CHANNELS[colour]).reshape(height, width, CHANNELS[colour])
    return picture[..., :1] if CHANNELS[colour] < 3 else picture[..., 2::-1]


@cache
def _pillow():
    """Pillow's image module, or None; looked for once, not for every picture."""
    try:
        from PIL import Image
    except ImportError:
        return None
    return Image


def open_picture(path: str) -> np.ndarray:
    """The picture in a file on any shared storage: any kind that Pillow reads where it is installed, else PNG."""
    content = read_file(path)
    images = _pillow()
    if images is None:
        return read_png(content)
    try:
        picture = np.asarray(images.open(io.BytesIO(content)).convert("RGB"))
    except OSError as problem:
        raise UnreadablePicture(str(problem)) from problem
    return picture[..., ::-1]


def grey_levels(picture: np.ndarray) -> np.ndarray:
    """Grey levels of a picture, colours weighted by their brightness and rounded."""
    if picture.shape[2] == 1:
        return picture[..., 0].astype(np.float64)
    blue, green, red = np.moveaxis(picture.astype(np.float64), 2, 0)
    return np.rint(GREY_WEIGHTS[0] * red + GREY_WEIGHTS[1] * green + GREY_WEIGHTS[2] * blue)


# Grey level weights of the red, green and blue channels (ITU-R BT.601).
GREY_WEIGHTS = (0.299, 0.587, 0.114)


class WindowMeans:
    """Mean grey levels of any windows of a picture.

    Few or small windows are added up one by one. Once they hold more pixels than
    the picture several times over, sums over the whole picture give each window from four of them.
    """

    def __init__(self, picture: np.ndarray):
        self.picture = picture
        self.sums = None

    def _totals(self, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
        if self.sums is None:
            self.sums = np.zeros((self.picture.shape[0] + 1, self.picture.shape[1] + 1))
            self.sums[1:, 1:] = grey_levels(self.picture).cumsum(0).cumsum(1)
        return self.sums[y2, x2] - self.sums[y1, x2] - self.sums[y2, x1] + self.sums[y1, x1]

    def __call__(self, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
        """Means over columns ``x1 <= x < x2`` and rows ``y1 <= y < y2``, cut to the picture; NaN for empty windows."""
        height, width, channels = self.picture.shape
        x1, x2 = np.clip(x1, 0, width), np.clip(x2, 0, width)
        y1, y2 = np.clip(y1, 0, height), np.clip(y2, 0, height)
        pixels = np.maximum(x2 - x1, 0) * np.maximum(y2 - y1, 0)
        if self.sums is not None or pixels.sum() > DIRECT_SHARE * height * width:
            total = self._totals(x1, y1, x2, y2)
        else:
            grey = self.picture[..., 0] if channels == 1 else grey_levels(self.picture)
            kind = np.uint64 if channels == 1 else np.float64
            total = np.array([grey[b:d, a:c].sum(dtype=kind) for a, b, c, d in zip(x1.tolist(), y1.tolist(), x2.tolist(), y2.tolist())], np.float64)
        return np.where(pixels > 0, total / np.maximum(pixels, 1), np.nan)


# Windows are added up one by one as long as they hold at most this many times the picture's pixels.
DIRECT_SHARE = 8
