"""BMP decoding, resizing and principal components on made-up images and vectors."""

import struct

import numpy as np
import pytest

from ridgeline.operators.decomposition import centred_gram, column_means, eigen_decomposition, sign_fixed
from ridgeline.sources.faces import decode_bmp, grey_resized


def bmp(pixels: np.ndarray, bpp: int) -> bytes:
    """An uncompressed bottom-up BMP of made-up pixels (H x W grey, or H x W x 3 RGB)."""
    h, w = pixels.shape[:2]
    stride = ((bpp * w + 31) // 32) * 4
    palette = b"".join(bytes([i, i, i, 0]) for i in range(256)) if bpp == 8 else b""
    offset = 14 + 40 + len(palette)
    rows = []
    for y in range(h - 1, -1, -1):
        if bpp == 8:
            row = bytes(pixels[y].astype(np.uint8).tolist())
        else:
            row = bytes(pixels[y][:, ::-1].astype(np.uint8).reshape(-1).tolist())
        rows.append(row + b"\0" * (stride - len(row)))
    data = b"".join(rows)
    header = b"BM" + struct.pack("<IHHI", offset + len(data), 0, 0, offset)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, bpp, 0, len(data), 0, 0, 256 if bpp == 8 else 0, 0)
    return header + info + palette + data


def test_grey_round_trip_and_resize():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, size=(64, 62))
    rgb = decode_bmp(bmp(img, 8))
    assert rgb.shape == (64, 62, 3)
    np.testing.assert_array_equal(rgb[:, :, 0], img)
    out = grey_resized(rgb)
    ys = ((2 * np.arange(50) + 1) * 64) // 100
    xs = ((2 * np.arange(50) + 1) * 62) // 100
    np.testing.assert_array_equal(out.reshape(50, 50), img[ys][:, xs])


def test_colour_uses_rounded_luma():
    img = np.zeros((2, 3, 3), dtype=int)
    img[0, 0] = (255, 0, 0)
    img[1, 2] = (10, 20, 30)
    rgb = decode_bmp(bmp(img, 24))
    np.testing.assert_array_equal(rgb, img)
    out = grey_resized(rgb, side=2)
    assert out.shape == (4,)
    assert out[0] == np.floor(0.299 * 255 + 0.5)


@pytest.mark.parametrize("blob", [b"", b"not an image at all", None])
def test_unreadable_inputs(blob):
    assert decode_bmp(blob) is None


def test_truncated_file_is_unreadable():
    full = bmp(np.zeros((10, 10)), 8)
    assert decode_bmp(full) is not None
    assert decode_bmp(full[:-20]) is None


def test_components_match_numpy_svd(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, v array<double>").repartition(3)
    mean, n = column_means(df, "v", 6)
    values, vecs = eigen_decomposition(centred_gram(df, "v", 6, mean), n)
    xc = x - x.mean(0)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    np.testing.assert_allclose(values, s ** 2 / (n - 1), rtol=1e-9)
    np.testing.assert_allclose(sign_fixed(vecs[:, :3]), sign_fixed(vt[:3].T), atol=1e-8)
    comps = sign_fixed(vecs)
    assert np.all(np.abs(comps).argmax(0) == np.array([np.argmax(comps[:, j]) for j in range(6)]))


def test_memory_of_decoding_does_not_grow_with_the_batch():
    import pyarrow as pa
    from ridgeline.sources import faces

    n = 2 * faces.FILES_AT_ONCE + 3
    files = pa.RecordBatch.from_arrays([pa.array([f"{i}.bmp" for i in range(n)]), pa.array([b"no bitmap"] * n)], ["path", "content"])
    sizes = [part.num_rows for part in faces._pixels([files])]
    assert sum(sizes) == n and max(sizes) == faces.FILES_AT_ONCE


def test_wide_vectors_are_stacked_in_pieces():
    import pandas as pd
    from ridgeline.operators import linalg

    rows = pd.DataFrame({"x": range(3 * linalg.ROWS_AT_ONCE - 1)})
    parts = list(linalg.sliced([rows, rows[:0]]))
    assert pd.concat(parts).equals(rows) and max(map(len, parts)) == linalg.ROWS_AT_ONCE
