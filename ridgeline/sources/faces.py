"""Face photos: uncompressed BMP bytes to fixed-size grey pixel vectors.

Decoding runs on Arrow batches, a few files at a time; the per-file work is a few NumPy
slices.  Files that are empty, truncated or not bitmaps decode to NULL and are dropped by
the caller, which counts them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ridgeline.functions.text import label_from_path
from ridgeline.sources.tables import read_table

SIDE = 50
FILES_AT_ONCE = 256


def decode_bmp(content: bytes | None) -> np.ndarray | None:
    """(H, W, 3) RGB uint8 array of an uncompressed 8, 24 or 32-bit BMP, else None."""
    if content is None or len(content) < 26 or content[:2] != b"BM":
        return None
    try:
        offset = struct.unpack_from("<I", content, 10)[0]
        dib = struct.unpack_from("<I", content, 14)[0]
        if dib == 12:
            width, height = struct.unpack_from("<hh", content, 18)
            bpp = struct.unpack_from("<H", content, 24)[0]
            compression, colors, entry = 0, 0, 3
        elif dib >= 40 and len(content) >= 54:
            width, height = struct.unpack_from("<ii", content, 18)
            bpp = struct.unpack_from("<H", content, 28)[0]
            compression = struct.unpack_from("<I", content, 30)[0]
            colors = struct.unpack_from("<I", content, 46)[0]
            entry = 4
        else:
            return None
    except struct.error:
        return None
    top_down = height < 0
    height = abs(height)
    if width <= 0 or height <= 0 or compression not in (0, 3) or bpp not in (8, 24, 32):
        return None
    stride = ((bpp * width + 31) // 32) * 4
    row_bytes = (bpp * width + 7) // 8
    if offset + stride * (height - 1) + row_bytes > len(content):
        return None
    buf = np.frombuffer(content, dtype=np.uint8)
    rows = np.lib.stride_tricks.as_strided(buf[offset:], shape=(height, row_bytes), strides=(stride, 1))
    if bpp == 8:
        n_colors = colors or 256
        pal_start = 14 + dib
        if pal_start + n_colors * entry > offset:
            n_colors = max(0, (offset - pal_start) // entry)
        if n_colors == 0:
            return None
        palette = buf[pal_start:pal_start + n_colors * entry].reshape(n_colors, entry)[:, :3][:, ::-1]
        idx = rows[:, :width]
        if idx.max(initial=0) >= n_colors:
            return None
        rgb = palette[idx]
    else:
        k = bpp // 8
        rgb = rows[:, :width * k].reshape(height, width, k)[:, :, :3][:, :, ::-1]
    if not top_down:
        rgb = rgb[::-1]
    return np.ascontiguousarray(rgb)


def grey_resized(rgb: np.ndarray, side: int = SIDE) -> np.ndarray:
    """Nearest-neighbour resize sampled at pixel centres, then luma rounded half away from zero.

    Output pixel (y, x) takes source row floor((y + 0.5) H / side) and column
    floor((x + 0.5) W / side); integer arithmetic keeps the sampling exact.
    """
    h, w = rgb.shape[:2]
    ys = ((2 * np.arange(side) + 1) * h) // (2 * side)
    xs = ((2 * np.arange(side) + 1) * w) // (2 * side)
    return grey_pixels(rgb[ys][:, xs]).astype(np.float64).reshape(-1)


def grey_pixels(rgb: np.ndarray) -> np.ndarray:
    """Luma of every pixel, rounded half away from zero."""
    return (rgb.astype(np.int64) @ np.array([299, 587, 114]) + 500) // 1000


def _image_facts(content: pd.Series) -> pd.DataFrame:
    """Size, channels and mean grey value of each file that decodes; a bitmap has one channel if its palette is grey."""
    facts = []
    for blob in content:
        rgb = decode_bmp(bytes(blob)) if blob is not None else None
        if rgb is None:
            facts.append((False, None, None, None, None))
            continue
        bits = struct.unpack_from("<H", blob, 24 if struct.unpack_from("<I", blob, 14)[0] == 12 else 28)[0]
        grey = bits == 8 and bool((rgb == rgb[:, :, :1]).all())
        facts.append((True, *rgb.shape[:2], 1 if grey else 3, float(grey_pixels(rgb).mean())))
    frame = pd.DataFrame(facts, columns=["readable", "height", "width", "channels", "mean_grey"])
    return frame.astype({"readable": bool, "height": "Int32", "width": "Int32", "channels": "Int32", "mean_grey": float})


image_facts = pandas_udf(_image_facts, T.StructType([
    T.StructField("readable", T.BooleanType()), T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("mean_grey", T.DoubleType())]))


def _pixels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pixels of each file, a few files at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, FILES_AT_ONCE):
            part = batch.slice(at, FILES_AT_ONCE)
            images = (decode_bmp(blob.as_py()) for blob in part.column("content"))
            pixels = [None if rgb is None else grey_resized(rgb).astype(np.int16) for rgb in images]
            yield pa.RecordBatch.from_arrays([part.column("path"), pa.array(pixels, pa.list_(pa.int16()))], ["path", "pixels"])


def decoded_faces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, person and pixels (NULL when the file does not decode), as whole numbers of two bytes."""
    files = read_table(spark, tables_dir, "face_images", ["path", "content"])
    pixels = files.mapInArrow(_pixels, "path string, pixels array<smallint>")
    return pixels.select("path", label_from_path(F.col("path")).alias("person"), "pixels")


def face_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file with its extension and byte length, readable or not."""
    files = read_table(spark, tables_dir, "face_images", ["path", "content"])
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    name = F.element_at(F.split(path, "/"), -1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return files.select(path.alias("path"), ext.alias("extension"), F.octet_length("content").cast("bigint").alias("bytes"))
