"""Face photos: file listing, pixel vectors, principal components, SVD and their checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.text import label_from_path
from ridgeline.functions.vectors import approx_equal
from ridgeline.operators.decomposition import (
    centred_gram, column_means, eigen_decomposition, project, sign_fixed, singular_decomposition, triangular_factor)
from ridgeline.operators.nearest import nearest_others
from ridgeline.session import Workspace
from ridgeline.sources.faces import SIDE, decoded_faces, face_files, image_facts
from ridgeline.sources.folders import read_folder
from ridgeline.sources.matrix import read_matrix, write_matrix

D = SIDE * SIDE
K = 10
SPECTRUM = 300
TOLERANCE = 1e-6


def face_file_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file with its lower-case extension and byte length."""
    return face_files(spark, tables_dir)


FACE_FILE_PATHS_SQL = """
SELECT regexp_replace(path, '^file:', '') AS path,
       CASE WHEN strpos(split_part(regexp_replace(path, '^file:', ''), '/', -1), '.') > 0
            THEN lower(split_part(split_part(regexp_replace(path, '^file:', ''), '/', -1), '.', -1)) ELSE '' END
         AS extension,
       octet_length(content) AS bytes
FROM face_images
"""


def _vectors(spark: SparkSession, tables_dir: str, ws: Workspace) -> DataFrame:
    """Decoded 2,500-pixel vectors, written once; the unreadable-file count is reported."""
    decoded = decoded_faces(spark, tables_dir)
    ws.write(decoded, "decoded")
    all_rows = ws.read("decoded")
    dropped = all_rows.filter(F.col("pixels").isNull()).count()
    ws.write_rows([{"unreadable_files": dropped}], "dropped", "unreadable_files long")
    return all_rows.filter(F.col("pixels").isNotNull())


def face_pixel_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, person and the 50 x 50 grey pixels of every decodable face file."""
    ws = Workspace(spark, "face_pixel_vectors")
    return _vectors(spark, tables_dir, ws).withColumn("pixels", F.col("pixels").cast("array<double>"))


def _pca(spark: SparkSession, tables_dir: str, ws: Workspace):
    """The face vectors, their mean and number, all singular values of the centred faces, and the top components."""
    vectors = _vectors(spark, tables_dir, ws)
    mean, n = column_means(vectors, "pixels", D)
    s, v = singular_decomposition(triangular_factor(vectors, "pixels", D, mean), K)
    return vectors, mean, n, s, sign_fixed(v[:, :K])


def _component_rows(spark: SparkSession, components: np.ndarray, values: np.ndarray) -> DataFrame:
    """(component, dim, weight, variance) of a model-sized d x k matrix, sent through Arrow."""
    d, k = components.shape
    frame = pd.DataFrame({"component": np.repeat(np.arange(k, dtype=np.int32), d),
                          "dim": np.tile(np.arange(d, dtype=np.int32), k),
                          "weight": components.T.reshape(-1).astype(np.float64),
                          "variance": np.repeat(values[:k].astype(np.float64), d)})
    return spark.createDataFrame(frame, "component int, dim int, weight double, variance double")


def face_pca_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten unit eigenvectors of the sample covariance, sign-fixed, with their variances."""
    ws = Workspace(spark, "face_pca_components")
    _, _, n, s, components = _pca(spark, tables_dir, ws)
    out = _component_rows(spark, components, s ** 2 / max(n - 1, 1))
    _write_components(ws, out)
    return out


def _write_components(ws: Workspace, comps: DataFrame) -> str:
    wide = comps.groupBy("dim").pivot("component").agg(F.first("weight"))
    cols = [c for c in wide.columns if c != "dim"]
    return write_matrix(wide, "dim", sorted(cols, key=int), ws.path("components_csv"))


def face_projections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each centred face vector multiplied by the ten components."""
    ws = Workspace(spark, "face_projections")
    vectors, mean, _, _, components = _pca(spark, tables_dir, ws)
    return project(vectors, "pixels", D, mean, components, "path")


def face_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name each face by the nearest other photo among the ten projections; the share of right names is reported."""
    ws = Workspace(spark, "face_recognition")
    vectors, mean, _, _, components = _pca(spark, tables_dir, ws)
    faces = ws.checkpoint(project(vectors, "pixels", D, mean, components, "path"), "projections")
    nearest = nearest_others(spark, faces.select(F.col("path").alias("id"), F.col("projection").alias("vector")), components.shape[1])
    person, match = label_from_path(F.col("path")), label_from_path(F.col("match_id"))
    named = ws.checkpoint(faces.join(nearest, faces["path"] == nearest["id"], "left").select(
        "path", person.alias("person"), F.col("match_id").alias("match_path"), match.alias("match_person"), "distance",
        F.coalesce(person == match, F.lit(False)).alias("correct")), "matches")
    ws.write(named.agg(F.avg(F.col("correct").cast("double")).alias("share_correct")), "share_correct")
    return named


def import_face_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below a folder with its person and, where it decodes, size, channels and mean grey value.

    The readable images are written as a table of path, person and content; the others go to a quarantine.
    """
    ws = Workspace(spark, "face_folder_import")
    files = read_folder(spark, folder).withColumn("image", image_facts("content")).withColumn("person", label_from_path(F.col("path")))
    files.select("*", F.col("image.readable").alias("readable")).write.partitionBy("readable").parquet(ws.path("files"))
    return ws.read("files").select("path", "person", "bytes", F.col("readable").cast("boolean"), "image.height", "image.width", "image.channels", "image.mean_grey")


def face_svd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten singular values, right vectors (sign-fixed) and U = X V / s of the centred faces.

    s and V come from a tree of QR factorisations; U is one distributed projection.
    pca_svd_agreement checks this route against the eigenvectors of the covariance.
    """
    ws = Workspace(spark, "face_svd")
    vectors, mean, n, s, components = _pca(spark, tables_dir, ws)
    k = min(K, n, D)
    s, v = s[:k], components[:, :k]
    schema = "kind string, path string, component int, dim int, value double"
    d, k = v.shape
    small = [("s", None, c, None, float(s[c])) for c in range(len(s))] + [
        ("v", None, c, dim, float(v[dim, c])) for c in range(k) for dim in range(d)]
    safe = np.where(s > 0, s, np.nan)
    u = project(vectors, "pixels", D, mean, v, "path", "u", scale=safe)
    u_rows = u.select("path", F.posexplode("u").alias("component", "value")).select(
        F.lit("u").alias("kind"), "path", F.col("component").cast("int"), F.lit(None).cast("int").alias("dim"),
        "value")
    return spark.createDataFrame(small, schema).unionByName(u_rows)


def face_singular_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest min(300, faces, 2500) singular values with their running total."""
    ws = Workspace(spark, "face_singular_spectrum")
    _, _, n, s, _ = _pca(spark, tables_dir, ws)
    m = min(SPECTRUM, n, D)
    rows = [(r + 1, float(s[r])) for r in range(m)]
    spec = spark.createDataFrame(rows, "rank int, value double")
    write_matrix(spark.createDataFrame([(0, ",".join(repr(float(x)) for x in s))], "row int, line string"),
                 "row", ["line"], ws.path("singular_values_csv"))
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spec.withColumn("cumulative", F.sum("value").over(w))


def pca_svd_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the SVD right vectors equal the components, and U s the projections, up to sign?

    The components are found a second way for this: as eigenvectors of the covariance, whose sums are spread
    over the cluster by matrix row.  Where faces are few, components without any variance have no direction of
    their own and are left out.
    """
    ws = Workspace(spark, "pca_svd_agreement")
    vectors, mean, n, s, v = _pca(spark, tables_dir, ws)
    k = int((s[:min(K, n, D)] > 1e-9 * s.max(initial=0.0)).sum())
    s, v = s[:k], v[:, :k]
    components = sign_fixed(eigen_decomposition(centred_gram(vectors, "pixels", D, mean), n)[1][:, :k])
    same = all(np.allclose(components[:, c], v[:, c], rtol=0, atol=TOLERANCE)
               or np.allclose(components[:, c], -v[:, c], rtol=0, atol=TOLERANCE) for c in range(k))
    same = same and components.shape[1] == v.shape[1]
    proj = project(vectors, "pixels", D, mean, components[:, :k], "path", "p")
    safe = np.where(s[:k] > 0, s[:k], np.nan)
    us = project(vectors, "pixels", D, mean, v[:, :k], "path", "us", scale=safe) \
        .withColumn("us", F.transform("us", lambda x, i: x * F.get(F.array(*[F.lit(float(x)) for x in s[:k]]), i)))
    joined = proj.join(us, "path")
    agree = approx_equal(F.col("p"), F.col("us"), TOLERANCE) | approx_equal(
        F.col("p"), F.transform("us", lambda x: -x), TOLERANCE)
    row = joined.agg(F.count_if(agree).alias("rows_agree"), F.count(F.lit(1)).alias("n_faces")).first()
    return spark.createDataFrame([(bool(same), int(row["rows_agree"]), int(row["n_faces"]))],
                                 "components_agree boolean, rows_agree bigint, n_faces bigint")


def eigenface_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component laid out as a 50 x 50 picture: (component, y, x, weight)."""
    comps = face_pca_components(spark, tables_dir)
    return comps.select("component", (F.col("dim") / SIDE).cast("int").alias("y"),
                        (F.col("dim") % SIDE).cast("int").alias("x"), "weight")


def component_matrix_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the component matrix as headerless text, read it back, report shape and error."""
    ws = Workspace(spark, "component_matrix_round_trip")
    _, _, _, values, components = _pca(spark, tables_dir, ws)
    comps = _component_rows(spark, components, values)
    path = _write_components(ws, comps)
    back = read_matrix(spark, path)
    shape = back.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("values")).alias("cols"),
                     F.min(F.size("values")).alias("min_cols")).first()
    expected = spark.createDataFrame([(dim, [float(x) for x in components[dim]]) for dim in range(components.shape[0])],
                                     "row long, written array<double>")
    diff = back.join(expected, "row").select(F.array_max(F.zip_with("values", "written", lambda a, b: F.abs(a - b)))
                                             .alias("d")).agg(F.max("d")).first()[0]
    cols = shape["cols"] if shape["cols"] == shape["min_cols"] else None
    return spark.createDataFrame([(int(shape["rows"]), cols, float(diff) if diff is not None else None)],
                                 "rows int, cols int, max_abs_diff double")
