"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

- the page's visible text, by letter-trigram likelihoods learned from documents of known language;
- the language that its markup declares, by how often each declaration comes with each language;
- its address: a prior for the host, smoothed towards its domain, that towards the address suffix,
  and that towards all pages, so that a new host starts from what its neighbours publish.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import SPACE, text_chunks
from ridgeline.llm.url_filter import url_host
from ridgeline.session import Workspace

SYMBOLS = 64
TEXT_WEIGHT = 0.1
"""Letters of one text depend on each other; this share of their likelihood counts as independent."""
SMOOTHING = 20.0
"""Pages' worth of weight that each wider group has in the prior of a narrower one."""

# 0 for everything but letters, 1-26 for a-z in either case, 27-63 for non-ASCII bytes.
CLASS = np.zeros(256, np.int32)
CLASS[ord("a"):ord("z") + 1] = CLASS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
CLASS[0x80:] = 27 + np.arange(128) % 37


def trigrams(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all letter trigrams, each with the text that it ends in; runs of other characters count once."""
    symbol = CLASS[data]
    keep = np.append(True, (symbol[1:] > 0) | (symbol[:-1] > 0)) if len(symbol) else np.zeros(0, bool)
    text = np.repeat(np.arange(len(off) - 1), np.diff(off))[keep]
    symbol = symbol[keep]
    grams = symbol[2:] + SYMBOLS * symbol[1:-1] + SYMBOLS ** 2 * symbol[:-2]
    inside = text[2:] == text[:-2]
    return grams[inside], text[2:][inside]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for rows, data, off in text_chunks(batches):
        grams, text = trigrams(data, off)
        langs = np.array(rows.column("lang").to_pylist(), object)
        for lang in set(langs):
            total.setdefault(lang, np.zeros(SYMBOLS ** 3, np.int64))
            total[lang] += np.bincount(grams[(langs == lang)[text]], minlength=SYMBOLS ** 3)
    for lang, counts in total.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "gram", "n"])


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log chance of every trigram in each, from documents with a known language."""
    counts = (docs.filter("lang is not null and text is not null").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    lang = np.array(counts.column("lang").to_pylist(), object)
    languages = sorted(set(lang))
    chances = np.full((len(languages), SYMBOLS ** 3), 0.5)
    for i, name in enumerate(languages):
        own = lang == name
        chances[i, counts.column("gram").to_numpy()[own]] += counts.column("n").to_numpy()[own]
    return languages, np.log(chances / chances.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(html: Column) -> Column:
    """Markup without tags, comments, scripts and styles."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """Primary part of the html tag's lang attribute in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))


def _log_prior(counts: DataFrame, keys: list[str], wider: DataFrame | None, n_langs: int) -> DataFrame:
    """Smoothed chances of the languages (array `prior`) for each group of `keys`."""
    own = counts.groupBy(*keys).agg(F.array(*[F.sum(F.when(F.col("best") == i, F.col("n")).otherwise(0)) for i in range(n_langs)]).alias("own"))
    if wider is None:
        return own.select(F.transform("own", lambda n: (n + 1.0) / (F.aggregate("own", F.lit(0).cast("long"), lambda a, b: a + b) + n_langs)).alias("prior"))
    both = own.join(wider, keys[:-1]) if keys[:-1] else own.crossJoin(F.broadcast(wider))
    total = F.aggregate("own", F.lit(0).cast("long"), lambda a, b: a + b)
    return both.select(*keys, F.zip_with("own", "prior", lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING)).alias("prior"))


def identify(spark: SparkSession, pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The most probable language of every page, with its probability.

    Returns page_id, lang, probability, text_lang (by text alone) and declared.  Pages without text
    (null or empty html) go by their address and declaration, and have no text_lang; without any known language in `docs`, lang is null.
    Repeated pages give repeated rows.
    """
    languages, chances = learn(docs)
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), declared_language(F.col("html")).alias("declared"))
    table = spark.sparkContext.broadcast(chances)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in text_chunks(batches):
            grams, text = trigrams(data, off)
            found = np.stack([np.bincount(text, row[grams], minlength=rows.num_rows) for row in table.value], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(rows.num_rows + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel().astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("page_id", "host", "declared")), lists], ["page_id", "host", "declared", "text_score"])

    n = len(languages)
    scored = pages.select("page_id", url_host(F.col("url")).alias("host"), declared_language(F.col("html")).alias("declared"),
                          visible_text(F.col("html")).alias("text")).mapInArrow(
        score, f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, declared string, text_score array<double>")
    labels = F.split("host", r"\.")
    scored = Workspace(spark, "page-language").checkpoint(scored.withColumns({
        "suffix": F.element_at(labels, -1), "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."),
        # a page without text scores 0 throughout: it has no best language and counts for none
        "best": F.when(F.array_min("text_score") < 0, F.array_position("text_score", F.array_max("text_score")).cast("int") - 1).otherwise(-1)}),
        "text-scores")

    counts = scored.groupBy("suffix", "domain", "host", "best").agg(F.count(F.lit(1)).alias("n"))
    prior = _log_prior(counts, [], None, n)
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        prior = _log_prior(counts, keys, prior, n)
    declared = scored.groupBy("declared").agg(F.array(*[F.count(F.when(F.col("best") == i, 1)) for i in range(n)]).alias("with"))
    said = declared.select("declared", F.transform("with", lambda c: F.log(c + 0.5)).alias("said"))
    plain = scored.agg(F.array(*[F.log(F.count(F.when(F.col("best") == i, 1)) + 1.0) for i in range(n)]).alias("plain")).first()["plain"]

    fused = F.zip_with(F.zip_with("text_score", "prior", lambda t, p: TEXT_WEIGHT * t + F.log(p)),
                       F.zip_with("said", F.lit(plain), lambda s, p: s - p), lambda a, b: a + b)
    out = (scored.join(prior.select("host", "prior"), "host").join(said, "declared").withColumn("fused", fused)
           .withColumn("top", F.array_max("fused")))
    names = F.lit(languages)
    return out.select("page_id", F.element_at(names, F.array_position("fused", F.col("top")).cast("int")).alias("lang"),
                      (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))).alias("probability"),
                      F.get(names, F.col("best")).alias("text_lang"), "declared")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every crawled page."""
    return identify(spark, *(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("pages", "documents")))
