"""Repeated ids, clashing column names and empty pages."""

from collections import Counter

from pyspark.sql import functions as F

from ridgeline.llm import mixing, page_language


def test_mix_with_repeated_ids_and_clashing_columns(spark):
    # Made-up documents: every id twice.
    rows = [(i // 2, "word " * (i % 7 + 1), f"s{i % 3}", f"mark {i}", i, -i, "e") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, draw long, copies long, extra string").repartition(3)
    chosen, _ = mixing.plan_mix(spark, docs, F.array("source"))
    planned = Counter({tuple(r.row): r.copies for r in chosen.collect()})
    assert set(planned) == set(rows) and chosen.count() == 40
    assert +planned == Counter(map(tuple, mixing.mix_corpus(spark, docs, "").collect()))


def test_pages_without_text_count_for_no_language(spark):
    docs = spark.createDataFrame([("de", "der die das und nicht ein haus " * 9), ("fr", "le la les une maison est dans " * 9)], "lang string, text string")
    french = "<html><body>la maison est dans les une la les</body></html>"
    # Made-up pages: one site with French text on every second page, one without any text.
    pages = [(i, f"http://www.site.example/{i}", french if i % 2 else None) for i in range(20)]
    pages += [(20, "http://blank.example/", ""), (21, None, "<html lang='fr'></html>")]
    found = {r.page_id: r for r in page_language.identify(
        spark, spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert len(found) == 22 and all(found[i].text_lang == ("fr" if i % 2 else None) for i in range(20))
    assert all(found[i].lang == "fr" for i in range(20)) and found[20].text_lang is None
