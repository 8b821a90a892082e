"""Web pages classified by the words of their title and body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.text import word_tokens
from ridgeline.plans.pages import LABELED_PAGES_SQL, page_part_sql, split_part
from ridgeline.session import Workspace
from ridgeline.sources.pages import unquote
from ridgeline.sources.tables import read_table


def page_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """urlid, label, part and the words of each page, once a page; a missing title or body has none."""
    pages = read_table(spark, tables_dir, "site_pages", ["urlid", "boilerplate", "label"])
    text = F.from_json(F.replace(F.expr("substring(boilerplate, 2, length(boilerplate) - 2)"), F.lit('""'), F.lit('"')), "title string, body string")
    words = F.concat(*(F.coalesce(word_tokens(text[c]), F.array().cast("array<string>")) for c in ("title", "body")))
    return (pages.select(unquote(F.col("urlid")).alias("urlid"), unquote(F.col("label")).try_cast("double").alias("label"), words.alias("words"))
            .dropDuplicates(["urlid"]).withColumn("part", split_part(F.col("urlid"))))


def page_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes on word counts: each test page's log odds for label 1; the accuracy is written.

    Word weights are a table joined by word, and pages send each of their words once with its count.
    """
    ws = Workspace(spark, "page_text_classifier")
    pages = ws.checkpoint(page_words(spark, tables_dir), "pages")
    train, test = pages.filter("part = 'train'"), pages.filter("part = 'test'")
    ones = F.sum("label").cast("long")
    seen = ws.checkpoint(train.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        ones.alias("ones"), (F.count(F.lit(1)) - ones).alias("zeros")), "words")
    n_ones, n = train.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    totals = seen.agg(F.coalesce(F.sum("ones"), F.lit(0)), F.coalesce(F.sum("zeros"), F.lit(0)), F.count(F.lit(1))).first()
    prior = F.log(F.lit(n_ones + 1.0)) - F.log(F.lit(n - n_ones + 1.0))
    odds = F.log(F.col("ones") + 1) - F.log(F.col("zeros") + 1) - F.log(F.lit(totals[0] + totals[2])) + F.log(F.lit(totals[1] + totals[2]))
    counted = test.select("urlid", F.explode("words").alias("word")).groupBy("urlid", "word").agg(F.count(F.lit(1)).alias("n"))
    evidence = counted.join(seen.select("word", odds.alias("odds")), "word").groupBy("urlid").agg(F.sum(F.col("n") * F.col("odds")).alias("evidence"))
    score = prior + F.coalesce("evidence", F.lit(0.0))
    scored = ws.checkpoint(test.join(evidence, "urlid", "left").select("urlid", "label", score.alias("score"), (score > 0).cast("double").alias("prediction")), "scores")
    ws.write(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n")), "accuracy")
    return scored


PAGE_TEXT_CLASSIFIER_SQL = f"""
WITH e AS ({LABELED_PAGES_SQL}), labels AS (SELECT DISTINCT urlid, label FROM e),
raw AS (SELECT DISTINCT replace(urlid, '"', '') AS urlid, replace(boilerplate[2:-2], '""', '"') AS json FROM site_pages),
p AS (SELECT urlid, label, {page_part_sql('urlid')} AS part,
             list_filter(regexp_split_to_array(concat_ws(' ', json_extract_string(json, '$.title'), json_extract_string(json, '$.body')),
                                               '[^A-Za-z0-9_]+'), lambda w: w <> '') AS words FROM raw JOIN labels USING (urlid)),
t AS (SELECT urlid, label, part, lower(unnest(words)) AS word FROM p),
w AS (SELECT word, sum(label) AS ones, sum(1 - label) AS zeros FROM t WHERE part = 'train' GROUP BY word),
s AS (SELECT sum(ones) AS ones, sum(zeros) AS zeros, count(*) AS v FROM w),
d AS (SELECT sum(label) AS ones, count(*) - sum(label) AS zeros FROM p WHERE part = 'train'),
x AS (SELECT urlid, sum(ln(w.ones + 1) - ln(w.zeros + 1) - ln(s.ones + s.v) + ln(s.zeros + s.v)) AS evidence
      FROM t JOIN w USING (word), s WHERE part = 'test' GROUP BY urlid)
SELECT urlid, label, ln(d.ones + 1) - ln(d.zeros + 1) + coalesce(evidence, 0) AS score,
       CASE WHEN ln(d.ones + 1) - ln(d.zeros + 1) + coalesce(evidence, 0) > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM p LEFT JOIN x USING (urlid), d WHERE part = 'test'
"""
