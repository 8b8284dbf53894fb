"""Patterns read texts of two million characters that repeat one fragment in a few seconds.

The fragments are made up so that a search could start anew at each of them.
"""

import time

import pytest
from pyspark.sql import functions as F

from ringlens.llm.languages import declared_language, visible_text
from ringlens.llm.personal_data import personal_data
from ringlens.llm.secret_scan import findings_by_path, update_ledger
from ringlens.llm.url_filter import Rule, judge_urls
from ringlens.session import fresh_path

SIZE = 2_000_000
MARKUP = ["<!--", "<a ", "<html ", "<", "<script>", "<style ", "<a href=", "<a href ", "<html lang ", " ", "<a x=' "]
SECRETS = ["eyJ", "eyJaaaaaaaaaa.", "token ", "token: ", "AKIA", "0123456789abcdef0123456789abcde ", "-----BEGIN A", "a", "api_key='", "eyJ-"]


def seconds(run):
    start = time.monotonic()
    run()
    return time.monotonic() - start


def long_texts(spark, fragments):
    return spark.createDataFrame([(i, f) for i, f in enumerate(fragments)], "doc_id long, fragment string").select(
        "doc_id", F.expr(f"repeat(fragment, cast({SIZE} / length(fragment) AS int))").alias("text"))


@pytest.mark.parametrize("fragment", MARKUP)
def test_markup(spark, fragment):
    pages = long_texts(spark, [fragment]).withColumnRenamed("text", "html").withColumn("url", F.lit("http://a.com/"))
    assert seconds(lambda: pages.select(F.length(visible_text(F.col("html"))), declared_language(F.col("html"))).collect()) < 20
    assert seconds(lambda: judge_urls(pages, (Rule("allow", "a.com", "/"),)).collect()) < 60


def test_secrets_and_personal_data(spark):
    texts = long_texts(spark, SECRETS)
    assert seconds(lambda: findings_by_path(texts, update_ledger(texts, fresh_path(spark, "ledger"))).count()) < 120
    assert seconds(lambda: personal_data(texts).write.format("noop").mode("overwrite").save()) < 120


def test_markup_is_still_told_from_text(spark):
    html = "<p>a < b</p><!-- x > y --><script>if (a<b) c()</script>c<style>d</style><br/>e<!-- open f"
    page = spark.createDataFrame([(html, "<HTML class='x' Lang = \"De-at\">")], "html string, top string")
    text, declared = page.select(visible_text(F.col("html")), declared_language(F.col("top"))).first()
    assert text.split() == ["a", "<", "b", "c", "e"] and declared == "de"
