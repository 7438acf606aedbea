"""Tests that text-decoding operators tolerate synthetic input with invalid UTF-8."""

from pyspark.sql import functions as F

from kerbline.llm.html_extraction import DEFAULT_MODEL, extract_main_text
from kerbline.llm.language_id import fit_language_model, identify_languages
from kerbline.llm.toxicity import score_toxicity
from kerbline.llm.transcripts import format_chats
from tests.llm.support import table


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    input_df = table(
        spark, "text binary, lang string", [(b"<article>caf\xe9 open</article>", "en")]
    )
    input_df = input_df.withColumn("text", F.col("text").cast("string"))
    assert (
        extract_main_text(input_df, DEFAULT_MODEL, "text").first().text
        == "caf\ufffd open"
    )
    assert score_toxicity(input_df).select("clauses").first().clauses == []
    assert (
        "caf\ufffd"
        in format_chats(input_df, text_column="text").select("chat").first().chat
    )
    predictions_df = identify_languages(input_df, fit_language_model(input_df))
    assert predictions_df.select("lang_pred").first().lang_pred == "en"
