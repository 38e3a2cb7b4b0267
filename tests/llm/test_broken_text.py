from pyspark.sql.functions import col

from feedgate.llm import jobs, language, packing, pii, toxicity


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    documents_df = spark.sql(
        "SELECT 1L AS doc_id, string(x'6162ff20c3') || ' a@b.c' AS text, 'en' AS lang, 0 AS toxic"
    )
    text_col = col("text")
    tokenizer = jobs.load_default_tokenizer()
    result_df = documents_df.select(
        language.train(documents_df).predict(text_col)["lang"],
        toxicity.train(documents_df, documents_df).score(text_col) < 0.5,
        pii.redacted(text_col, pii.train(documents_df).spans(text_col)),
    )
    assert tuple(result_df.first()) == ("en", True, "ab� � [email]")
    token_ids = packing.as_matrix(
        packing.pack(documents_df, tokenizer, 16).toArrow()["input_ids"], 16
    )
    assert (
        tokenizer.encoding().decode(token_ids[token_ids != tokenizer.end_id].tolist())
        == "ab� � a@b.c"
    )
