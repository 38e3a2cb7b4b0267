import re
from pathlib import Path

from tests.llm.corpora import make_documents_df, generate_text


def test_corpus_guide_example_runs(spark):
    # The insult and the email address are synthetic test data.
    rows = [
        (i, f"{generate_text(i, 30)}{' idiot' * (i % 3 == 0)}\nMail jo@example.org")
        for i in range(1, 31)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int"
    )
    namespace = {
        "documents": make_documents_df(spark, [*rows, (99, rows[0][1])]),
        "labels": labels_df,
    }
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text("utf-8")
    exec(re.search(r"```python\n(.*?)```", guide, re.DOTALL)[1], namespace)
    expected = {
        i: generate_text(i, 30) + "\nMail [email]" * (i == 1) for i, _ in rows if i % 3
    }
    assert dict(namespace["cleaned"].select("doc_id", "text").collect()) == expected
