"""Check that the README example runs and produces the expected output."""

import re
from pathlib import Path
from feedgate.sources.inputs import create_local_df
from tests.helpers import collect_rows

PROJECT_ROOT = Path(__file__).parents[1]


def test_readme_example_runs(spark):
    payments_df = create_local_df(
        spark,
        [
            (1, 9.0, "card", 0.0, 1),
            (1, 9.0, "card", 4.0, 2),
            (2, 5.0, "invoice", 6.0, 1),
        ],
        "payment_id int, total double, method string, refund double, updated_at int",
    )
    namespace = {"payments": payments_df}
    exec(
        re.search(
            r"```python\n(.*?)```",
            (PROJECT_ROOT / "README.md").read_text("utf-8"),
            re.DOTALL,
        )[1],
        namespace,
    )
    assert collect_rows(namespace["latest"], "payment_id", "refund") == [(1, 4.0)]
    assert collect_rows(namespace["held"], "_dq_reasons") == [
        (["refund_within_total"],)
    ]
