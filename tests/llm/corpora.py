"""Small test corpora. All texts are synthetic."""

import random

from feedgate.sources.inputs import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "words",
    "size",
    "position",
    "fingerprint",
    "group",
    "shard",
    "score",
    "a.b",
    "_salt",
)


def generate_text(seed, n_words, vocab_size=5000):
    """Generate a text of random words; texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(word_id):
    rng = random.Random(word_id)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with conflicting columns and up to 3 partitions."""
    padded_rows = [
        (*row, None, None)[:4] + ("extra",) * len(CONFLICTING_COLUMNS) for row in rows
    ]
    schema = ", ".join([SCHEMA, *[f"`{name}` string" for name in CONFLICTING_COLUMNS]])
    return create_local_df(spark, padded_rows, schema).coalesce(3)


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, unusual characters, duplicate rows and duplicate IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "12345 !!! ..."),
        (905, "ÉCOLE Straße ΟΔΟΣ. 東京   😀 a\x00b \x1c\x85"),
        (906, generate_text(906, 60_000)),
        (907, "x" * 200_000),
        (908, generate_text(908, 40)),
        (908, generate_text(908, 40)),
        (909, generate_text(909, 40)),
        (909, generate_text(910, 40)),
        (None, generate_text(911, 40)),
        (None, None),
    ]


def sample_rows(spark, sample_dir, table, *columns):
    return [
        tuple(row)
        for row in spark.read.parquet(f"{sample_dir}/{table}.parquet")
        .select(*columns)
        .collect()
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(nodes, has_edge):
    """Map each node to its connected component using pairwise comparisons."""
    components = {}
    for node in nodes:
        if node not in components:
            component, frontier = {node}, [node]
            while frontier:
                current = frontier.pop()
                neighbours = {
                    other
                    for other in nodes
                    if other not in component and has_edge(current, other)
                }
                component |= neighbours
                frontier += neighbours
            components |= dict.fromkeys(component, component)
    return components
