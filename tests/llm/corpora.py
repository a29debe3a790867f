"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from pitchdex.sources.tables import create_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    text_hash shard bucket node key row draw first copy rank digest at group size score removed
    n_removed leaks rule host others n_words lang_pred _salt _key
""".split()


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    return create_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    """Add columns with potentially conflicting names, all set to the sentinel value "mine"."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "odd name.1")}
    )


def assert_passed_through(result_df, *overwritten):
    passthrough = [
        name for name in (*CONFLICTING_COLUMNS, "odd name.1") if name not in overwritten
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    values = (
        result_df.select(*(f"`{name}`" for name in passthrough)).distinct().collect()
    )
    assert [set(row) for row in values] == [{"mine"}]


def generate_text(
    rng: random.Random,
    n_words,
    syllables=("ba", "ko", "ri", "ñé", "tu", "ß", "語", "Mo"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text, n_edits):
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(len(words) < 3, 1)
        ).split()
    return " ".join(words)


def generate_overlapping_texts(seed, n_texts=150):
    """Generate texts with exact and near duplicates, shared passages and internal repetition."""
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(5, 40)) for _ in range(6)]
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "a" * 300,
        "a" * 80 + "\0" * 70,
        "ab" * 90,
        "\0" * 60,
    ]
    while len(texts) < n_texts:
        draw = rng.random()
        base_text = rng.choice(texts) or "nothing"
        if draw < 0.1:
            texts.append(base_text)
        elif draw < 0.5:
            texts.append(apply_random_edits(rng, base_text, rng.randint(1, 4)))
        else:
            parts = [
                generate_text(rng, rng.randint(1, 60)),
                *rng.choices(passages, k=rng.randint(0, 3)),
            ]
            texts.append(rng.choice(" \n").join(rng.sample(parts, len(parts))))
    rng.shuffle(texts)
    return texts


def with_edge_case_ids(texts):
    """Return (doc_id, text) rows including negative, null and duplicate ids and duplicate rows."""
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    long_rows = [row for row in rows if len(row[1] or "") > 200]
    return [
        *rows,
        long_rows[0],
        long_rows[5],
        (long_rows[1][0], long_rows[2][1]),
        (None, long_rows[3][1]),
        (None, None),
    ]
