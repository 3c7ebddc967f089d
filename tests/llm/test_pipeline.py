"""End-to-end tests from documents to token IDs, with a synthetic case for each pipeline stage."""

from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import generate_sentence, table, words

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table(spark, schema, tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    rng = Random(1)
    item = generate_sentence(rng, 30)
    essay = generate_sentence(rng, 3000)
    passage = f"{generate_sentence(rng, 30)}\n{generate_sentence(rng, 30)}"
    # Every fourth document is synthetic low-quality text.
    texts = {
        n: generate_sentence(rng, 40) if n % 4 else "## ".join(words(rng, 40))
        for n in range(120)
    }
    texts |= {
        201: f"{passage}\n{essay}",
        202: f"{generate_sentence(rng, 40)}\n{passage}",
        203: f"{passage}\n{essay}",
        205: f"{passage} {essay} More.".replace("\n", " "),
        206: f"{generate_sentence(rng, 40)} {item}",
    }
    data_dir = write(
        spark,
        tmp_path,
        documents=[
            (n, text, None, None, None) for n, text in [*texts.items(), (1, texts[1])]
        ],
        labels=[(n, int(n % 4 > 0), None) for n in range(80)],
        benchmark=[(1, item)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "leaks", "token_ids")}
    )
    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        dropped_by_stage.append(
            remaining_ids
            - (remaining_ids := {row.doc_id for row in docs.select("doc_id").collect()})
        )

    assert dropped_by_stage == [set(range(0, 120, 4)), {203}, {205}, {206}, set()]
    deduplicated_row = (
        spark.read.parquet(f"{data_dir}/line_dedup").filter("doc_id = 202").first()
    )
    assert deduplicated_row.text == texts[202].split("\n")[0]
    assert deduplicated_row.n_chars == len(deduplicated_row.text)
    assert docs.filter("round_trips AND n_tokens > 0").count() == len(remaining_ids)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [([], []), ([(2, None), (3, ""), (None, "a")], [(2, 0, True), (None, 1, True)])],
)
def test_handles_empty_inputs_and_null_values(spark, tmp_path, texts, expected):
    data_dir = write(
        spark, tmp_path, documents=[(*row, None, None, None) for row in texts]
    )
    result = corpus_pipeline.run(spark, data_dir).drop("token_ids")
    assert sorted(map(tuple, result.collect()), key=str) == expected
