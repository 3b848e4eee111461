from collections import Counter

import corpus_pipeline
from lakeprep.llm.documents import SCHEMAS, read_table
from lakeprep.scratch import materialize
from tests.helpers import create_df
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic insult used as test data.
TOXIC_WORD = "dunderhead"


def write_tables(spark, folder, texts, labels=(), benchmark=()):
    rows = [
        (doc_id, text, None, None, len(text or "") or None) for doc_id, text in texts
    ]
    for name, table in {
        "documents": rows,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        create_df(spark, table, SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, dice, tmp_path):
    texts = {
        n: f"{generate_text(dice, 100)} {f'{TOXIC_WORD} ' * 2 * (n % 5 == 0)}"
        for n in range(200)
    }
    labels = [(n, 1, int(n % 5 == 0)) for n in range(150)]
    footer = "\n".join(generate_text(dice, 4) for _ in range(20))
    question = generate_text(dice, 25)
    texts |= {n: f"{generate_text(dice, 200)}\n{footer}" for n in (201, 202)}
    texts |= {
        203: texts[201],
        204: apply_random_edits(dice, texts[1], 1),
        205: f"{generate_text(dice, 80)} {question}",
    }
    folder = write_tables(spark, tmp_path, texts.items(), labels, [(1, question)])

    docs, dropped_ids = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids[name] = {
            row.doc_id for row in input_docs.join(docs, "doc_id", "left_anti").collect()
        }
    toxic_ids = set(range(0, 200, 5))
    assert list(dropped_ids.values()) == [toxic_ids, {203}, {204}, {205}]
    assert [row.doc_id for row in docs.collect() if row.text != texts[row.doc_id]] == [
        202
    ]

    packed_ids = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    )
    assert packed_ids == Counter(texts.keys() - toxic_ids - {203, 204, 205})


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, make_edge_case_rows(), [(8, None, None)], [(None, None)]
    )
    docs = source = with_clashing_columns(read_table(spark, folder, "documents"))
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source.dtypes
        docs = materialize(stage(spark, docs, folder))
    assert docs.filter("piece = 0").count() == len(make_edge_case_rows()) - 3


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
