"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import corpus_pipeline
from itemsim.llm.tables import SCHEMAS, load
from itemsim.scratch import spill
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import create_df


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    item = make_text(30, "item")
    clean_texts = {n: make_text(120, n) for n in range(40)} | {
        40: make_text(20_000, "long")
    }
    texts = clean_texts | {
        50: None,
        51: "",
        52: "совсем другой язык",
        60: clean_texts[1],
        61: f"{clean_texts[2]} kalo",
        70: f"{make_text(80, 70)} {item}",
        80: f"{make_text(80, 80)} someone@example.org",
    }
    rows = [
        (n, t, "aa" if n < 38 else None, f"s{n % 3}" if n else None, len(t or ""))
        for n, t in texts.items()
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=[*rows, rows[3]], benchmark=[(1, item), (2, None)]
    )
    docs = input_docs = with_conflicting_columns(
        load(spark, data_dir, "documents"), "score", "leaks", "spans", "class_id"
    )

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{50, 51, 52}, {60, 61}, {70}, set()]
    ):
        docs = spill(stage(spark, docs, data_dir))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        assert docs.columns == input_docs.columns and {
            row.doc_id for row in docs.collect()
        } == set(texts)
    texts[80] = f"{make_text(80, 80)} [EMAIL]"
    assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == [
        (n, t, len(t)) for n, t in texts.items()
    ]

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert (
        abs(
            sum(row.n_words for row in mix)
            - sum(len(text.split()) for text in texts.values())
        )
        < 200
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )
