"""End-to-end tests of the pipeline stages on a corpus seeded with known cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from martwright.llm.tasks import stored
from tests.llm.support import random_words, table, with_clashing_columns
from tests.support import values

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_tables(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    with_clashing_columns(table(spark, SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: random_words(rng, 200, 500) for doc_id in range(120)}
    toxic_ids = set(range(1, 120, 6))
    for doc_id in toxic_ids:
        # Inject a synthetic toxic word.
        texts[doc_id][rng.randrange(200)] = "grumplewit"
    unique_words = random_words(rng, 100)
    texts |= {
        200: texts[0],
        201: [*texts[2], "more"],
        202: texts[3][40:100] + unique_words,
        203: texts[4][:70],
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    rows += [
        rows[5],
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, " ".join(random_words(rng, 20_000))),
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100)],
    )

    results = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], str(tmp_path))))
    docs_df, filtered_df, deduped_df, trimmed_df, mixed_df, packed_df = results
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    def count_ids(df):
        return Counter(values(df, "doc_id"))

    assert count_ids(docs_df) - count_ids(filtered_df) == Counter(toxic_ids)
    assert count_ids(filtered_df) - count_ids(deduped_df) == Counter([5, 200, 201])
    before, after = (
        set(values(df, "doc_id", "text", "n_chars", "n_words"))
        for df in (deduped_df, trimmed_df)
    )
    assert {row[0] for row in before - after} == {202, 203}
    assert after - before == {
        (202, " ".join(unique_words), len(" ".join(unique_words)), "extra")
    }
    word_counts = [
        sum(len((text or "").split()) for text in values(df, "text"))
        for df in (trimmed_df, mixed_df)
    ]
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=10_300)
        and max(count_ids(mixed_df).values()) == 2
    )
    assert count_ids(packed_df.filter("piece = 0")) == count_ids(mixed_df)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_substring_dedup_uses_one_python_worker_per_task(spark, capsys):
    text = " ".join(random_words(random.Random(0), 60))
    docs_df = table(
        spark, SCHEMA, [(doc_id, text, None, "a", len(text)) for doc_id in range(2)]
    )
    trimmed_df = corpus_pipeline.cut_repeats(spark, docs_df, "")
    trimmed_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert values(trimmed_df, "doc_id") == [0]
