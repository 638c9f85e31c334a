import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from latebird.sources.store import Store
from tests.llm.corpus import (
    by_id,
    make_documents,
    replace_random_words,
    losing_executors,
    random_text,
)
from tests.support import stopped_while_writing

# The email address and low-quality texts are synthetic test data.
EMAIL_ADDRESS = "nobody.1@mail.example.com"
TEXTS = {
    n: random_text(n, 80) if n % 3 else random_text(n, 80).replace(" ", "$$$ ")
    for n in range(120)
}
TEXTS |= {
    200: TEXTS[1],
    201: replace_random_words(TEXTS[2], 0, 1),
    202: f"{random_text(202, 40)} {replace_random_words(random_text(-999, 30), 0, 2)}",
    203: f"{random_text(203, 200)} {EMAIL_ADDRESS}",
    204: random_text(204, 1500),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [*TEXTS.items(), (1, TEXTS[1]), (None, TEXTS[4]), (300, None), (301, "")]
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "n_chars": len(text or ""),
                "score": None if text else 1,
            }
            for n, text in rows
        ],
        "labels": [{"doc_id": n, "quality": int(n % 3 > 0)} for n in range(100)],
        "benchmark": [{"item_id": 0, "text": random_text(-999, 30)}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_all_stages_apply_despite_executor_loss_and_restart(spark, data, tmp_path):
    with losing_executors(spark):
        with stopped_while_writing("decontamination"):
            corpus_pipeline.run(spark, data, str(tmp_path))
        pieces = corpus_pipeline.run(spark, data, str(tmp_path))

    store = Store(spark, str(tmp_path))
    assert len(list(store.versions("quality"))) == 1
    tables = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        table.columns == ["doc_id", "text", "n_chars", "score"] for table in tables
    )
    filtered, deduplicated, decontaminated, redacted = map(by_id, tables)
    assert set(filtered) - {300, 301} == {n for n in TEXTS if n % 3 or n >= 200}
    assert set(filtered) - set(deduplicated) == {200, 201}
    assert set(deduplicated) - set(decontaminated) == {202}
    assert [n for n in decontaminated if decontaminated[n] != redacted[n]] == [
        203
    ] and EMAIL_ADDRESS not in redacted[203][0]
    assert {piece.doc_id for piece in pieces.collect()} == set(decontaminated)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_accept_an_empty_table(spark, data, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents(spark, []), data
        ).collect()
        == []
    )


def test_cli_reports_stages_of_completed_run(spark, data, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    names = list(dict(corpus_pipeline.STAGES))
    for count, name in enumerate(names):
        store.write(name, spark.range(count, numPartitions=1))
    corpus_pipeline.main(["--data", data, "--output", str(tmp_path)])
    expected = [
        f"{name}: {count} rows in {store.current(name)}"
        for count, name in enumerate(names)
    ]
    assert capsys.readouterr().out.splitlines() == expected
