"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of auxiliary tables. All
stages but the last return the retained documents with their schema unchanged. Every stage treats
null text as empty, drops rows with a null doc_id, deduplicates on doc_id, accepts extra columns,
and returns an empty result for empty input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from latebird.llm import jobs
from latebird.llm.cli import build_folder_parser
from latebird.llm.decontamination import drop_contaminated
from latebird.llm.jaccard_join import drop_near_duplicates
from latebird.llm.quality import drop_low_quality
from latebird.llm.surrogates import replace_personal_data
from latebird.llm.tables import read_corpus_table
from latebird.runtime import build_session
from latebird.sources.store import Store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(
        docs, jobs.train_quality_model(docs, sf_dir), jobs.MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` if present."""
    pseudonymised_df = replace_personal_data(docs, jobs.get_surrogate_secret())
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymised_df.withColumn("n_chars", coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents, writing each result as Parquet for the next stage.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    """
    store = Store(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write_once(name, stage, spark, docs, sf_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    args = build_folder_parser(main.__doc__).parse_args(argv)
    store = Store(build_session(), args.output)
    run(store.spark, args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count()} rows in {store.current(name)}")


if __name__ == "__main__":
    main()
