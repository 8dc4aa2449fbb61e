"""From raw documents to packed training sequences: quality, language, near duplicates, packing.

Each stage reads the previous stage's output. All stages except the last are filters that leave columns
unchanged. The first stage drops null, empty and very short texts. There is no maximum text length, and
empty input produces no sequences. Duplicate rows are removed. Distinct texts with the same id or a null
id are filtered and packed independently.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.language import train_language_model
from logloom.llm.packing import pack
from logloom.llm.quality import learn_quality_rules
from logloom.llm.queries import (
    MAX_DISTANCE,
    SEQUENCE_LENGTH,
    SHINGLE_WORDS,
    training_pieces,
)
from logloom.llm.simhash import drop_near_duplicates
from logloom.llm.tables import read_corpus_table
from logloom.session import get_session, temporarily
from logloom.storage import Folder, passing_scratch, scratch_path

# Pieces include their token ids, so limit the pool size to keep each pool within 40 MB.
_PACKING_POOL_SIZE = 5000
# Tokenisation needs memory outside the executor heap, which earlier stages have already grown to its
# maximum: each worker holds a word cache, and each text batch is copied several times on its way there.
_CACHE_BYTES = 48 << 20
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rule or by a decision list trained on the ``labels`` table."""
    return learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents it cannot classify."""
    return train_language_model(docs).keep(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece of token ``ids`` a position in a training sequence."""
    # pack() materializes the pieces eagerly, so tokenisation runs while the config override is active.
    with temporarily(spark, _SMALL_ARROW_BATCH_CONF):
        return pack(
            training_pieces(docs, _CACHE_BYTES),
            SEQUENCE_LENGTH,
            pool_size=_PACKING_POOL_SIZE,
        )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing stage outputs to shared scratch space."""
    return resume_pipeline(spark, sf_dir, scratch_path(spark, "pipeline"))


def resume_pipeline(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the stages that have no output in ``work_dir`` yet and return the final stage's output.

    Each output is committed atomically as a Parquet directory named after its stage. An interrupted run
    therefore resumes at the unfinished stage, and different input needs a different ``work_dir``. A
    stage's intermediate data is cleaned up when the stage ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_folder = Folder(spark, work_dir)
    for name, stage in STAGES:
        output_folder = work_folder / name
        if not output_folder.exists():
            with passing_scratch(spark), work_folder.draft() as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
                staging_folder.move_to(output_folder)
        docs = spark.read.parquet(output_folder.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' results; repeat it to resume",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    resume_pipeline(spark, args.data, args.out)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.out}/{name}').count()} rows")


if __name__ == "__main__":
    main()
