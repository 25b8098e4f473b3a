"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage's output is checkpointed as Parquet on shared storage and read back by the next stage,
so losing an executor only requires recomputing the current stage.

Usage: ``python corpus_pipeline.py DATA_DIR OUT_DIR``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from freshjoin import Folder, build_session
from freshjoin.llm import stages
from freshjoin.llm.queries.tables import read_table
from freshjoin.sources.catalog import write_to_new_folder
from freshjoin.sources.scratch import snapshot

STAGES = [
    ("quality", stages.filter_by_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("mixing", stages.mix),
    ("token_ids", stages.tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, token_folder: Folder | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token file index.

    Token files are written to ``token_folder``, which must be new, or to scratch space by default.
    """
    *filter_stages, (_, tokenize) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = snapshot(stage(spark, docs, sf_dir))
    return snapshot(tokenize(spark, docs, sf_dir, token_folder))


def main() -> None:
    """Write ORC token files to ``tokens`` and each document's location in them to ``index``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the result")
    args = parser.parse_args()
    output = Folder(build_session(), args.out_dir)
    write_to_new_folder(
        run(output.spark, args.data_dir, output / "tokens"), output / "index"
    )


if __name__ == "__main__":
    main()
