"""Five-stage pipeline that turns raw documents into a shuffled training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables, and
processes the previous stage's full output. All but the last return their input columns. Empty
input yields empty output, extra columns pass through, and very long texts are not truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from barcast.llm.decontamination import find_leaks
from barcast.llm.frames import pack_columns, unpack_columns
from barcast.llm.jaccard import drop_near_duplicates
from barcast.llm.mixing import mix_sources
from barcast.llm.quality import fit_quality, grade_quality
from barcast.llm.secret_scan import redact, scan_history
from barcast.llm.tables import load, quality_ratings
from barcast.session import get_session
from barcast.sources.scratch import materialize, create_scratch_folder

# Config key for a persistent ledger path, so that later runs scan only new texts for secrets.
LEDGER_SETTING = "spark.barcast.llm.secretLedger"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a model trained on the labelled documents.

    Duplicate rows are kept or dropped together. If no document is labelled, only null and blank
    texts are dropped.
    """
    model = fit_quality(docs, quality_ratings(load(spark, sf_dir, "labels")))
    return unpack_columns(grade_quality(_wrap_rows(docs), model).filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Null IDs sort last. Null and blank texts never match other documents.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row contaminated by a benchmark item. Null and blank texts never match."""
    flagged_df = find_leaks(_wrap_rows(docs), load(spark, sf_dir, "benchmark"))
    return unpack_columns(flagged_df.filter("NOT contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the redacted rows.

    All rows are kept, including duplicates. Rows with no secrets or null text are unchanged.
    """
    ledger_path = (
        spark.conf.get(LEDGER_SETTING, None) or f"{create_scratch_folder(spark)}/ledger"
    )
    scanned_df = scan_history(_wrap_rows(docs), ledger_path, path_col="doc_id")
    text = col("text")
    redacted_row = (
        col("row")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    return unpack_columns(
        scanned_df.withColumn("text", redact(text, col("findings"))).withColumn(
            "row", when(size("findings") > 0, redacted_row).otherwise(col("row"))
        )
    )


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null is treated as its own source, and duplicate rows are sampled identically. Adds the output
    columns of ``mix_sources``.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_and_shuffle),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct next to its ID and text so operators cannot overwrite columns."""
    return pack_columns(docs, doc_id=col("doc_id"), text=col("text"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder for the mix, whose files are in shuffled order"
    )
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
